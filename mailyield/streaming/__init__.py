"""Streaming jobs that incrementally update tables as send or booking files arrive.

Sends can arrive weeks late and must still be counted, so no job sets a watermark. Unbounded state
is kept in stored tables rather than executor memory. Writes are keyed by micro-batch id, so
rerunning a job with the same ``output`` resumes it without losing or duplicating rows. To start
over, use a new ``output``: its tables and its ``checkpoints`` folder must stay in sync.
"""
