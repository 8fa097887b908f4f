"""DataFrame operators shared across jobs.

The operators assume heavy data skew: a single key may account for a third of all rows. Rows are
pre-aggregated before shuffles and joins, and window partitions are always bounded by the calendar
or by a fixed limit.
"""
