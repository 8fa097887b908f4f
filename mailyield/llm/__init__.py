"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames; ``queries`` applies them to a directory of tables.
Nothing else in the library depends on this package.

Operators select only the columns they need, so extra input columns cannot cause name collisions.
Null text is treated as an empty string, and empty input produces empty output.
"""
