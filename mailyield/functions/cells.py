"""Strict parsing of exported text cells.

Spark's casts accept many values that indicate a corrupt export (``" 12"``, ``1e5``, ``2023-7``), so
a cell must also fully match the regex for its type. Malformed cells never raise an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType, TimestampNTZType

# Accepted formats for exported timestamps, integers and monetary amounts.
CELL_PATTERNS = {
    TimestampNTZType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?",
    LongType: r"-?[0-9]{1,18}(\.0)?",
    DecimalType: r"-?[0-9]{1,14}(\.[0-9]{1,4})?",
}


def is_empty(column: str) -> Column:
    """Check whether the cell is null or an empty string."""
    return F.expr(f"coalesce(`{column}`, '') = ''")


def is_malformed(column: str, data_type: DataType) -> Column:
    """Check whether the cell is non-empty and invalid for ``data_type``. Never returns null."""
    is_valid_sql = rf"`{column}` RLIKE r'\A{CELL_PATTERNS[type(data_type)]}\z'"
    if isinstance(data_type, TimestampNTZType):
        is_valid_sql += f" AND try_cast(`{column}` AS timestamp_ntz) IS NOT NULL"
    return F.expr(f"coalesce(`{column}`, '') != '' AND NOT ({is_valid_sql})")


def parse_cell(column: str, data_type: DataType) -> Column:
    """Cast a well-formed cell to ``data_type``. Empty cells become null."""
    value_sql = f"nullif(`{column}`, '')"
    if isinstance(data_type, LongType):
        value_sql = f"substring_index({value_sql}, '.', 1)"
    return F.expr(f"try_cast({value_sql} AS {data_type.simpleString()})")
