"""Read tables and conform them to their declared schemas by column name."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructField

from mailyield.functions.rates import nan_to_null
from mailyield.session import run_concurrently
from mailyield.sources import files
from mailyield.sources.csv_records import RECORD_NUMBER, UNPARSED, read_records
from mailyield.sources.schemas import TIMESTAMP, TEXT, LONG, Table
from mailyield.sources.writers import CSV_DIALECT

# Streams process a backlog in micro-batches of this size to limit the work lost on interruption.
BYTES_PER_BATCH = 2**40


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns declared in its schema."""


@dataclass(frozen=True)
class Folder:
    """Location and read settings of the input tables.

    Attributes:
        path: base folder containing each table as a file or folder named ``<table>.<format>``.
        format: ``parquet``, ``csv``, ``json`` or ``orc``.
        headers: per-table mapping from source headers to column names. Renames apply
            simultaneously, so one rename's target may be another's source.
        paths: per-table overrides of the default path.
        options: Spark reader options, such as ``sep`` or ``encoding`` for CSV.
        timestamp_format: Spark datetime pattern for parsing non-ISO timestamp strings.
    """

    path: str
    format: str = "parquet"
    headers: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    paths: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    timestamp_format: str | None = None

    def path_of(self, table: Table) -> str:
        """Return the table's input path."""
        return self.paths.get(table.name) or files.join(
            self.path, f"{table.name}.{self.format}"
        )


# A plain path is shorthand for a folder of Parquet tables with the declared column names.
Source = Folder | str


def as_source_config(source: Source) -> Folder:
    """Normalize a source to a ``Folder``, using the defaults for a plain path."""
    return source if isinstance(source, Folder) else Folder(str(source))


def _reader_options(spark: SparkSession, config: Folder, path: str) -> dict[str, str]:
    """Build reader options that load text formats as strings, without type inference."""
    options = {}
    if config.format == "json":
        options["primitivesAsString"] = "true"
    elif config.format == "csv":
        options |= CSV_DIALECT | {"mode": "FAILFAST"}
        if not files.is_file(spark, path):
            # Spark applies the first part file's schema to all parts; fail on mismatched headers.
            options["enforceSchema"] = "false"
    return options | dict(config.options)


def _read_raw(spark: SparkSession, config: Folder, path: str) -> DataFrame:
    """Read a file or a folder of part files without applying a declared schema."""
    return spark.read.load(path, config.format, **_reader_options(spark, config, path))


def load(
    spark: SparkSession, source: Source, table: Table, *, extra_columns: bool = False
) -> DataFrame:
    """Load a table with its declared schema, plus its date partition column if present.

    ``extra_columns`` appends all undeclared columns. Missing columns raise ``MissingColumnsError``
    and malformed CSV records raise ``ValueError``, both eagerly. A string that cannot be cast to
    its declared type fails the job that reads it. Use ``sources.exports`` for malformed exports.
    """
    config = as_source_config(source)
    path = config.path_of(table)
    if config.format == "csv":
        records = read_records(spark, path, config.options)
        if (
            record_number := records.filter(F.isnotnull(UNPARSED))
            .agg(F.min(RECORD_NUMBER))
            .first()[0]
        ):
            raise ValueError(f"malformed record {record_number} in {path}")
        raw_df = records.drop(RECORD_NUMBER, UNPARSED)
    else:
        raw_df = _read_raw(spark, config, path)
    return conform_to_schema(raw_df, table, config, extra_columns=extra_columns)


def load_tables(spark: SparkSession, source: Source, *tables: Table) -> list[DataFrame]:
    """Load several tables concurrently, validating all of them before processing starts."""
    return run_concurrently(
        spark, *(partial(load, spark, source, table) for table in tables)
    )


def load_stream(
    spark: SparkSession,
    source: Source,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load a table as a file stream, taking the read schema from any existing files."""
    config = as_source_config(source)
    path = config.path_of(table)
    options = _reader_options(spark, config, path)
    is_empty_folder = files.exists(spark, path) and not files.list_names(spark, path)
    schema = table.schema if is_empty_folder else _read_raw(spark, config, path).schema
    if files.is_file(spark, path):
        # A file stream requires a folder or a glob, so express the single file as a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    else:
        options.setdefault("maxBytesPerTrigger", str(BYTES_PER_BATCH))
    return conform_to_schema(
        spark.readStream.load(path, config.format, schema, **options), table, config
    )


def conform_to_schema(
    df: DataFrame,
    table: Table,
    config: Folder,
    *,
    extra_columns: bool = False,
    pad: bool = False,
) -> DataFrame:
    """Rename, validate, select and cast raw columns to match the table's schema.

    ``pad`` fills missing columns with nulls instead of raising.
    """
    renames = config.headers.get(table.name, {})
    if not renames and df.schema == table.schema:
        return df
    fields = {column.name: column for column in df.schema if column.name not in renames}
    fields |= {
        renames[column.name]: column for column in df.schema if column.name in renames
    }
    if not pad and (missing := [name for name in table.columns if name not in fields]):
        raise MissingColumnsError(
            f"{table.name} lacks {missing}; its headers are {df.columns}"
        )
    columns = [
        _convert(fields.get(c.name), c.dataType, config).alias(c.name)
        for c in table.schema
    ]
    partition_names = [
        name for name in table.date_partitions if (name, "date") in df.dtypes
    ]
    extra_names = (
        [name for name in fields if name not in table.columns]
        if extra_columns
        else partition_names
    )
    return df.select(
        *columns, *(_quoted_column(fields[name]).alias(name) for name in extra_names)
    )


def _quoted_column(source_field: StructField) -> Column:
    return F.col("`" + source_field.name.replace("`", "``") + "`")


def _convert(
    source_field: StructField | None, target_type: DataType, config: Folder
) -> Column:
    """Cast a column to its declared type. NaN is cast to null; other invalid values raise."""
    if source_field is None:
        return F.lit(None).cast(target_type)
    value = _quoted_column(source_field)
    if source_field.dataType == target_type:
        return value
    is_float = isinstance(source_field.dataType, FloatType | DoubleType)
    if is_float:
        value = nan_to_null(value)
    elif source_field.dataType == TEXT:
        value = F.when(~value.isin("", "NaN", "nan"), value)

    # Spreadsheets export ids as floats: "12.0" is 12, and 12345678 must not become "1.2345678E7".
    decimal_value = value.try_cast("decimal(38,10)")
    long_value = F.when(
        decimal_value == F.floor(decimal_value), decimal_value.try_cast(LONG)
    )
    if target_type == LONG:
        converted = long_value
    elif target_type == TEXT and is_float:
        converted = F.coalesce(long_value.cast(TEXT), value.cast(TEXT))
    elif (
        target_type == TIMESTAMP
        and source_field.dataType == TEXT
        and config.timestamp_format
    ):
        converted = F.to_timestamp_ntz(value, F.lit(config.timestamp_format))
    else:
        converted = value.try_cast(target_type)
    error_prefix = F.lit(f"{source_field.name} is not a {target_type.simpleString()}: ")
    cast_error = F.raise_error(F.concat(error_prefix, value.cast(TEXT)))
    return F.coalesce(converted, F.when(value.isNotNull(), cast_error))
