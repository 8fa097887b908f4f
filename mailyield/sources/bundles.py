"""Report bundles: named sheets that are published together under a report date.

A bundle's folder ``<prefix><yyyy-MM-dd>`` holds up to two versions, each with one table per sheet
and a manifest that is written last as the commit marker. Publishing overwrites only the inactive
version, and readers use the highest committed version. A failed run therefore loses no data, even
on object stores that do not support directory renames.
"""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailyield.session import run_concurrently
from mailyield.sources import files
from mailyield.sources.writers import read_table, write_table

MANIFEST = "_manifest.json"
_VERSION_FOLDERS = ("a", "b")


@dataclass(frozen=True)
class Bundle:
    """A committed version of a bundle, with its sheets stored under ``path``."""

    path: str
    version: int
    report_date: date
    format: str
    sheets: Mapping[str, StructType]

    def read(self, spark: SparkSession, sheet: str) -> DataFrame:
        """Read a sheet using its stored schema and format."""
        return read_table(
            spark, files.join(self.path, sheet), self.sheets[sheet], self.format
        )


def publish_bundle(
    spark: SparkSession,
    root: str,
    prefix: str,
    report_date: date,
    sheets: Mapping[str, DataFrame],
    format: str = "parquet",
) -> Bundle:
    """Write the sheets, replacing only the bundle with this prefix and date."""
    folder = files.join(root, f"{prefix}{report_date}")
    current = open_bundle(spark, folder)
    version = current.version + 1 if current else 0
    path = files.join(folder, _VERSION_FOLDERS[version % len(_VERSION_FOLDERS)])
    write_actions = [
        partial(write_table, df, files.join(path, name), format)
        for name, df in sheets.items()
    ]
    schemas = {name: df.schema for name, df in sheets.items()}
    manifest = {
        "version": version,
        "report_date": report_date.isoformat(),
        "format": format,
        "sheets": {name: schema.jsonValue() for name, schema in schemas.items()},
    }
    files.write_marker(spark, files.join(path, MANIFEST), "")
    run_concurrently(spark, *write_actions)
    files.write_marker(spark, files.join(path, MANIFEST), json.dumps(manifest))
    return Bundle(path, version, report_date, format, schemas)


def open_bundle(spark: SparkSession, folder: str) -> Bundle | None:
    """Return the latest committed version of the bundle in ``folder``, if any."""
    versions = (
        _open_version(spark, files.join(folder, name)) for name in _VERSION_FOLDERS
    )
    return max(filter(None, versions), key=lambda bundle: bundle.version, default=None)


def _open_version(spark: SparkSession, path: str) -> Bundle | None:
    try:
        manifest = json.loads(files.read_marker(spark, files.join(path, MANIFEST)))
    except json.JSONDecodeError:
        return None
    schemas = {
        name: StructType.fromJson(schema) for name, schema in manifest["sheets"].items()
    }
    report_date = date.fromisoformat(manifest["report_date"])
    return Bundle(path, manifest["version"], report_date, manifest["format"], schemas)


def get_latest_bundles(
    spark: SparkSession, root: str, prefix: str, count: int = 2
) -> list[Bundle]:
    """Return the latest ``count`` committed bundles whose names start with ``prefix``.

    Bundles are sorted by manifest modification time, newest first, not by the date in the name.
    """

    def get_sort_key(bundle: Bundle) -> tuple[int, str]:
        return (
            files.get_modification_time(spark, files.join(bundle.path, MANIFEST)),
            bundle.path,
        )

    name_pattern = re.compile(re.escape(prefix) + r".*\d{4}-\d{2}-\d{2}")
    names = filter(name_pattern.fullmatch, files.list_names(spark, root))
    bundles = (open_bundle(spark, files.join(root, name)) for name in names)
    return sorted(filter(None, bundles), key=get_sort_key, reverse=True)[:count]
