"""CSV parsing is independent of block size and never drops a line.

All malformed records are synthetic test data.
"""

import gzip

import pytest

from mailyield import jobs
from mailyield.sources.csv_records import RECORD_NUMBER, UNPARSED, read_records
from mailyield.sources.readers import Folder, load
from mailyield.sources.schemas import AFFILIATE_OVERRIDES
from tests.comparing import collect_rows
from tests.tables import send

# Each raw CSV record is paired with its three expected fields, or None if it is malformed.
RECORDS = [
    ("a,b,c", ("a", "b", "c")),
    ('"x\r\ny","p\rq","u\n\nv"', ("x\r\ny", "p\rq", "u\n\nv")),
    ('a,"never closed,c', None),
    *[(f"#{n},, ", (f"#{n}", None, " ")) for n in range(12)],
    ('5" screen,"""",c', ('5" screen', '"', "c")),
    ("a,12,400,c", None),
    ("cut,off", None),
    ('a,"b"c,d', None),
    # Ambiguous quoting: this record's last line could also open a record that the next line closes.
    ('a,b,",,\n"', ("a", "b", ",,\n")),
    ('",,\n",b,c', (",,\n", "b", "c")),
    ('a,b,"open at the end', None),
]


@pytest.mark.parametrize(
    ("line_ends", "block_bytes"),
    [(["\n"], 16), (["\r\n"], 23), (["\r"], 40), (["\n", "\r", "\r\n"], 2**20)],
)
def test_each_record_is_parsed_or_preserved_as_raw_text(
    spark, configured, tmp_path, line_ends, block_bytes
):
    texts = ["one,two,three", *(text for text, _ in RECORDS)]
    content = "".join(
        text + line_ends[n % len(line_ends)] for n, text in enumerate(texts)
    )
    (tmp_path / "a (1).csv").write_bytes(content.encode())
    with configured({"spark.sql.files.maxPartitionBytes": str(block_bytes)}):
        records = read_records(spark, str(tmp_path / "a (1).csv"), {})
    assert collect_rows(records, RECORD_NUMBER, "one", "two", "three", UNPARSED) == [
        (number, *fields, None) if fields else (number, None, None, None, text)
        for number, (text, fields) in enumerate(RECORDS, start=1)
    ]


def test_custom_dialect_records_are_numbered_consecutively_across_files(
    spark, tmp_path
):
    first_part = "é;b\n'x;\ny';ü\n1;'open\n"
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(first_part.encode("latin-1")))
    (tmp_path / "2.csv").write_bytes("é;b\nclosed';2".encode("latin-1"))
    dialect = {"sep": ";", "quote": "'", "encoding": "ISO-8859-1"}
    records = read_records(spark, str(tmp_path), dialect)
    assert collect_rows(records, RECORD_NUMBER, "é", "b", UNPARSED) == [
        (1, "x;\ny", "ü", None),
        (2, None, None, "1;'open"),
        (3, "closed'", "2", None),
    ]


def test_malformed_lines_are_quarantined_and_all_exports_validated(
    spark, tmp_path, output
):
    header = ",".join([*send(), "message"])
    valid_line = ",".join(map(str, [*send().values(), "hi"]))
    malformed_lines = [
        valid_line.replace("hi", '"hi'),
        valid_line.replace("10000", "10,000"),
        valid_line[:30],
    ]
    (tmp_path / "send_log (1).csv").write_text(
        "\n".join([header, valid_line, *malformed_lines, valid_line])
    )
    (tmp_path / "other (2).csv").write_text(f"{header}\n{valid_line}")
    (tmp_path / "aborted.csv").touch()
    (tmp_path / "offers.csv").write_text("offer_id\n1")

    assert collect_rows(
        jobs.latest_export_load(spark, tmp_path, output), "line_id"
    ) == [(1,), (5,)]
    quarantine = spark.read.parquet(f"{output}/send_log_quarantine")
    assert collect_rows(quarantine, "line_id", UNPARSED) == list(
        enumerate(malformed_lines, start=2)
    )
    findings = jobs.export_validation(spark, tmp_path).filter("column_name = 'clicks'")
    assert collect_rows(
        findings, "file_name", "line_count", "bad_cells", "first_bad_value"
    ) == [
        ("aborted.csv", 0, 0, None),
        ("other (2).csv", 1, 0, None),
        ("send_log (1).csv", 5, 3, malformed_lines[0]),
    ]


def test_table_load_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "affiliate_overrides.csv").write_text(
        "dp_pub,affiliate_id\na,1\nb,2,3\n"
    )
    with pytest.raises(Exception, match="malformed record 2"):
        load(spark, Folder(str(tmp_path), "csv"), AFFILIATE_OVERRIDES).filter(
            "dp_pub = 'a'"
        ).count()
