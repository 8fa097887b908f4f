"""Streaming ingestion into the append-only send log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.text import is_dkim
from mailyield.operators.totals import filter_not_null, sum_measures
from mailyield.operators.trailing import add_send_date
from mailyield.sources import files
from mailyield.sources.readers import Source, load_stream
from mailyield.sources.schemas import SENDS
from mailyield.sources.scratch import resolve_output_folder
from mailyield.sources.writers import read_table
from mailyield.streaming.runner import AVAILABLE_NOW, Pace, run_streams


def stream_send_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append incoming sends exactly once to a date-partitioned log, quarantining undated rows.

    Dated sends go to ``<output>/sends_by_date`` with all columns plus ``is_dkim``; sends with a
    null ``send_ts`` go to ``<output>/undated_sends``. Spark's file sink logs the files committed by
    each micro-batch, and readers see only those. Returns the stored log's totals per date.
    """
    output = resolve_output_folder(spark, output)
    sends = load_stream(spark, source, SENDS, pace.files_per_batch)
    dated_df = add_send_date(
        filter_not_null(sends, "send_ts").withColumn("is_dkim", is_dkim())
    )
    sinks = {
        "sends_by_date": dated_df.hint(
            "rebalance", "send_date"
        ).writeStream.partitionBy("send_date"),
        "undated_sends": sends.filter(F.isnull("send_ts")).writeStream,
    }
    writers = {
        name: sink.format("parquet").option("path", files.join(output, name))
        for name, sink in sinks.items()
    }
    run_streams(writers, output, pace)

    send_log = read_table(spark, files.join(output, "sends_by_date"), dated_df.schema)
    return send_log.groupBy("send_date").agg(
        F.count("*").alias("drops"),
        F.count_if("is_dkim").alias("dkim_drops"),
        *sum_measures(["revenue", "delivered", "opportunity_cost"]),
    )
