"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last preserve their input columns, including extra ones. Every stage except the first drops rows
with a null ``doc_id`` and deduplicates on ``doc_id``. Texts are never truncated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from mailyield.llm.decontamination import drop_contaminated
from mailyield.llm.dedup import drop_near_duplicates
from mailyield.llm.language import fit_language_filters, filter_by_language
from mailyield.llm.packing import tokenize_and_split, pack_pieces
from mailyield.llm.queries import PACKING_TOKENIZER, with_checksum
from mailyield.llm.secret_scan import redact_secrets
from mailyield.llm.tables import read
from mailyield.llm.tokenizing import tokenizer_path
from mailyield.sources.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in ``lang``."""
    return filter_by_language(docs, fit_language_filters(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null and empty texts are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null texts never match."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for modified texts. Null texts stay null."""
    return redact_secrets(docs, length="n_chars" if "n_chars" in docs.columns else None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece with its token ids and sequence position. Null text encodes as EOS."""
    return pack_pieces(
        with_checksum(tokenize_and_split(docs, tokenizer_path(PACKING_TOKENIZER)))
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result for the next stage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
