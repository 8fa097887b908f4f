"""Queries that run each operator with production settings over the full tables in a folder.

The folder holds Parquet tables: documents (doc_id, text, lang), labels (doc_id, quality, toxic),
benchmark (item_id, text), pages (page_id, url, html) and conversations (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.llm.decontamination import find_benchmark_leaks
from mailyield.llm.dedup import find_near_duplicate_groups
from mailyield.llm.language import fit_language_filters, predict_language
from mailyield.llm.licence_scan import scan_licences
from mailyield.llm.packing import tokenize_and_split, pack_pieces
from mailyield.llm.quality import fit_references, assess_quality
from mailyield.llm.secret_scan import (
    PATTERN_KINDS,
    RANDOM_KIND,
    find_secret_spans,
    group_spans_by_document,
)
from mailyield.llm.tables import only, read
from mailyield.llm.token_store import read_tokens, write_tokens
from mailyield.llm.tokenizing import tokenizer_path
from mailyield.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    outcomes_from_labels,
)
from mailyield.sources.scratch import resolve_output_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
STORE_TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked using URL rules and host reputation."""
    pages, docs, labels = (
        read(spark, folder, name) for name in ("pages", "documents", "labels")
    )
    return classify_urls(pages, outcomes_from_labels(pages, docs, labels), URL_RULES)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return all (document, benchmark item) pairs where the document contains the item."""
    return find_benchmark_leaks(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of pattern spans.

    Pattern spans cover the full match, so an assignment's span includes its keyword and value.
    """

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", span_strings)

    def count_spans(kind: str) -> Column:
        span_count = F.array_size(F.filter("spans", lambda span: span.kind == kind))
        return F.coalesce(span_count, F.lit(0)).cast("long").alias(f"n_{kind}")

    docs = read(spark, folder, "documents")
    doc_ids = docs.select("doc_id").dropna().distinct()
    pattern_spans = F.filter("spans", lambda span: span.kind != RANDOM_KIND.name)
    spans = group_spans_by_document(find_secret_spans(docs, whole_matches=True))
    return doc_ids.join(spans, "doc_id", "left").select(
        "doc_id",
        *(count_spans(kind.name) for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(RANDOM_KIND.name),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Assess each document's quality against references fitted on documents labelled as good."""
    docs = read(spark, folder, "documents")
    references = fit_references(
        only(docs, read(spark, folder, "labels").filter("quality = 1"))
    )
    verdict = assess_quality(spark, references).alias("verdict")
    return docs.select("doc_id", verdict).select("doc_id", "verdict.*")


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece, with its token ids replaced by a checksum."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_and_split(read(spark, folder, "documents"), tokenizer)
    return pack_pieces(with_checksum(pieces).drop("token_ids"))


def stated_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the known licences detected in each document."""
    return scan_licences(read(spark, folder, "documents"))


def stored_tokens(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a new token store and read them back with token id checksums."""
    store_path = resolve_output_folder(spark, output_dir)
    tokenizer = tokenizer_path(STORE_TOKENIZER, tokenizer_dir)
    write_tokens(read(spark, folder, "documents"), tokenizer, store_path)
    return with_checksum(read_tokens(spark, store_path)).drop("token_ids")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read(spark, folder, "documents")
    prediction = predict_language(spark, fit_language_filters(docs.filter(~held_out)))
    classified_docs = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return classified_docs.select("doc_id", "held_out", "found.*")


def with_checksum(df: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the unsigned CRC-32 of ``token_ids``."""
    return df.withColumn("ids_crc32", F.crc32("token_ids"))
