"""Credential detection and redaction, using only DataFrame functions.

Three regex patterns match known secret formats. In addition, every long token is run through the
tests in ``randomness`` and reported as a ``random`` secret unless they detect structure in it.
The scan outputs only positions and p-values; extracted secrets are never shuffled or stored.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyield.llm.randomness import filter_random_tokens, run_randomness_tests
from mailyield.llm.tables import BROADCAST_ROWS, deduplicate_by_doc_id
from mailyield.sources.scratch import materialize


class SecretKind(NamedTuple):
    """A kind of secret. The pattern's only capture group is the secret and must end the match."""

    name: str
    pattern: str
    min_length: int


PATTERN_KINDS = (
    SecretKind(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretKind("access", "(AKIA[A-Z0-9]+)", 20),
    SecretKind("hex", "([0-9a-f]{24,})", 24),
)
RANDOM_KIND = SecretKind("random", "([A-Za-z0-9+/_-]{20,})", 20)
SECRET_KINDS = (*PATTERN_KINDS, RANDOM_KIND)

FDR_LEVEL = 0.05
REDACTION_MASK = "[REDACTED]"


def find_secret_spans(
    docs: DataFrame, level: float = FDR_LEVEL, *, whole_matches: bool = False
) -> DataFrame:
    """Return one row per secret: doc_id, kind, start, end, plus encoding and p_value if random.

    Offsets are zero-based code points, and the end is exclusive. Each kind is matched separately,
    leftmost and without overlap, so spans of different kinds may overlap; a random token that also
    matches a pattern is reported once. ``level`` is passed to ``filter_random_tokens``. Null texts
    and empty tables yield no rows. Null and duplicate ids are handled by ``deduplicate_by_doc_id``.
    Texts of any length are scanned in full, and other columns are ignored.

    An assignment's span covers its value; with ``whole_matches`` it starts at the keyword instead.
    """
    texts = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    matches = texts.select(
        "doc_id", F.inline(F.concat(*map(_extract_matches, SECRET_KINDS)))
    )
    is_random = F.col("kind") == RANDOM_KIND.name
    scored_matches = run_randomness_tests(
        matches.withColumn("sample", F.when(is_random, F.col("token"))), "sample"
    )

    offset_window = Window.partitionBy("doc_id", "kind").orderBy("place")
    span_window = Window.partitionBy("doc_id", "end", "length")
    spans = materialize(
        scored_matches.withColumn("length", F.length("token"))
        .drop("token", "sample")
        .repartition("doc_id")
        .withColumn("end", F.sum("advance").over(offset_window))
        .filter("length >= min_length")
        .withColumn("finds", F.count("*").over(span_window))
        .filter(~is_random | (F.col("finds") == 1))
        .withColumn(
            "start", F.col("end") - F.col("match_length" if whole_matches else "length")
        )
        .select("doc_id", "kind", "start", "end", "encoding", "p_value")
    )
    random_spans = filter_random_tokens(
        spans.filter(is_random), F.col("end") - F.col("start"), level
    )
    return spans.filter(~is_random).union(random_spans)


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect a ``spans`` array per doc_id, sorted by start and then in ``SECRET_KINDS`` order."""
    precedence = F.array_position(
        F.lit([kind.name for kind in SECRET_KINDS]), F.col("kind")
    )
    span = F.struct("start", precedence.alias("precedence"), "end", "kind")
    return spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = REDACTION_MASK,
    level: float = FDR_LEVEL,
    length: str | None = None,
) -> DataFrame:
    """Deduplicate documents by id and replace the secrets in their text with ``mask``.

    Overlapping or adjacent secrets share one mask. ``length`` names a column to update with the
    redacted text's length. All other columns are unchanged, as are rows without secrets, including
    those with a null text.
    """
    spans = materialize(find_secret_spans(docs, level))
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.struct(
        F.coalesce("covered", F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    starts_merged_span = F.col("covered").isNull() | (F.col("covered") < F.col("start"))
    redactions = (
        spans.withColumn("covered", prev_max_end)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.when(starts_merged_span, gap))).alias("gaps"),
            F.max("end").alias("tail"),
        )
    )
    if spans.count() <= BROADCAST_ROWS:
        redactions = F.broadcast(redactions)

    # Slice a character array because, unlike a substring, its cost does not grow with the offset.
    def build_redacted_text(characters: Column) -> Column:
        last_gap = F.struct(
            F.col("tail").alias("start"), F.size(characters).cast("long").alias("end")
        )
        clean_segments = F.transform(
            F.concat("gaps", F.array(last_gap)),
            lambda span: F.array_join(
                F.slice(characters, span.start + 1, span.end - span.start), ""
            ),
        )
        return F.array_join(clean_segments, mask)

    def update_if_redacted(df: DataFrame, name: str, value: Column) -> DataFrame:
        new_value = value.cast(docs.schema[name].dataType)
        field_value = F.when(F.col("tail").isNull(), F.col("row")[name]).otherwise(
            new_value
        )
        return df.withColumn("row", F.col("row").withField(name, field_value))

    df = deduplicate_by_doc_id(docs).select(F.struct("*").alias("row"))
    df = df.join(redactions, F.col("row.doc_id") == F.col("doc_id"), "left")
    df = update_if_redacted(
        df,
        "text",
        F.transform(F.array(F.split("row.text", "")), build_redacted_text)[0],
    )
    return (
        update_if_redacted(df, length, F.length("row.text")) if length else df
    ).select("row.*")


def _extract_matches(kind: SecretKind) -> Column:
    """Extract the kind's matches in order, each with its end offset from the previous match's end."""
    pattern = F.lit(kind.pattern)
    parts = F.arrays_zip(
        F.split("text", kind.pattern).alias("before"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, 1).alias("token"),
    )
    matches = F.transform(
        F.filter(parts, lambda part: part.token.isNotNull()),
        lambda part, index: F.struct(
            F.lit(kind.name).alias("kind"),
            F.lit(kind.min_length).alias("min_length"),
            index.alias("place"),
            (F.length(part.before) + F.length(part.match)).alias("advance"),
            F.length(part.match).alias("match_length"),
            part.token.alias("token"),
        ),
    )
    return F.when(F.col("text").rlike(kind.pattern), matches).otherwise(F.array())
