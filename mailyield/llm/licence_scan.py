"""Licence detection by canonical text digest (see ``licence_digests``).

A hash join on the digest matches known texts regardless of formatting. Changing even one word of
the terms prevents a match.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyield.llm.licence_digests import (
    PREFIX_CHARS,
    ALL_RIGHTS_RESERVED,
    KnownText,
    canonicalize_lines,
    default_catalogue,
    compute_digest,
)
from mailyield.llm.tables import broadcast_if_few_rows, deduplicate_by_doc_id
from mailyield.llm.tasks import map_records, text_or_empty
from mailyield.sources.literals import create_literal_df


def scan_licences(
    docs: DataFrame, licence_texts: Iterable[tuple[str, str]] | None = None
) -> DataFrame:
    """Find licences that match each document's full text or a range of its complete lines.

    ``licence_texts`` overrides ``default_catalogue`` with (identifier, text) pairs. If two share a
    canonical text, the first identifier is used. Null or empty documents have no matches.
    Null and duplicate ids are handled by ``deduplicate_by_doc_id``. Texts are never truncated,
    other columns are ignored, and empty input returns no rows.

    Returns doc_id, digest (of the full canonical text), licence (the longest match, the earliest
    on ties, or null if none), first_line (of that match), is_entire_text, and licences (all
    matched identifiers, sorted and comma-separated).
    """
    licence_by_digest: dict[str, str] = {}
    lengths_by_prefix = defaultdict(set)
    for entry in (
        default_catalogue()
        if licence_texts is None
        else starmap(KnownText.of, licence_texts)
    ):
        if entry.length:
            licence_by_digest.setdefault(entry.digest, entry.licence)
            lengths_by_prefix[entry.opening].add(entry.length)

    def hash_passages(records: Iterator[dict]) -> Iterator[tuple]:
        for record in records:
            for first_line, is_entire, passage in _iter_candidate_passages(
                record["text"], lengths_by_prefix
            ):
                yield record["doc_id"], first_line, is_entire, len(
                    passage
                ), compute_digest(passage)

    passages = map_records(
        deduplicate_by_doc_id(docs.select("doc_id", text_or_empty())),
        hash_passages,
        "doc_id long, first_line int, is_entire boolean, length long, digest string",
    )
    catalogue = create_literal_df(
        docs.sparkSession, licence_by_digest.items(), "digest string, licence string"
    )

    is_match = F.col("licence").isNotNull()
    match_priority = F.when(is_match, F.struct("length", -F.col("first_line")))
    return (
        passages.join(broadcast_if_few_rows(catalogue), "digest", "left")
        .groupBy("doc_id")
        .agg(
            F.max(F.when(F.col("is_entire"), F.col("digest"))).alias("digest"),
            F.max_by("licence", match_priority).alias("licence"),
            F.max_by("first_line", match_priority).alias("first_line"),
            F.max(is_match & F.col("is_entire")).alias("is_entire_text"),
            F.array_join(F.sort_array(F.collect_set("licence")), ",").alias("licences"),
        )
    )


def _iter_candidate_passages(
    text: str, lengths_by_prefix: Mapping[str, set[int]]
) -> Iterator[tuple[int, bool, str]]:
    """Yield the full canonical text, then each line range with a known text's prefix and length."""
    lines = canonicalize_lines(text)
    rights_reserved_lines = [
        (line_number, line)
        for line_number, line in lines
        if line == ALL_RIGHTS_RESERVED
    ][:1]
    content_lines = [
        (line_number, line)
        for line_number, line in lines
        if line != ALL_RIGHTS_RESERVED
    ] or rights_reserved_lines
    full_text = "".join(line for _, line in content_lines)
    yield content_lines[0][0] if content_lines else 1, True, full_text
    yield from (
        (line_number, False, line) for line_number, line in rights_reserved_lines
    )

    starts = [*accumulate((len(line) for _, line in content_lines), initial=0)]
    ends = set(starts)
    for (line_number, line), start in zip(content_lines, starts, strict=False):
        # Known texts shorter than PREFIX_CHARS are matched as standalone lines.
        for prefix in {full_text[start : start + PREFIX_CHARS], line[:PREFIX_CHARS]}:
            for length in lengths_by_prefix.get(prefix, ()):
                if start + length in ends:
                    yield line_number, False, full_text[start : start + length]
