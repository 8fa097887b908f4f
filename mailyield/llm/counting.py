"""Count hashed text features by language, with map-side aggregation before the shuffle."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyield.llm.tasks import Columns, map_stream, text_or_empty

# A column with more distinct labels than this is not a language column. The limit keeps every
# model small enough to broadcast.
MAX_LANGUAGES = 1024
# A task merges its buffered counts above this many rows, and flushes them if over half remain.
_COUNTS_IN_MEMORY = 2**20


def count_by_language(
    docs: DataFrame, features: Callable[[Sequence[str]], Iterable[np.ndarray]]
) -> DataFrame:
    """Return (lang, feature, count) rows aggregated over all texts with a non-null ``lang``.

    ``features`` extracts the 64-bit features from a batch of texts, as any number of arrays.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counter = _Tally()
        for lang, texts in _group_by_language(batches):
            for feature_hashes in features(texts):
                counter.add(lang, feature_hashes.view(np.int64))
                if (
                    len(counter) > _COUNTS_IN_MEMORY
                    and len(counter.merged()) > _COUNTS_IN_MEMORY // 2
                ):
                    yield from counter.columns()
                    counter = _Tally()
        yield from counter.merged().columns()

    labelled_docs = docs.filter(F.col("lang").isNotNull()).select(
        "lang", text_or_empty()
    )
    partial_counts = map_stream(
        labelled_docs, count_partition, "lang string, feature long, count long"
    )
    return partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))


def language_totals(counts: DataFrame) -> dict[str, int]:
    """Return the total count per language in descending order, breaking ties by name."""
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    top_totals = totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(top_totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    return dict(top_totals)


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, list[str]]]:
    for batch in batches:
        texts_by_lang = defaultdict(list)
        for lang, text in zip(*batch.to_pydict().values(), strict=True):
            texts_by_lang[lang].append(text)
        yield from texts_by_lang.items()


class _Tally:
    """Per-language buffer of partial feature counts awaiting aggregation."""

    def __init__(self) -> None:
        self._parts: dict[str, list[pa.Table]] = defaultdict(list)

    def __len__(self) -> int:
        return sum(len(table) for tables in self._parts.values() for table in tables)

    def add(self, lang: str, features: np.ndarray) -> None:
        value_counts = np.unique(features, return_counts=True)
        self._parts[lang].append(pa.table([*value_counts], ["feature", "count"]))

    def merged(self) -> "_Tally":
        for tables in self._parts.values():
            grouped = pa.concat_tables(tables).group_by("feature", use_threads=False)
            tables[:] = [
                grouped.aggregate([("count", "sum")]).rename_columns(
                    {"count_sum": "count"}
                )
            ]
        return self

    def columns(self) -> Iterator[Columns]:
        for lang, tables in self._parts.items():
            for batch in pa.concat_tables(tables).to_batches():
                yield pa.repeat(lang, len(batch)), batch["feature"], batch["count"]
