"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailyield.llm.tokenizing import tokenizer_path
from mailyield.sources.literals import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "12345 !!!",
    "\0",
    "naïve\u00a0café\u2028İstanbul ΟΔΟΣ 😀 漢字 e\u0301",
    "x" * 70_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row rank count size kept score found verdict spans tail gaps start end length piece offset
    serial sequence_id token_ids component_id n_shingles digest registers bucket kind item_id
    range total host path rule licence _range _base _text
""".split()


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghij") -> str:
    """Generate a text of random words from the given alphabet."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["the", "of", f"new{seed}x{index}"])
    return " ".join(words)


def make_documents(spark: SparkSession, texts, ids=None, langs=None) -> DataFrame:
    """Create a documents DataFrame with extra conflicting columns. IDs start at 0 by default."""
    rows = zip(
        ids or range(len(texts)), texts, langs or ["en"] * len(texts), strict=True
    )
    return add_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string, lang string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Coalesce to at most three partitions and add columns to expose operator name collisions."""
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.coalesce(3).withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def get_shingles(words: list[str], width: int = 5) -> set[tuple]:
    """Return the set of word shingles. Non-empty input shorter than ``width`` gives one shingle."""
    return {
        tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))
    } - {()}


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(name: str, text: str | None) -> list[int]:
    """Encode the full text with the named tokenizer and append the EOS token ID."""
    return [*_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]
