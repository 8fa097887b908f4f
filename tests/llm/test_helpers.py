"""Tests for the array, word, tokenizer and table helpers shared by the operators."""

from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from mailyield.llm import tables, tasks
from mailyield.llm.tokenizing import Encoder, encoder_for, tokenizer_path
from mailyield.llm.words import hash_shingles, hash_whitespace_tokens
from tests.comparing import collect_rows
from tests.explaining import plan_of
from tests.llm.corpus import (
    make_documents,
    generate_text,
    get_shingles,
    token_ids,
    split_words,
)

FRAGMENTS = [
    *"aBé漢1²'.,!<|> \n\t\r\u00a0\u2028\u3000\u0301\x1c\x85Σİ😀",
    *["word", "'s", "'LL", "\n\n", "<|endoftext|>", "<|startoftext|>"],
]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
)


@given(st.lists(st.text("aAbÉé \n\u00a0\0", max_size=16), min_size=1, max_size=5))
def test_hashing_preserves_shingle_overlap(batch):
    hashed_shingles = [
        set(row.tolist())
        for row in hash_shingles(hash_whitespace_tokens(batch), 3).distinct()
    ]
    word_shingles = [
        get_shingles(split_words(text.replace("A", "a")), 3) for text in batch
    ]
    for a, b in product(range(len(batch)), repeat=2):
        assert len(hashed_shingles[a] & hashed_shingles[b]) == len(
            word_shingles[a] & word_shingles[b]
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None)
@given(some=texts)
def test_fragment_encoding_matches_full_text_encoding(name, some):
    encoder = encoder_for(tokenizer_path(name))
    encoded = encoder.encode_documents(pa.array(["sliced off", *some])[1:], 2)
    assert encoder.cuts_texts
    assert [ids.tolist() for ids in encoded] == [token_ids(name, text) for text in some]


def test_cache_eviction_does_not_change_token_ids():
    encoder = Encoder(
        Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), memory_bytes=2000
    )
    for text in (generate_text(seed % 4, 200) for seed in range(12)):
        ids = encoder.encode_documents(pa.array([text]), 2).values.tolist()
        assert ids == token_ids("byte_bpe_50k.json", text)


def test_texts_are_not_split_when_tokenizer_adds_prefix_space():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer)
    assert not encoder.cuts_texts
    assert (
        encoder.encode(pa.array(["one,\ntwo"]))[0].tolist()
        == tokenizer.encode("one,\ntwo").ids
    )


def test_deduplication_keeps_one_full_row_per_doc_id(spark):
    docs = make_documents(
        spark, ["a", "a", None, "c", "b", "d", None], ids=[1, 1, 2, 2, 2, None, 3]
    )
    deduplicated_docs = tables.deduplicate_by_doc_id(docs)
    assert deduplicated_docs.columns == docs.columns
    assert collect_rows(deduplicated_docs, "doc_id", "text", "rank") == [
        (1, "a", "extra"),
        (2, "c", "extra"),
        (3, None, "extra"),
    ]


def test_ids_above_row_limit_are_not_broadcast(spark, configured, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 2)
    docs = make_documents(spark, list("abcde"))
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        at_limit_df, over_limit_df = (
            tables.exclude_doc_ids(docs, docs.filter(f"doc_id < {n}")) for n in (2, 3)
        )
        assert "Broadcast" in plan_of(at_limit_df) and "Broadcast" not in plan_of(
            over_limit_df
        )
        assert collect_rows(over_limit_df, "text") == [("d",), ("e",)]


def test_library_is_distributed_once_even_if_shared_folder_changes(
    spark, monkeypatch, tmp_path
):
    def run_identity_map():
        return collect_rows(
            tasks.map_chunks(spark.range(2), lambda chunk: chunk.columns, "id long")
        )

    expected = run_identity_map()
    monkeypatch.setattr(tasks, "shared_folder", lambda _: str(tmp_path))
    assert run_identity_map() == expected
    assert not list(tmp_path.rglob("*.zip"))
