"""Test token store round trips and reads of individual frames."""

import io
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pytest
import zstandard

from mailyield.llm.seekable import DamagedFileError, FrameReader, FrameWriter
from mailyield.llm.token_store import read_tokens, write_tokens
from mailyield.llm.tokenizing import tokenizer_path
from mailyield.sources.literals import create_literal_df
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, token_ids

TOKENIZER = "word_bpe_49k.json"


def serialize_token_ids(doc_token_ids, id_bytes=4) -> bytearray:
    stream = io.BytesIO()
    writer = FrameWriter(stream, id_bytes, level=3)
    for doc_id, ids in enumerate(doc_token_ids):
        writer.append(doc_id, np.array(ids))
    writer.finish()
    return bytearray(stream.getvalue())


def test_round_trip_returns_all_documents_in_order(spark, tmp_path, configured):
    store_path = str(tmp_path / "a store")
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 10 * seed) for seed in range(40))]
    ids = [(n * 37) % 101 - 50 for n in range(len(texts))]
    docs = make_documents(
        spark, [*texts, texts[-1], "nameless"], ids=[*ids, ids[-1], None]
    )
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_tokens(docs, tokenizer_path(TOKENIZER), store_path, file_bytes=3000)

    expected = [
        token_ids(TOKENIZER, texts[ids.index(doc_id)]) for doc_id in sorted(ids)
    ]
    offsets = accumulate(map(len, expected), initial=0)
    assert collect_rows(read_tokens(spark, store_path)) == [
        (doc_id, offset, len(tokens), np.array(tokens, "<u4").tobytes())
        for doc_id, offset, tokens in zip(sorted(ids), offsets, expected, strict=False)
    ]

    index = collect_rows(spark.read.parquet(f"{store_path}/index"), "start", "file")
    file_names = list(dict.fromkeys(name for _, name in index))
    compressed = b"".join(
        Path(store_path, "frames", name).read_bytes() for name in file_names
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(file_names) > 4 and np.frombuffer(decompressed, "<u2").tolist() == [
        *chain(*expected)
    ]


def test_only_requested_frames_are_decompressed(spark, output):
    docs = make_documents(spark, [generate_text(seed, 50) for seed in range(3)])
    # Simulate a partial file left by a failed task.
    Path(output, "frames").mkdir(parents=True)
    Path(output, "frames", "unfinished").write_bytes(b"\x28\xb5")
    write_tokens(docs, tokenizer_path(TOKENIZER), output)
    first_file = min(Path(output, "frames").glob("*.zst"))
    first_file.write_bytes(bytes(30) + first_file.read_bytes()[30:])

    requested_ids = create_literal_df(spark, [(2,), (2,), (9,), (None,)], "doc_id long")
    assert collect_rows(read_tokens(spark, output, requested_ids), "doc_id") == [(2,)]
    with pytest.raises(Exception, match="frame 0"):
        read_tokens(spark, output).collect()
    with pytest.raises(FileExistsError):
        write_tokens(docs, tokenizer_path(TOKENIZER), output)


def test_empty_input_writes_empty_store(spark, output):
    write_tokens(make_documents(spark, []), tokenizer_path(TOKENIZER), output)
    assert collect_rows(read_tokens(spark, output)) == []


def test_corrupt_token_fails_checksum_only_in_affected_frame():
    content = serialize_token_ids([[70_000, 123_456_789, 2], [5, 2]])
    content[content.index((123_456_789).to_bytes(4, "little"))] ^= 1
    reader = FrameReader(io.BytesIO(content))
    assert reader.token_ids(1).tolist() == [5, 2]
    with pytest.raises(DamagedFileError, match="checksum"):
        reader.token_ids(0)


@pytest.mark.parametrize(
    "kept", [slice(0, 0), slice(0, -1), slice(1, None), slice(-12, None)]
)
def test_truncated_file_is_rejected(kept):
    with pytest.raises(DamagedFileError):
        FrameReader(io.BytesIO(serialize_token_ids([[1, 2], [3, 2]])[kept]))
