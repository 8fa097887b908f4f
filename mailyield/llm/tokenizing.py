"""Batch tokenization that caches token ids so each distinct word is encoded only once.

BPE tokenizers pre-tokenize text into words and encode each word independently. Texts can therefore
be split at the same boundaries, and the token ids of the resulting fragments cached.
"""

import os
import string
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mailyield.llm.arrays import Ragged, sizes_to_offsets, split_by_weight

END_ID = 2
# The fragment cache is scanned once per chunk, so chunks are larger here than elsewhere.
TOKEN_CHUNK_BYTES = 5 * 2**20
_MEMORY_BYTES = 32 * 2**20
_BYTES_PER_CALL = 2**16

# UTF-8 lead bytes that never start a whitespace character.
_NON_WHITESPACE_LEAD_BYTES = [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
# Every three-item sequence of these is used to check that splitting is safe for a tokenizer.
_PROBE_TEXTS = ["The", "é", "'s", "12", ".", "!?", " ", "  ", "\n", "\n\n", "\t"]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file, under ``$TOKENIZER_DIR`` by default.

    The file must be available at the same path on every executor.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def as_binary(ids: Ragged) -> pa.Array:
    """Serialize each row of token ids as little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer(ids.offsets * 4),
        pa.py_buffer(np.asarray(ids.values, "<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(pa.binary())


class Encoder:
    """A faster, cached equivalent of ``tokenizer.encode(text, add_special_tokens=False).ids``.

    Falls back to encoding whole texts if splitting them changes the tokenizer's output.
    """

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = _MEMORY_BYTES):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        id_type = pa.uint16() if tokenizer.get_vocab_size() <= 2**16 else pa.uint32()
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(id_type))

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation = bytes(
            set(string.punctuation.encode()) - set("".join(added_tokens).encode())
        )
        letters = string.ascii_letters.encode()
        self._is_letter, self._is_sign, self._is_solid = (
            np.isin(np.arange(256), [*byte_values])
            for byte_values in (
                letters,
                punctuation,
                [*letters, *punctuation, *b"0123456789", *_NON_WHITESPACE_LEAD_BYTES],
            )
        )
        probes = ["".join(parts) for parts in product(_PROBE_TEXTS, repeat=3)]
        probes += [
            f"a{context}{token}{context}b"
            for token in added_tokens
            for context in _PROBE_TEXTS
        ]
        self.cuts_texts = True
        split_ids = [ids.tolist() for ids in self.encode(pa.array(probes))]
        self.cuts_texts = split_ids == self._ask(pa.array(probes)).to_pylist()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        fragments, text_offsets = self._cut(texts.cast(pa.large_string()))
        dict_encoded = fragments.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        # Growing the cache leaves its old buffers in the pool, too small for the next resize.
        pa.default_memory_pool().release_unused()
        return Ragged(
            ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(np.int64)
        )

    def encode_documents(self, texts: pa.Array, eos_id: int) -> Ragged:
        """Return the token ids of each text with ``eos_id`` appended."""
        ids = self.encode(texts)
        ids_with_eos = np.insert(ids.values.astype(np.uint32), ids.offsets[1:], eos_id)
        return Ragged(ids_with_eos, sizes_to_offsets(ids.sizes + 1))

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts, returning a flat fragment array and each text's offset into it."""
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8
        )
        data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
        text_offsets = text_offsets - text_offsets[0]
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_texts and len(data) > 1:
            next_is_non_space = self._is_solid[data[1:]]
            is_newline = data[:-1] == ord("\n")
            # Split before the space or newline preceding a word, unless the word starts a new text.
            is_boundary[:-2] = next_is_non_space & (
                is_newline | (data[:-1] == ord(" "))
            )
            is_boundary[text_offsets - 1] = False
            # Also split after such a newline, and between a word and its trailing punctuation.
            is_boundary[1:-1] |= next_is_non_space & is_newline
            is_boundary[1:-1] |= self._is_letter[data[:-1]] & self._is_sign[data[1:]]
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(fragment_offsets), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_string(), len(fragment_offsets) - 1, buffers
        )
        return fragments, np.searchsorted(fragment_offsets, text_offsets)

    def _recall(self, fragments: pa.Array) -> pa.Array:
        """Look up the token ids of distinct fragments, encoding and caching any misses."""
        if self._known.nbytes + self._known_ids.nbytes > self._memory_bytes:
            # Evict the newer half, since frequent words tend to be cached first.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        fragment_indices = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(fragment_indices >= 0)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        if len(misses):
            new_fragments = fragments.take(misses)
            self._known_ids = pa.concat_arrays(
                [self._known_ids, self._ask(new_fragments)]
            )
            self._known = pa.concat_arrays([self._known, new_fragments])
        return self._known_ids.take(cache_indices)

    def _ask(self, texts: pa.Array) -> pa.Array:
        id_batches = []
        for batch_slice in split_by_weight(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            batch = texts[batch_slice].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], self._known_ids.type)
            )
        return pa.concat_arrays(id_batches)


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return the per-process encoder for a tokenizer file, reusing its cache across tasks."""
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_file(path))
