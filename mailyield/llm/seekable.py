"""Token files in the Zstandard seekable format, with one independent frame per document.

A file contains the document frames, then a skippable frame with the token id width and the
document ids, then the seek table. For every frame the table stores its compressed size, its
decompressed size and the low 32 bits of its content's XXH64. All numbers are little-endian. Any
Zstandard tool can decompress a whole file to its token ids.
"""

import struct
from array import array
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from mailyield.llm.arrays import sizes_to_offsets

# Magic numbers and layouts of the seekable format.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_FRAME_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class DamagedFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _FRAME_HEADER.pack(magic, len(content)) + content


class FrameWriter:
    """Appends documents to a stream; the file is readable once ``finish`` has been called."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()
        self._doc_ids = array("q")
        self.size = 0

    def append(self, doc_id: int, token_ids: np.ndarray) -> None:
        """Write one document as an independent frame."""
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write(self._compressor.compress(content), content)
        self._doc_ids.append(doc_id)

    def finish(self) -> None:
        """Write the document ids and the seek table."""
        metadata = bytes([self._id_bytes]) + np.asarray(self._doc_ids, "<i8").tobytes()
        self._write(_build_skippable_frame(_SKIPPABLE_MAGIC, metadata), b"")
        footer = _FOOTER.pack(len(self._doc_ids) + 1, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))
        self.size += len(frame)


class FrameReader:
    """Loads a file's seek table and metadata once, then reads frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = stream.seek(0, 2) - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(self._read(table_end, _FOOTER.size))
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise DamagedFileError("the file does not end in a seek table")
        seek_table = self._read(
            table_end - num_frames * _ENTRY.size, num_frames * _ENTRY.size
        )
        self._entries = np.frombuffer(seek_table, "<u4").reshape(num_frames, 3)
        self._starts = sizes_to_offsets(self._entries[:, 0])
        if self._starts[-1] + _FRAME_HEADER.size + len(seek_table) != table_end:
            raise DamagedFileError("the seek table does not add up to the file's size")
        metadata = self._frame(num_frames - 1)[_FRAME_HEADER.size :]
        self._id_bytes = metadata[0]
        self.doc_ids = np.frombuffer(metadata[1:], "<i8")

    def token_ids(self, frame_index: int) -> np.ndarray:
        """Return a frame's token ids, validating its size and checksum against the seek table."""
        _, size, checksum = self._entries[frame_index].tolist()
        try:
            content = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise DamagedFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if (len(content), _checksum(content)) != (size, checksum):
            raise DamagedFileError(f"frame {frame_index} does not match its checksum")
        return np.frombuffer(content, f"<u{self._id_bytes}")

    def _frame(self, frame_index: int) -> bytes:
        return self._read(
            int(self._starts[frame_index]), int(self._entries[frame_index, 0])
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise DamagedFileError("the file is cut short")
        self._stream.seek(offset)
        return self._stream.read(size)
