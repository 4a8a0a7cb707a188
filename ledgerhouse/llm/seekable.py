"""A seekable file format for token ids that supports reading single documents without decompressing the whole file.

    frame 0 | frame 1 | ... | document index | seek table

Each frame is an independent Zstandard frame holding the little-endian token ids of whole documents. The seek table
follows the Zstandard seekable format: it stores each frame's compressed size, decompressed size and the low 32 bits
of the XXH64 of its content. The document index stores the token id width, and each document's id and token count.
The index and seek table are skippable frames, so any Zstandard decoder decompresses the file to the raw token ids.
"""

from __future__ import annotations

import struct
from collections.abc import Collection, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from ledgerhouse.llm.words import RaggedArray, lengths_to_offsets, chunk_slices

# Magic numbers and layouts of the Zstandard seekable format, plus a separate skippable magic number for the index.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_INDEX_MAGIC = 0x184D2A50
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_FRAME_DTYPE = np.dtype(
    [("compressed", "<u4"), ("decompressed", "<u4"), ("checksum", "<u4")]
)

_INDEX_HEADER = struct.Struct("<IB")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class TokenFileWriter:
    """Appends documents, each with at least one token, to a stream. The file is only valid after `finish`."""

    def __init__(
        self, stream: BinaryIO, id_bytes: int, frame_bytes: int, level: int = 3
    ):
        self.n_tokens = 0
        self._stream = stream
        self._id_bytes = id_bytes
        self._tokens_per_frame = frame_bytes // id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frames: list[tuple[int, int, int]] = []
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]

    def append(self, doc_ids: pa.Array, tokens: RaggedArray) -> None:
        """Write documents in frames of at most `frame_bytes`. An oversized document gets its own frame."""
        documents = np.empty(len(tokens), _DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
        documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        documents["n_tokens"] = tokens.lengths
        self._documents.append(documents)
        self.n_tokens += len(tokens.values)
        for doc_slice in chunk_slices(tokens.offsets, self._tokens_per_frame):
            token_ids = tokens.values[
                tokens.offsets[doc_slice.start] : tokens.offsets[doc_slice.stop]
            ]
            content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
            self._write_frame(self._compressor.compress(content), content)

    def finish(self) -> np.ndarray:
        """Write the index and seek table. Return the index: `doc_id`, `has_id` and `n_tokens` for each document."""
        documents = np.concatenate(self._documents)
        checksum = _checksum(bytes([self._id_bytes]) + documents.tobytes())
        self._write_frame(
            _pack_skippable_frame(
                _INDEX_MAGIC,
                _INDEX_HEADER.pack(checksum, self._id_bytes) + documents.tobytes(),
            )
        )
        footer = _FOOTER.pack(len(self._frames), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        self._stream.write(
            _pack_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._frames, _FRAME_DTYPE).tobytes() + footer,
            )
        )
        return documents

    def _write_frame(self, frame: bytes, content: bytes = b"") -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))


class TokenFileReader:
    """Random-access reader for a token file. Only the index and seek table are read on open."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = stream.seek(0, 2)
        num_frames, _, magic = _FOOTER.unpack(
            self._read(file_size - _FOOTER.size, file_size)
        )
        if magic != _SEEKABLE_MAGIC or num_frames == 0:
            raise CorruptTokenFileError("the file does not end with a seek table")
        table_start = file_size - _FOOTER.size - num_frames * _FRAME_DTYPE.itemsize
        self._frames = np.frombuffer(
            self._read(table_start, file_size - _FOOTER.size), _FRAME_DTYPE
        )
        self._frame_offsets = lengths_to_offsets(
            self._frames["compressed"].astype(np.int64)
        )
        if self._frame_offsets[-1] != table_start - _SKIPPABLE_HEADER.size:
            raise CorruptTokenFileError(
                "the seek table does not fit the size of the file"
            )

        index = self._read(*self._frame_offsets[-2:])[_SKIPPABLE_HEADER.size :]
        checksum, self._id_bytes = _INDEX_HEADER.unpack_from(index)
        if checksum != _checksum(index[_INDEX_HEADER.size - 1 :]):
            raise CorruptTokenFileError("the document index fails its checksum")
        self._documents = np.frombuffer(
            index, _DOCUMENT_DTYPE, offset=_INDEX_HEADER.size
        )
        self._starts = lengths_to_offsets(self._documents["n_tokens"].astype(np.int64))
        self._frame_starts = (
            lengths_to_offsets(self._frames["decompressed"].astype(np.int64))
            // self._id_bytes
        )

    def read(
        self, doc_ids: Collection[int] | None = None
    ) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield (doc_id, token offset in this file, token ids) for the given documents, or all if `doc_ids` is None.

        Only the frames containing those documents are read, decompressed and validated.
        """
        rows = np.arange(len(self._documents))
        if doc_ids is not None:
            rows = rows[
                self._documents["has_id"]
                & np.isin(self._documents["doc_id"], list(doc_ids))
            ]
        frames = np.searchsorted(self._frame_starts, self._starts[rows], "right") - 1
        cached_frame, token_ids = None, None
        for document, start, frame in zip(
            self._documents[rows], self._starts[rows].tolist(), frames.tolist()
        ):
            doc_id, has_id, n_tokens = document.item()
            if frame != cached_frame:
                cached_frame = frame
                token_ids = self._frame(frame)
            offset_in_frame = start - self._frame_starts[frame]
            yield doc_id if has_id else None, start, token_ids[
                offset_in_frame : offset_in_frame + n_tokens
            ]

    def _frame(self, frame_idx: int) -> np.ndarray:
        try:
            content = self._decompressor.decompress(
                self._read(*self._frame_offsets[frame_idx : frame_idx + 2])
            )
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"frame {frame_idx} cannot be decompressed"
            ) from error
        if (len(content), _checksum(content)) != self._frames[frame_idx].item()[1:]:
            raise CorruptTokenFileError(f"frame {frame_idx} fails its checksum")
        return np.frombuffer(content, f"<u{self._id_bytes}")

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptTokenFileError("the file is cut off")
        self._stream.seek(int(start))
        return self._stream.read(int(end - start))
