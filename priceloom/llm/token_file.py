"""Reader and writer for token id files in the Zstandard seekable format.

File layout:

1. The little-endian token ids of all documents, split into independently compressed frames.
2. The document index: a skippable frame with the bytes per token id and each document's id and
   length.
3. The seek table: each frame's compressed size, decompressed size and checksum (the low 32 bits of
   its XXH64).

A reader locates a document with the index and the seek table, and decompresses only the frames it
spans. Any other Zstandard decoder reads the file as a plain stream of token ids.
"""

from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from priceloom.llm.words import lengths_to_offsets

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

# Magic numbers and layouts of the Zstandard seekable format.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER_DTYPE = np.dtype([("magic", "<u4"), ("size", "<u4")])
_FOOTER_DTYPE = np.dtype([("frames", "<u4"), ("flags", "u1"), ("magic", "<u4")])
_FRAME_DTYPE = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class CorruptFileError(ValueError):
    """Raised when a token file is truncated, corrupted or in an unexpected format."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return np.array((magic, len(content)), _HEADER_DTYPE).tobytes() + content


class TokenFileWriter:
    """Streaming writer that flushes full frames and buffers the index and seek table until ``finish``."""

    def __init__(self, stream: BinaryIO, id_bytes: int, frame_tokens: int) -> None:
        self._stream = stream
        self._id_bytes = id_bytes
        self._frame_bytes = frame_tokens * id_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = bytearray()
        self._frames: list[tuple[int, int, int]] = []
        self._documents = bytearray([id_bytes])

    def add(self, documents: np.ndarray, token_ids: np.ndarray) -> None:
        """Append ``DOCUMENT_DTYPE`` records and their concatenated token ids."""
        self._documents += documents.tobytes()
        self._pending += token_ids.astype(f"<u{self._id_bytes}").tobytes()
        while len(self._pending) >= self._frame_bytes:
            self._write_frame()

    def finish(self) -> np.ndarray:
        """Flush the last frame, write the index and seek table, and return all document records."""
        if self._pending:
            self._write_frame()
        self._write(
            _build_skippable_frame(
                _SKIPPABLE_MAGIC, self._compressor.compress(self._documents)
            ),
            b"",
        )
        footer = np.array(
            (len(self._frames), _CHECKSUM_FLAG, _SEEKABLE_MAGIC), _FOOTER_DTYPE
        ).tobytes()
        seek_table = np.array(self._frames, _FRAME_DTYPE).tobytes()
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer)
        )
        return np.frombuffer(self._documents, DOCUMENT_DTYPE, offset=1)

    def _write_frame(self) -> None:
        content = bytes(self._pending[: self._frame_bytes])
        del self._pending[: self._frame_bytes]
        self._write(self._compressor.compress(content), content)

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))


class TokenFileReader:
    """Random-access reader. ``documents`` holds the records and ``starts`` their token offsets."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, 2) - _FOOTER_DTYPE.itemsize
        num_frames, flags, magic = np.frombuffer(
            self._read(footer_offset, _FOOTER_DTYPE.itemsize), _FOOTER_DTYPE
        ).item()
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC) or not num_frames:
            raise CorruptFileError("the file does not end with a seek table")
        table_bytes = num_frames * _FRAME_DTYPE.itemsize
        self._frames = np.frombuffer(
            self._read(footer_offset - table_bytes, table_bytes), _FRAME_DTYPE
        )
        self._offsets = lengths_to_offsets(self._frames["stored"])
        self._bounds = lengths_to_offsets(self._frames["size"])
        if self._offsets[-1] + _HEADER_DTYPE.itemsize + table_bytes != footer_offset:
            raise CorruptFileError("the seek table does not fit the file")
        self._latest = (-1, b"")

        index = self._decompress(self._stored(num_frames - 1)[_HEADER_DTYPE.itemsize :])
        self._id_bytes = index[0]
        self.documents = np.frombuffer(index, DOCUMENT_DTYPE, offset=1)
        self.starts = lengths_to_offsets(self.documents["n_tokens"])

    def ids(self, position: int) -> np.ndarray:
        """Return the token ids of the document at ``position`` in the file."""
        start, end = (self.starts[position : position + 2] * self._id_bytes).tolist()
        frame_index = int(np.searchsorted(self._bounds, start, side="right")) - 1
        parts = []
        while (frame_start := int(self._bounds[frame_index])) < end:
            parts.append(
                self._frame(frame_index)[
                    max(start - frame_start, 0) : end - frame_start
                ]
            )
            frame_index += 1
        return np.frombuffer(b"".join(parts), f"<u{self._id_bytes}")

    def _frame(self, frame_index: int) -> bytes:
        if self._latest[0] != frame_index:
            content = self._decompress(self._stored(frame_index))
            _, size, checksum = self._frames[frame_index].item()
            if (len(content), _checksum(content)) != (size, checksum):
                raise CorruptFileError(
                    f"frame {frame_index} does not match its checksum"
                )
            self._latest = (frame_index, content)
        return self._latest[1]

    def _stored(self, frame_index: int) -> bytes:
        return self._read(
            int(self._offsets[frame_index]), int(self._frames["stored"][frame_index])
        )

    def _read(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is too short")
        self._stream.seek(offset)
        return self._stream.read(length)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(str(error)) from error
