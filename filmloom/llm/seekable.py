"""The Zstandard seekable format: independent frames, followed by a seek table.

The table is a skippable frame, so any Zstandard tool can decompress the whole file. It stores each
frame's compressed size, its decompressed size and the low 32 bits of the XXH64 of its content.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from filmloom.llm.blocks import sizes_to_offsets

# The format's magic numbers and the seek table's checksum flag.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to an open file."""

    def __init__(self, file: pa.NativeFile, level: int):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def write(self, content: bytes) -> None:
        """Compress ``content`` and append it as one frame."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )

    def finish(self) -> None:
        """Finalize the file by writing its seek table."""
        n_frames = len(self._entries) // struct.calcsize(_ENTRY)
        table = self._entries + struct.pack(
            _FOOTER, n_frames, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._file.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Reads frames of an open file by index. Corruption raises a ValueError containing ``name``."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file, self._name = file, name
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER)
        table_end = file.size() - footer_size
        self._require(table_end > 0, "it is cut short")
        n_frames, *flags_and_magic = struct.unpack(
            _FOOTER, file.read_at(footer_size, table_end)
        )
        table_start = table_end - n_frames * struct.calcsize(_ENTRY)
        self._require(
            flags_and_magic == [_HAS_CHECKSUMS, _SEEKABLE_MAGIC] and table_start > 0,
            "it has no seek table",
        )
        table = np.frombuffer(file.read_at(table_end - table_start, table_start), "<u4")
        compressed_sizes, self._sizes, self._checksums = table.reshape(-1, 3).T
        self._bounds = sizes_to_offsets(compressed_sizes)
        frames_end = table_start - struct.calcsize(_HEADER)
        self._require(
            self._bounds[-1] == frames_end, "its seek table does not fit its frames"
        )

    def __len__(self) -> int:
        return len(self._sizes)

    def _require(self, condition: bool, reason: str) -> None:
        if not condition:
            raise ValueError(f"{self._name} is damaged: {reason}.")

    def read(self, index: int) -> bytes:
        """Return one frame's decompressed content, verified against its checksum."""
        start, end = self._bounds[index : index + 2].tolist()
        frame = self._file.read_at(end - start, start)
        try:
            size_matches = zstandard.frame_content_size(frame) == self._sizes[index]
            content = self._decompressor.decompress(frame) if size_matches else None
        except zstandard.ZstdError:
            content = None
        is_valid = content is not None and _checksum(content) == self._checksums[index]
        self._require(is_valid, f"frame {index} fails its checksum")
        return content
