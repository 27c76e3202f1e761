"""The Zstandard seekable format: independent frames, followed by a skippable frame containing the seek table.

Any Zstandard tool can decompress the whole file. A reader that supports the format gets random access to its frames.
"""

import struct
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from shelflens.llm.batches import lengths_to_offsets

# Magic numbers and struct layouts from the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
HEADER_FORMAT = "<II"
ENTRY_FORMAT = "<III"
FOOTER_FORMAT = "<IBI"


class Frame(NamedTuple):
    """A compressed frame and its entry in the seek table."""

    data: bytes
    entry: bytes


def compress_frame(content: bytes, level: int) -> Frame:
    """Compress ``content`` into a frame that can be decompressed independently."""
    data = zstandard.compress(content, level)
    return Frame(
        data, struct.pack(ENTRY_FORMAT, len(data), len(content), _checksum(content))
    )


def build_seek_table(frames: Sequence[Frame]) -> bytes:
    """Serialise the seek table to append after ``frames`` at the end of the file."""
    footer = struct.pack(FOOTER_FORMAT, len(frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
    body = b"".join(frame.entry for frame in frames) + footer
    return struct.pack(HEADER_FORMAT, SKIPPABLE_MAGIC, len(body)) + body


class SeekableReader:
    """Random-access reader for the frames of an open file, using its trailing seek table."""

    def __init__(self, file: pa.NativeFile) -> None:
        table_end = file.size() - struct.calcsize(FOOTER_FORMAT)
        n_frames, flags, magic = struct.unpack(
            FOOTER_FORMAT, file.read_at(struct.calcsize(FOOTER_FORMAT), table_end)
        )
        if (flags, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC):
            raise ValueError(
                "The file doesn't end with a seek table that has checksums."
            )
        entries = file.read_at(
            n_frames * struct.calcsize(ENTRY_FORMAT),
            table_end - n_frames * struct.calcsize(ENTRY_FORMAT),
        )
        self._file = file
        self._entries = np.frombuffer(entries, "<u4").reshape(n_frames, 3)
        self._offsets = lengths_to_offsets(self._entries[:, 0])

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of the frame at ``index``, verifying its checksum."""
        compressed_size, decompressed_size, checksum = self._entries[index].tolist()
        content = zstandard.decompress(
            self._file.read_at(compressed_size, self._offsets[index]), decompressed_size
        )
        if _checksum(content) != checksum:
            raise ValueError(f"Frame {index} is damaged.")
        return content


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
