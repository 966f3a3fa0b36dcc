"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially; the seek table of frame sizes enables random access.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

from rentlake.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Magic numbers and little-endian struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"


class SeekableWriter:
    """Appends items to a file, packing as many per frame as fit in `frame_bytes`. An item never spans two frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int = 3):
        self.bytes_written = 0
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, item: bytes) -> tuple[int, int]:
        """Append an item and return its frame index and its offset within the decompressed frame."""
        if len(self._open_frame) + len(item) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._open_frame)
        self._open_frame += item
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._open_frame:
            frame = self._compressor.compress(self._open_frame)
            self._file.write(frame)
            self._entries.append(struct.pack(_ENTRY, len(frame), len(self._open_frame)))
            self.bytes_written += len(frame)
            self._open_frame.clear()


class SeekableReader:
    """Provides random access to a `SeekableWriter` file, reading only the seek table and the requested frames."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_bytes = struct.calcsize(_FOOTER)
        entry_bytes = struct.calcsize(_ENTRY)
        file.seek(-footer_bytes, 2)
        n_frames, flags, magic = struct.unpack(_FOOTER, file.read(footer_bytes))
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("The file does not end in a seek table")
        file.seek(-footer_bytes - n_frames * entry_bytes, 2)
        entries = struct.iter_unpack(_ENTRY, file.read(n_frames * entry_bytes))
        self._starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Decompress the frame at `index` and verify its checksum."""
        self._file.seek(self._starts[index])
        return zstandard.decompress(
            self._file.read(self._starts[index + 1] - self._starts[index])
        )
