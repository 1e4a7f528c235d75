"""Read and write files of many small gzip members, where the per-member overhead of ``gzip.GzipFile`` dominates."""

import io
import re
import zlib
from contextlib import suppress

GZIP_MAGIC = b"\x1f\x8b"

_MEMBER_HEADER = re.compile(GZIP_MAGIC + b"\x08")
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Keep chunks small, because the unused bytes in a member's last chunk are copied.
_READ_CHUNK_BYTES = 16 << 10


def compress_member(data: bytes, level: int) -> bytes:
    """Compress the data into a single gzip member."""
    return zlib.compress(data, level, _GZIP_WBITS)


class GzipMemberReader(io.RawIOBase):
    """Reads concatenated gzip members as one decompressed stream, skipping zero padding between members.

    Reading raises ``zlib.error`` on a corrupt member and ``EOFError`` on a truncated one. Call ``skip_damage`` to
    resume after either error.
    """

    def __init__(self, fileobj: io.BufferedReader) -> None:
        self._packed = fileobj
        self._piece = b""
        self._member = None
        self._member_start = 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            chunk := self._piece or self._packed.read(_READ_CHUNK_BYTES)
        ) or self._member:
            if content := self._inflate(chunk, len(buffer)):
                buffer[: len(content)] = content
                return len(content)
            if self._member and not chunk:
                raise EOFError("The last gzip member has no end.")
        return 0

    def skip_damage(self, prefix: bytes) -> None:
        """Seek to the first member after the start of the corrupt one whose content begins with ``prefix``.

        Reading a corrupt member can overrun later members, so the search doesn't start at the current position.
        """
        self._piece, self._member, offset = b"", None, self._member_start + 1
        while self._packed.seek(offset) and (
            window := self._packed.read(2 * _READ_CHUNK_BYTES)
        ):
            for header in _MEMBER_HEADER.finditer(
                window, 0, _READ_CHUNK_BYTES + len(GZIP_MAGIC)
            ):
                with suppress(zlib.error):
                    if (
                        zlib.decompressobj(_GZIP_WBITS).decompress(
                            window[header.start() :], len(prefix)
                        )
                        == prefix
                    ):
                        self._packed.seek(offset + header.start())
                        return
            offset += _READ_CHUNK_BYTES

    def _inflate(self, chunk: bytes, max_length: int) -> bytes:
        if not self._member:
            self._piece = chunk = chunk.lstrip(b"\0")
            if not chunk:
                return b""
            self._member, self._member_start = zlib.decompressobj(
                _GZIP_WBITS
            ), self._packed.tell() - len(chunk)
        content, self._piece = (
            self._member.decompress(chunk, max_length),
            self._member.unconsumed_tail,
        )
        if self._member.eof:
            self._piece, self._member = self._member.unused_data, None
        return content
