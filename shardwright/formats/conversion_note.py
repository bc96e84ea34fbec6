"""Provenance metadata stored in a converted JPEG's comment: its source and conversion options.

The comment directly follows the JFIF segment and contains ``shardwright 2`` followed by the
space-separated fields of :class:`ConversionNote`. Because it is embedded in the file, it cannot get
out of sync with the image.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

from shardwright.formats import jpeg

# A note always ends within this many bytes of the start of the file.
HEADER_READ_BYTES = 256

_NOTE_PREFIX = b"shardwright 2 "
_FIELD_TYPES = (str, str, int, int, int, int, int, float, int, int)


class ConversionNote(NamedTuple):
    """Conversion metadata for one JPEG.

    ``bare_bytes`` and ``bare_crc32`` are the size and checksum of the JPEG without its note, and
    are used to detect corruption.
    """

    options_digest: str
    source_md5: str
    source_bytes: int
    source_width: int
    source_height: int
    width: int
    height: int
    mean_level: float
    bare_bytes: int
    bare_crc32: int

    def vouches_for(self, content: bytes) -> bool:
        """Return whether the file this note was read from still matches the recorded checksum."""
        return zlib.crc32(jpeg.strip_comment(content)) == self.bare_crc32

    def attach(self, encoded: bytes) -> bytes:
        return jpeg.insert_comment(
            encoded, _NOTE_PREFIX + " ".join(map(str, self)).encode()
        )

    @classmethod
    def read(cls, header: bytes, file_size: int) -> ConversionNote | None:
        """Parse the note from a file's leading bytes.

        Return None if the note is missing or malformed, or if ``file_size`` does not match it.
        """
        comment = jpeg.read_comment(header)
        if not comment.startswith(_NOTE_PREFIX):
            return None
        try:
            tokens = comment.removeprefix(_NOTE_PREFIX).decode().split()
            note = cls(
                *(
                    field_type(token)
                    for field_type, token in zip(_FIELD_TYPES, tokens, strict=True)
                )
            )
        except ValueError:
            return None
        size_matches = (
            note.bare_bytes + jpeg.SEGMENT_OVERHEAD + len(comment) == file_size
        )
        return note if size_matches else None
