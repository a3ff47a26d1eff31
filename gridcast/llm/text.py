"""Reading whole texts as UTF-8 bytes inside Arrow tasks.

Bytes are enough for everything the corpus operators cut texts into: word
borders are ASCII characters, and a byte of 128 or more always belongs to a
character outside ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Letters and digits stay (A-Z in lower case), as does every byte of a character
# outside ASCII; all other ASCII characters separate terms.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as bytes; null reads as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return pc.fill_null(pc.cast(column, kind), b"").to_pylist()


def chunks(texts: list[bytes], size: int = 4 << 20) -> Iterator[list[bytes]]:
    """The texts in lists of about ``size`` bytes, to bound what is worked on at once."""
    chunk, held = [], 0
    for t in texts:
        chunk.append(t)
        held += len(t)
        if held >= size:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def terms(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and characters outside ASCII."""
    return text.translate(_TERM_BYTES).split()


def words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return text.split()
