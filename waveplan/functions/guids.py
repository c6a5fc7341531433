"""GUID codecs.

Directory GUIDs are 16 bytes whose first three fields (4, 2 and 2 bytes) are
stored little-endian. The text form is lower-case 8-4-4-4-12 hex; the cloud
anchor (immutable ID) is the base64 of the 16 stored bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _swap_fields(h: Column) -> Column:
    """Reorder 32 hex digits between text order and stored byte order.

    The swap of the first three fields is its own inverse.
    """
    order = [(7, 2), (5, 2), (3, 2), (1, 2), (11, 2), (9, 2), (15, 2), (13, 2), (17, 16)]
    return F.concat(*[F.substring(h, pos, n) for pos, n in order])


def guid_from_bytes(c) -> Column:
    """Text GUID of a 16-byte binary value; NULL for any other length."""
    b = _c(c)
    h = F.lower(_swap_fields(F.hex(b)))
    text = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
    return F.when(F.octet_length(b) == 16, text)


def immutable_id(c) -> Column:
    """Cloud anchor of a text GUID: base64 of its 16 bytes in stored order.

    NULL when the text is not a 36-character GUID.
    """
    g = _c(c)
    digits = F.regexp_replace(g, "-", "")
    valid = (F.length(g) == 36) & digits.rlike("^[0-9A-Fa-f]{32}$")
    return F.when(valid, F.base64(F.unhex(_swap_fields(digits))))
