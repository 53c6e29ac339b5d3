"""Deterministic surrogate keys.

Keys are the lower-case hex MD5 of the business key's text, so every table can
recompute a foreign key without joining to its dimension.  There is no table
prefix: team 1 and player 1 share a key, which is harmless because keys are
only compared within one relationship.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the parts of a composite key.
KEY_SEPARATOR = "||"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(c: Column | str) -> Column:
    """MD5 of the value's decimal text; NULL stays NULL.

    Floating-point keys are not supported: ``1`` and ``1.0`` would hash apart.
    """
    return F.md5(_col(c).cast("string"))


def composite_key(*cols: Column | str) -> Column:
    """MD5 of the parts' text joined by ``||``; NULL parts count as empty text.

    The result is never NULL: an all-NULL key hashes ``'||'``.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))
