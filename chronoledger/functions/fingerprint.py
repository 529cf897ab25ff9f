"""Row fingerprints of change-log rows.

The fingerprint is SHA-256 over the six log columns rendered as text and joined with no
separator: the key as decimal text, timestamps as epoch-seconds text (see
:func:`chronoledger.functions.timestamps.epoch_text`), and each NULL replaced by a marker.
Without a separator two different rows can share an input, so the fingerprint is stored
with a version but never used as its identity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import LOG_COLS, NULL_MARKER
from .timestamps import epoch_text


def _field_text(df_types: dict[str, T.DataType], name: str) -> Column:
    dtype = df_types.get(name)
    c = F.col(name)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = epoch_text(c.cast("timestamp_ntz"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_MARKER))


def fingerprint_input(types: dict[str, T.DataType], cols: list[str] = LOG_COLS) -> Column:
    """The text that is hashed: each column as text, NULL as the marker, no separator."""
    return F.concat(*[_field_text(types, c) for c in cols])


def row_hash(types: dict[str, T.DataType], cols: list[str] = LOG_COLS) -> Column:
    """32-byte SHA-256 of :func:`fingerprint_input`, as binary."""
    return F.unhex(F.sha2(fingerprint_input(types, cols), 256))


def with_row_hash(df, name: str = "hash", cols: list[str] = LOG_COLS):
    """``df`` with its fingerprint column added (or replaced)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumn(name, row_hash(types, cols))
