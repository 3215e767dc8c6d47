"""General column helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# (start, length) of each group of hexadecimal digits in a UUID.
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return coalesce_zero(F.sum(F.when(condition, to_column(value))))


def stable_id(namespace: str, *key_cols: ColumnOrName) -> Column:
    """Hash a natural key into a deterministic UUID-formatted id, so task retries produce the same id.

    Each key value is length-prefixed so that distinct keys cannot concatenate to the same string.
    """
    key_parts = [F.lit(namespace)]
    for key_col in key_cols:
        text = to_column(key_col).cast("string")
        key_parts += [F.coalesce(F.octet_length(text), F.lit(-1)), text]
    digest = F.md5(F.concat_ws(":", *key_parts))
    return F.concat_ws(
        "-", *(F.substring(digest, start, length) for start, length in _UUID_GROUPS)
    )


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, preserving their order."""
    return F.array_remove(
        F.array(
            *(
                F.when(condition, label).otherwise("")
                for label, condition in conditions.items()
            )
        ),
        "",
    )
