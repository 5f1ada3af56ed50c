"""Ids in half their length for joins and groups, since 32 hex digits barely compress on their way between executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_COLUMNS = ("order_id", "customer_id", "customer_unique_id", "product_id", "seller_id")
_DIGITS = 32
# Any other id gets so many blanks in front that it's longer than a shortened one, and so never equal to it.
_MARK = " " * (_DIGITS // 2 + 1)


def _short(name: str) -> Column:
    is_hex = F.col(name).rlike(rf"^[0-9a-f]{{{_DIGITS}}}\z")
    return F.when(is_hex, F.unhex(name).cast("string")).otherwise(F.concat(F.lit(_MARK), name))


def _whole(name: str) -> Column:
    return (F.when(F.octet_length(name) == _DIGITS // 2, F.lower(F.hex(name)))
            .otherwise(F.expr(f"substring({name}, {len(_MARK) + 1})")))


def short_ids(df: DataFrame) -> DataFrame:
    """``df`` with its ids in short form, for joins and groups: equal where the ids are equal, but not sorted as they are.

    Shorten once, before the first join, and undo it once, after the last: Spark copies both formulas into its filters.
    """
    return df.withColumns({c: _short(c) for c in df.columns if c in ID_COLUMNS})


def whole_ids(df: DataFrame) -> DataFrame:
    """Undo :func:`short_ids`."""
    return df.withColumns({c: _whole(c) for c in df.columns if c in ID_COLUMNS})
