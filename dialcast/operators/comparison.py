"""Differences between two states of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str = "call_id") -> DataFrame:
    """One row per key that isn't the same in both tables.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns`` names
    the differing columns of a changed row in the order of ``new``, joined by
    commas. Null equals null only. Keys are unique in each table.
    """
    values = [c for c in new.columns if c != key]
    both = old.select(key, F.struct(*values).alias("old")).join(new.select(key, F.struct(*values).alias("new")), key, "full")
    differs = {c: ~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")) for c in values}
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    names = F.concat_ws(",", *[F.when(differing, F.lit(c)) for c, differing in differs.items()])
    return both.where(reduce(lambda a, b: a | b, differs.values(), F.col("old").isNull() | F.col("new").isNull())).select(
        key, change.alias("change"), F.when(change == "changed", names).alias("changed_columns")
    )
