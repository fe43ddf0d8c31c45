"""Comparison of two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_differences(left: DataFrame, right: DataFrame, keys: list[str], tolerance: float = 1e-9) -> DataFrame:
    """Every difference between two tables that share their columns and unique keys.

    One row per key and differing column, with both values as text; a row that one
    side lacks gives a single difference with the column name NULL and ``missing_in``
    set to left or right.  Doubles may differ by ``tolerance`` times their size.
    """
    values = [c for c in left.columns if c not in keys]
    sides = [t.select(*keys, F.struct(*values).alias(side)) for t, side in ((left, "left"), (right, "right"))]
    joined = sides[0].join(sides[1], keys, "full")

    def differs(column: str) -> Column:
        a, b = F.col(f"left.{column}"), F.col(f"right.{column}")
        same = a.eqNullSafe(b)
        if left.schema[column].dataType.typeName() == "double":
            same |= F.coalesce(F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b), F.lit(1.0)), F.lit(False))
        return ~same

    def difference(column: str) -> Column:
        texts = [F.col(f"{side}.{column}").cast("string").alias(f"{side}_value") for side in ("left", "right")]
        return F.when(differs(column), F.struct(F.lit(column).alias("column"), *texts, F.lit(None).cast("string").alias("missing_in")))

    absent = F.when(F.col("left").isNull(), "left").when(F.col("right").isNull(), "right")
    nothing = [F.lit(None).cast("string").alias(c) for c in ("column", "left_value", "right_value")]
    lost = F.array(F.struct(*nothing, absent.alias("missing_in")))
    found = F.when(absent.isNotNull(), lost).otherwise(F.array_compact(F.array(*map(difference, values))))
    return joined.select(*keys, F.inline(found))
