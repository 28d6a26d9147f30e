"""Salted joins for keys that may hold a large share of the rows.

A hot key (one SKU can carry a third of all review lines) sends all of its
rows to one reducer in a shuffle join.  :func:`salted_left_join` first counts
rows per key with a map-side combined aggregate and keeps the keys above
``rows_per_task`` rows.  There can be at most ``total / rows_per_task`` of
them, so the list is bounded by construction and small enough to broadcast.
The hot keys' rows on the large side are spread over ``ceil(count /
rows_per_task)`` salt values.  The other side's rows for those keys, usually
one or two catalog rows, are repeated once per salt value.  Cold keys keep
salt 0 and join as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def hot_keys(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """key, buckets for every non-NULL key with more than ``rows_per_task`` rows."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > rows_per_task).select(
        key, F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias("_buckets"))


def salted_left_join(
    big: DataFrame, small: DataFrame, key: str, spread_by: list[str], rows_per_task: int = 2_000_000,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``big LEFT JOIN small ON big.key = small.key`` with hot keys of ``big`` split.

    ``spread_by`` names columns of ``big`` that vary within a key (a row id),
    hashed to pick a row's salt, so the split is deterministic on retry.
    ``small`` must carry the join column under the same name ``key``.
    ``hot`` may supply the hot keys (``key``, ``_buckets``) computed from a
    cheaper source; any key marked hot only changes the placement, never the
    result.
    """
    hot = F.broadcast(hot if hot is not None else hot_keys(big, key, rows_per_task))
    tagged = big.join(hot, key, "left")
    salt = F.when(
        F.col("_buckets").isNull(), F.lit(0)
    ).otherwise(F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.col("_buckets")))
    left = tagged.withColumn(SALT, salt.cast("int")).drop("_buckets")
    copies = small.join(hot, key, "left").withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1))
    ).drop("_buckets")
    return left.join(copies, [key, SALT], "left").drop(SALT)
