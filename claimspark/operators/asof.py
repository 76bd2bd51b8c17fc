"""As-of lookup: for each left row, the latest right row with the same key at or before its time.

Spark has no as-of join, and an equi-join on the key followed by a filter
emits every (left, right) pair of a key, which explodes for a hot key. This
operator never pairs rows:

1. Left and right rows are put on one timeline per (key, time bucket) and a
   running ``last`` over that window carries the latest right row forward.
2. Right rows are reduced to their best row per (key, bucket); a running
   ``max`` over the buckets of each key gives the best row of all earlier
   buckets, for left rows whose own bucket has no earlier right row.

A key's rows are spread over its time buckets, and the second window only
sees one row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
                  right_order: Sequence[Column], payload: Sequence[str], left_id: str, out: str = "_match",
                  bucket_seconds: int = 30 * 86400) -> DataFrame:
    """Add struct column ``out`` holding ``payload`` of the deciding right row, or null.

    The deciding row has the same ``keys`` (null keys never match), a time
    at or before the left row's, and the largest ``(right_time,
    *right_order)``; ``right_order`` breaks ties among rows of equal time.
    ``left_id`` names a left column that is never null and never repeats; the
    match comes back to its row by it.
    """
    rank = F.struct(F.unix_micros(F.col(right_time)).alias("_t"),
                    *[c.alias(f"_o{i}") for i, c in enumerate(right_order)],
                    *[F.col(p).alias(p) for p in payload])

    def bucket(t: str) -> Column:
        return F.floor(F.unix_seconds(F.col(t)) / F.lit(bucket_seconds))

    lkeys = [F.col(k) for k in keys]
    right = right.dropna(subset=list(keys))
    rcols = right.select(*lkeys, bucket(right_time).alias("_b"), F.unix_micros(F.col(right_time)).alias("_ts"),
                         F.lit(0).alias("_side"), rank.alias("_r"))
    lcols = left.select(*lkeys, bucket(left_time).alias("_b"), F.unix_micros(F.col(left_time)).alias("_ts"),
                         F.lit(1).alias("_side"), F.lit(None).cast(rcols.schema["_r"].dataType).alias("_r"),
                         F.col(left_id))
    timeline = rcols.withColumn(left_id, F.lit(None).cast(left.schema[left_id].dataType)).unionByName(lcols)
    w = (Window.partitionBy(*keys, "_b").orderBy("_ts", "_side", "_r")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (timeline.withColumn("_within", F.last("_r", ignorenulls=True).over(w))
              .filter(F.col("_side") == 1).select(left_id, *keys, "_b", "_within"))

    best = right.select(*lkeys, bucket(right_time).alias("_b"), rank.alias("_r")).groupBy(*keys, "_b") \
        .agg(F.max("_r").alias("_best"))
    buckets = best.select(*keys, "_b", "_best").unionByName(
        within.select(*keys, "_b").distinct().withColumn("_best", F.lit(None).cast(best.schema["_best"].dataType)))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (buckets.groupBy(*keys, "_b").agg(F.max("_best").alias("_best"))
               .withColumn("_earlier", F.max("_best").over(wb)).select(*keys, "_b", "_earlier"))
    matched = within.join(earlier, on=[*keys, "_b"], how="left") \
        .select(left_id, F.coalesce("_within", "_earlier").alias("_m"))
    result = left.join(matched, on=left_id, how="left")
    return result.withColumn(out, F.when(F.col("_m").isNotNull(),
                                         F.struct(*[F.col("_m")[p].alias(p) for p in payload]))).drop("_m")
