"""Generic operators shared by the jobs: null quarantine, survivor choice, lower medians, bounded broadcast."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUARANTINE_REASON = "Null in mandatory field"
# Groups for which every task can hold a few numbers each.
GROUPS_BOUND = 1_000_000


def any_null(cols: Iterable[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def run_time(spark: SparkSession) -> Column:
    """The present time as one fixed value, however often and by how many writes it is used."""
    return F.lit(spark.range(1).select(F.current_timestamp()).first()[0])


def quarantine_rows(df: DataFrame, mandatory: Sequence[str], now: Column | None = None) -> DataFrame:
    """Rows with a null in any mandatory column, with reason and quarantine time.

    Blank strings are not nulls. ``now`` defaults to the query's run time,
    one value for the whole run.
    """
    ts = now if now is not None else F.current_timestamp()
    return df.filter(any_null(mandatory)).withColumns(
        {"quarantine_reason": F.lit(QUARANTINE_REASON), "quarantine_timestamp": ts}
    )


def require_not_null(df: DataFrame, mandatory: Sequence[str]) -> DataFrame:
    """Exact complement of :func:`quarantine_rows` (NaN is kept, unlike ``dropna``)."""
    return df.filter(~any_null(mandatory))


def sort_key(cols: Sequence[Column | str], descending: Sequence[bool] | None = None) -> Column:
    """A struct that orders rows by ``cols`` ascending, nulls last.

    Each value is preceded by its null flag so that ``min`` over the struct
    picks the first row in that order. ``descending`` flips a numeric or
    timestamp column by negating it.
    """
    fields = []
    descending = descending or [False] * len(cols)
    for i, (c, desc) in enumerate(zip(cols, descending)):
        col = F.col(c) if isinstance(c, str) else c
        if desc:
            col = -col
        fields.append(col.isNull().alias(f"n{i}"))
        fields.append(col.alias(f"v{i}"))
    return F.struct(*fields)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               descending: Sequence[bool] | None = None) -> DataFrame:
    """One row per key: the first by ``order`` (ascending, nulls last).

    Runs as a sort-based aggregate of ``min(struct(order..., row))`` so each map
    task keeps only its best row per key before the shuffle; a hot key costs
    one row per task, not one task holding all of its rows. Columns that are
    keys or stand in the order as they are aren't carried a second time.
    """
    descending = descending or [False] * len(order)
    known = {c: F.col(f"best.k.v{i}") for i, (c, desc) in enumerate(zip(order, descending)) if isinstance(c, str) and not desc}
    known |= {k: F.col(k) for k in keys}
    rest = [c for c in df.columns if c not in known]
    row = [F.struct(*rest).alias("r")] if rest else []
    best = df.groupBy(*keys).agg(F.min(F.struct(sort_key(order, descending).alias("k"), *row)).alias("best"))
    known |= {c: F.col("best.r")[c] for c in rest}
    return best.select(*[known[c].alias(c) for c in df.columns])


def running_total(df: DataFrame, amount: str, order: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``_cum`` (running sum of ``amount`` in ``order`` within each ``by`` group,
    this row included) and ``_tot`` (the group's sum).

    Rows are range-partitioned on (group, order), so a hot group is spread
    over many tasks. Each range computes its local running sum; the per
    (range, group) totals, one row each, give every range the sum of the
    lower ranges of its group. No task holds more than one range and
    nothing is ordered globally.
    """
    keys = list(by)
    ranged = df.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id())
    local_w = Window.partitionBy("_range", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow)
    local = (ranged.withColumns({"_local": F.sum(amount).over(local_w),
                                 "_range_tot": F.sum(amount).over(Window.partitionBy("_range", *keys))})
                   .checkpoint(eager=True))
    totals = local.groupBy("_range", *keys).agg(F.max("_range_tot").alias("_range_tot"))
    group_w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    lower_w = group_w.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *keys,
                            F.coalesce(F.sum("_range_tot").over(lower_w), F.lit(0)).alias("_offset"),
                            F.sum("_range_tot").over(group_w).alias("_tot"))
    return (local.join(offsets, on=["_range", *keys])
                 .withColumn("_cum", F.col("_offset") + F.col("_local"))
                 .drop("_range", "_local", "_range_tot", "_offset"))


def lower_median(df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """The lower median of ``value`` per group: the smallest value with at least
    half of the group's non-null values at or below it (every row counts, or
    counts ``weight`` times when a weight column is given).

    Computed exactly without gathering a group's rows, in two steps. Counts
    of blocks of near values, some 3% wide, tell which block holds each
    group's median. Only that block's values are then counted and ordered.
    Both orders are skew-safe running sums. ``df`` is read twice.
    """
    base = df.filter(F.col(value).isNotNull())
    for k in by:
        base = base.filter(F.col(k).isNotNull())
    # Grows with the value, so all values of a lower block are smaller.
    base = base.withColumn("_block", F.signum(value) * F.floor(F.log1p(F.abs(value)) * 32))
    n = F.sum(weight) if weight else F.count(F.lit(1))
    blocks = running_total(base.groupBy(*by, "_block").agg(n.alias("_n")), "_n", "_block", by)
    found = (blocks.filter(F.col("_cum") * 2 >= F.col("_tot")).groupBy(*by)
             .agg(F.min(F.struct("_block", (F.col("_cum") - F.col("_n")).alias("_below"), F.col("_tot").alias("_all"))).alias("_b"))
             .select(*by, "_b.*").checkpoint(eager=True))
    near = base.join(broadcast_if_small(found, GROUPS_BOUND), on=[*by, "_block"])
    ranked = running_total(near.groupBy(*by, value, "_below", "_all").agg(n.alias("_n")), "_n", value, by)
    return (ranked.filter((F.col("_below") + F.col("_cum")) * 2 >= F.col("_all"))
                  .groupBy(*by).agg(F.min(value).alias("median")))


def quartiles(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Exact ``lower_quartile`` and ``upper_quartile`` per group: the smallest values with at least
    25% and 75% of the group's rows at or below them.

    Works on counts per (group, value) and a skew-safe running sum, as :func:`lower_median` does.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_total(counts, "_n", value, by)
    return ranked.groupBy(*by).agg(
        F.min(F.when(F.col("_cum") * 4 >= F.col("_tot"), F.col(value))).alias("lower_quartile"),
        F.min(F.when(F.col("_cum") * 4 >= F.col("_tot") * 3, F.col(value))).alias("upper_quartile"))


def approx_median(df: DataFrame, value: str, by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """An observed value near the lower median (relative rank error 1/accuracy), in one pass."""
    base = df.filter(F.col(value).isNotNull())
    for k in by:
        base = base.filter(F.col(k).isNotNull())
    return base.groupBy(*by).agg(F.percentile_approx(value, 0.5, accuracy).alias("median"))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Above the bound the frame is returned unchanged and the planner keeps a
    shuffle join. The check reads at most ``max_rows + 1`` rows.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
