"""Ordered scans and exact order statistics that survive skewed keys.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task; with one key holding a third of all rows that task becomes the job. The
scans here split each key's ordered sequence into segments of a coarse order
column (for example the arrival second), solve each segment locally, and carry
the effect of earlier segments in through a small per-(key, segment) table:
a two-level parallel prefix scan. The biggest task is then one key's segment,
not one key.

Exact percentiles follow the same idea: count rows per distinct value (with
map-side partial aggregation), locate each target rank in a coarse value
bucket, and resolve only the buckets that hold a target.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NS_PER_SECOND = 1_000_000_000


def floor_div(c: Column, d: int) -> Column:
    """Exact floor division of a bigint column by a positive constant."""
    return F.call_function("div", c - F.pmod(c, F.lit(d)), F.lit(d))


def ns_to_timestamp(ns: Column) -> Column:
    """Nanoseconds since the epoch to a (microsecond) timestamp, flooring."""
    return F.timestamp_micros(floor_div(ns, 1000))


def ns_to_ms(ns: Column) -> Column:
    """Cut nanoseconds to whole milliseconds (floor)."""
    return floor_div(ns, 1_000_000)


def hour_start_ns(ns: Column) -> Column:
    """UTC hour of a nanosecond instant, as a timestamp."""
    return F.timestamp_micros(floor_div(ns, 3_600_000_000_000) * 3_600_000_000)


def truncate_timestamp(ts: Column, seconds: int) -> Column:
    """Start of the UTC-aligned period of ``seconds`` holding ``ts`` (independent of the session zone)."""
    period = seconds * 1_000_000
    return F.timestamp_micros(floor_div(F.unix_micros(ts), period) * period)


def ntz_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ read as UTC wall time."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def utc_timestamp(text: str) -> Column:
    """A timestamp literal for a UTC wall time such as ``2026-03-02 20:30:00``."""
    import datetime as dt
    when = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(when.timestamp()) * 1_000_000 + when.microsecond))


def running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                       segment: str, out: str) -> DataFrame:
    """Add ``out``: the max of ``value`` over the same key's rows strictly earlier in ``order``.

    ``segment`` must be a coarse, non-decreasing function of ``order`` (such as
    ``order[0]`` floored to a second). Null when there is no earlier row.
    """
    keys = list(keys)
    seg_max = df.groupBy(*keys, segment).agg(F.max(value).alias("_seg_max"))
    earlier_segments = Window.partitionBy(*keys).orderBy(segment).rowsBetween(
        Window.unboundedPreceding, -1)
    prior = seg_max.select(*keys, segment,
                           F.max("_seg_max").over(earlier_segments).alias("_prior_segments"))
    within = Window.partitionBy(*keys, segment).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (df.join(prior, [*keys, segment])
            .withColumn(out, F.greatest(F.col("_prior_segments"), F.max(value).over(within)))
            .drop("_prior_segments"))


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      values: Sequence[str], segment: str, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` for each value: the value of the key's previous row in ``order``.

    Null for the key's first row. Segmented like :func:`running_max_before`.
    """
    keys, order, values = list(keys), list(order), list(values)
    last_of_segment = df.groupBy(*keys, segment).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    by_segment = Window.partitionBy(*keys).orderBy(segment)
    carried = last_of_segment.select(*keys, segment,
                                     F.lag("_last").over(by_segment).alias("_carried"))
    within = Window.partitionBy(*keys, segment).orderBy(*order)
    out = df.join(carried, [*keys, segment])
    for v in values:
        out = out.withColumn(prefix + v, F.coalesce(F.lag(v).over(within),
                                                     F.col("_carried").getField(v)))
    return out.drop("_carried")


# Zero-based ranks of the order statistics used across the reports.
def rank_half(n: Column) -> Column:
    return F.call_function("div", n, F.lit(2))


def rank_fraction(percent: int) -> Callable[[Column], Column]:
    return lambda n: F.call_function("div", n * percent, F.lit(100))


def rank_last(n: Column) -> Column:
    return n - 1


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str,
                      ranks: dict[str, Callable[[Column], Column]],
                      bucket_width: int = 1024) -> DataFrame:
    """Exact order statistics per group: one row per group with ``n`` and each rank's value.

    ``ranks`` maps an output column to a function from the group's count ``n``
    to a zero-based position in the ascending order. Null values are ignored;
    groups without values have no row. Null group keys form their own group.
    """
    groups = list(groups)
    gk = F.struct(*groups) if groups else F.lit(0)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(gk.alias("_g"), F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_b", floor_div(F.col("_v").cast("bigint"), bucket_width)))
    per_group = Window.partitionBy("_g")
    cumulative = per_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = (counts.groupBy("_g", "_b").agg(F.sum("_c").alias("_bc"))
               .withColumn("_end", F.sum("_bc").over(cumulative))
               .withColumn("_n", F.sum("_bc").over(per_group))
               .withColumn("_start", F.col("_end") - F.col("_bc")))
    targets = buckets.select(
        "_g", "_b", "_start", "_end", "_n",
        F.explode(F.array(*[F.struct(F.lit(name).alias("p"), fn(F.col("_n")).alias("r"))
                            for name, fn in ranks.items()])).alias("_t"))
    targets = (targets.where((F.col("_t.r") >= F.col("_start")) & (F.col("_t.r") < F.col("_end")))
               .select("_g", "_b", "_n", F.col("_t.p").alias("_p"),
                       (F.col("_t.r") - F.col("_start")).alias("_r")))
    in_bucket = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    fine = (counts.join(targets.select("_g", "_b").distinct(), ["_g", "_b"], "left_semi")
            .withColumn("_e", F.sum("_c").over(in_bucket)))
    picked = (targets.join(fine, ["_g", "_b"])
              .where((F.col("_r") >= F.col("_e") - F.col("_c")) & (F.col("_r") < F.col("_e"))))
    result = picked.groupBy("_g").agg(
        F.first("_n").alias("n"),
        *[F.max(F.when(F.col("_p") == name, F.col("_v"))).alias(name) for name in ranks])
    return result.select(*[F.col("_g").getField(g).alias(g) for g in groups], "n", *ranks)
