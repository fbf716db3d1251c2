"""Per-postal-code baselines and the model inputs of the enrolment detectors.

Each postal code's cleaned rows form one series, ordered by date, state and
district (unique within a code).  Baselines are trailing *row* frames that
include the current row: the data has gaps, and days are not filled in.  A
code shared by many offices can hold a large share of all rows, so series are
windowed in fixed-size blocks with a halo (``trailing_frames``); both frames
and the lag share one window node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinpulse.config import BASELINE_ROWS, DAILY_KEY, FEED_MEASURES, LONG_BASELINE_ROWS
from pinpulse.functions.ratios import plus_one_ratio

ENROLMENT_COUNTS = ("total_enrolment", *FEED_MEASURES["enrolment"])


# Rows per window block.  A long series (a postal code shared by many
# offices) is cut into blocks of this many rows, so no window task holds more
# than a block plus its halo, however the rows are distributed over codes.
BLOCK_ROWS = 50_000


def series_positions(df: DataFrame, series: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``_pos``, each row's 0-based position in its series ordered by ``order``.

    Positions come from two bounded windows: per-series running counts over
    the distinct values of the first order column (days), and ranks within a
    (series, day) group (places on that day).
    """
    first, rest = order[0], list(order[1:])
    per_day = df.groupBy(*series, first).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*series).orderBy(first).rowsBetween(Window.unboundedPreceding, -1)
    starts = per_day.select(*series, first, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*series, first).orderBy(*rest) if rest else Window.partitionBy(*series, first).orderBy(first)
    ranked = df.withColumn("_k", F.row_number().over(within) - 1)
    return ranked.join(starts, [*series, first], "inner").withColumn("_pos", F.col("_start") + F.col("_k")).drop(
        "_start", "_k"
    )


def trailing_frames(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    value: str,
    means: dict[str, int],
    lag_name: str | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Exact trailing ROWS-frame means (and a one-row lag) over long series.

    ``means`` maps an output name to a frame length in rows (the row and up
    to length - 1 before it).  A series of more than ``block_rows`` rows is cut
    into blocks of that size; the last rows of a block are also sent to the next
    block as a halo, so every frame is complete inside one block and no
    window partition grows with the series.  Only such series need positions.
    """
    halo = max([*means.values(), 2]) - 1
    if block_rows <= halo:
        raise ValueError("block_rows must exceed the longest frame")
    long = df.groupBy(*series).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block_rows).drop("_n")
    pos = series_positions(df.join(long, list(series), "left_semi"), series, order)
    block = F.floor(F.col("_pos") / F.lit(block_rows)).cast("long")
    copies = F.when(
        F.pmod(F.col("_pos"), F.lit(block_rows)) >= F.lit(block_rows - halo), F.array(block, block + 1)
    ).otherwise(F.array(block))
    blocks = pos.withColumn("_home", block).withColumn("_blk", F.explode(copies))
    whole = df.join(long, list(series), "left_anti").select(
        "*", *[F.lit(0).cast("long").alias(c) for c in ("_pos", "_home", "_blk")]
    )
    spread = whole.unionByName(blocks)
    w = Window.partitionBy(*series, "_blk").orderBy("_pos", *order)
    x = F.col(value).cast("double")
    out = spread
    for name, rows in means.items():
        out = out.withColumn(name, F.avg(x).over(w.rowsBetween(-(rows - 1), 0)))
    if lag_name:
        out = out.withColumn(lag_name, F.lag(F.col(value)).over(w))
    return out.where(F.col("_blk") == F.col("_home")).drop("_pos", "_home", "_blk")


SERIES = ("pincode",)
SERIES_ORDER = ("date", "state", "district")


def with_baselines(clean: DataFrame, lag_name: str | None = None) -> DataFrame:
    """Add ``rolling_avg_7d`` and ``rolling_avg_30d`` (means over trailing rows)."""
    return trailing_frames(
        clean,
        SERIES,
        SERIES_ORDER,
        "total_enrolment",
        {"rolling_avg_7d": BASELINE_ROWS, "rolling_avg_30d": LONG_BASELINE_ROWS},
        lag_name=lag_name,
    )


def ratio_features() -> dict[str, F.Column]:
    """Spike and share features; a zero denominator gives 0."""
    return {
        "spike_ratio": plus_one_ratio(F.col("total_enrolment"), F.col("rolling_avg_7d")),
        "adult_ratio": plus_one_ratio(F.col("age_18_greater"), F.col("total_enrolment")),
        "child_spike": plus_one_ratio(F.col("age_5_17"), F.col("total_enrolment")),
    }


def enrolment_features(clean: DataFrame) -> DataFrame:
    """Base-profile features of every cleaned enrolment day."""
    return base_features(with_baselines(clean))


def base_features(b: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Base-profile features of days that have their baselines, and the columns in ``keep``.

    day_of_week runs from Monday 0 to Sunday 6; deviations are signed.
    """
    r = ratio_features()
    total = F.col("total_enrolment").cast("double")
    dow = F.weekday("date")
    return b.select(
        *keep,
        *DAILY_KEY,
        *ENROLMENT_COUNTS,
        "rolling_avg_7d",
        "rolling_avg_30d",
        r["spike_ratio"].alias("spike_ratio"),
        r["adult_ratio"].alias("adult_ratio"),
        r["child_spike"].alias("child_spike"),
        dow.cast("int").alias("day_of_week"),
        (dow >= 5).cast("int").alias("is_weekend"),
        (total - F.col("rolling_avg_7d")).alias("deviation_7d"),
        (total - F.col("rolling_avg_30d")).alias("deviation_30d"),
    )


def enrolment_features_extended(clean: DataFrame) -> DataFrame:
    """Extended-profile features: the base ones plus infant share and velocity.

    velocity is the change of the total from the code's previous row, 0 on
    its first row.
    """
    b = with_baselines(clean, lag_name="_prev")
    r = ratio_features()
    total = F.col("total_enrolment").cast("double")
    prev = F.col("_prev")
    return b.select(
        *DAILY_KEY,
        *ENROLMENT_COUNTS,
        "rolling_avg_7d",
        "rolling_avg_30d",
        r["spike_ratio"].alias("spike_ratio"),
        r["adult_ratio"].alias("adult_ratio"),
        r["child_spike"].alias("child_spike"),
        (total - F.col("rolling_avg_7d")).alias("deviation_7d"),
        (F.weekday("date") >= 5).cast("int").alias("is_weekend"),
        plus_one_ratio(F.col("age_0_5"), F.col("total_enrolment")).alias("infant_ratio"),
        F.coalesce(F.col("total_enrolment") - prev, F.lit(0)).cast("bigint").alias("velocity"),
    )


def scaling_stats(df: DataFrame, columns: Sequence[str]) -> list[tuple[float | None, float | None]]:
    """(mean, population sd) of each column, from one aggregate job (one small row)."""
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(columns)],
    ).first()
    return [(row[f"m_{i}"], row[f"s_{i}"]) for i in range(len(columns))]


def _scaled(c: str, mean: float | None, sd: float | None) -> F.Column:
    if mean is None or not sd or sd <= 0.0:
        return F.lit(0.0)
    return (F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(sd))


def standardize(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = DAILY_KEY) -> DataFrame:
    """Scale columns to mean 0 and population standard deviation 1.

    The means and deviations come from one aggregate over ``df`` (so callers
    should pass a materialised table); a constant column becomes 0.
    """
    stats = scaling_stats(df, columns)
    return df.select(*keep, *[_scaled(c, m, s).alias(c) for c, (m, s) in zip(columns, stats)])


def with_standardized(df: DataFrame, columns: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Add scaled copies ``prefix + column`` next to the original columns."""
    stats = scaling_stats(df, columns)
    return df.select("*", *[_scaled(c, m, s).alias(prefix + c) for c, (m, s) in zip(columns, stats)])
