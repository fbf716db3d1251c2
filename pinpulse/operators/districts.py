"""District-level activity: daily counts, smoothed baselines and low-tail cuts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinpulse.config import BASELINE_ROWS, BURST_FACTOR
from pinpulse.functions.ratios import plus_one_ratio
from pinpulse.functions.rules import gap_severity
from pinpulse.operators.quantiles import approx_cut, min_cut, percentile_cut

DISTRICT = ("state", "district")


def district_day_counts(clean: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """``total_updates`` per (date, state, district).

    By default the number of cleaned rows, i.e. active postal codes; with
    ``measures`` the sum of those count columns over the rows instead.
    """
    if measures:
        volume = sum((F.col(m) for m in measures[1:]), F.col(measures[0]))
        agg = F.sum(volume).cast("bigint")
    else:
        agg = F.count(F.lit(1))
    return clean.groupBy("date", *DISTRICT).agg(agg.alias("total_updates"))


def burst_baseline(
    day_counts: DataFrame, series: Sequence[str] = ("district",), rows: int = BASELINE_ROWS
) -> DataFrame:
    """Add ``rolling_avg`` and ``update_spike`` to district-day counts.

    The baseline is the mean of the row and up to ``rows - 1`` preceding rows
    of its series (rows, not days), ordered by date and then state.  By
    default the series is the district name alone, so same-named districts of
    different states share one; pass ``("state", "district")`` to separate
    them.  The window's partitions are bounded by days times states sharing a
    name, whatever the data volume, because the input is already aggregated.
    ``update_spike`` = total / (baseline + 1), null if that is 0.
    """
    order = [c for c in ("date", "state", "district") if c not in series]
    w = Window.partitionBy(*series).orderBy(*order).rowsBetween(-(rows - 1), 0)
    avg = F.avg(F.col("total_updates").cast("double")).over(w)
    return day_counts.withColumn("rolling_avg", avg).withColumn(
        "update_spike", plus_one_ratio(F.col("total_updates"), F.col("rolling_avg"), zero_as=None)
    )


def flag_bursts(baselined: DataFrame, factor: float = BURST_FACTOR) -> DataFrame:
    """District-days whose spike exceeds ``factor``, typed 'Excessive Corrections'."""
    return baselined.where(F.col("update_spike") > F.lit(float(factor))).select(
        "date",
        *DISTRICT,
        "total_updates",
        "rolling_avg",
        "update_spike",
        F.lit("Excessive Corrections").alias("issue_type"),
    )


def _replay(pdf: pd.DataFrame, factor: float, rows: int) -> pd.DataFrame:
    """One district's new bursts, step by step; rows without a date only say that a step names the district."""
    dated = pdf[pdf["date"].notna()]
    dated = dated.assign(at=dated.groupby(["date", "state"], sort=True).ngroup())
    days = dated.drop_duplicates("at").sort_values("at")[["date", "state", "district"]].reset_index(drop=True)
    active, raised, found = np.zeros(len(days)), np.zeros(len(days), dtype=bool), []
    by_step = {step: (part["at"].to_numpy(), part["codes"].to_numpy()) for step, part in dated.groupby("step")}
    for step in sorted(pdf["step"].unique()):
        if step in by_step:
            np.add.at(active, *by_step[step])
        if step == 0:
            continue
        there = np.flatnonzero(active)
        total, length = active[there], np.minimum(np.arange(1, there.size + 1), rows)
        sums = np.concatenate(([0.0], np.cumsum(total)))
        mean = (sums[1:] - sums[np.arange(1, there.size + 1) - length]) / length
        new = (total / (mean + 1.0) > factor) & ~raised[there]
        raised[there[new]] = True
        if new.any():
            burst = days.iloc[there[new]].assign(total_updates=total[new].astype("int64"), rolling_avg=mean[new])
            found.append(burst.assign(update_spike=total[new] / (mean[new] + 1.0), step=step))
    return pd.concat(found) if found else days.iloc[:0].assign(total_updates=0, rolling_avg=0.0, update_spike=0.0, step=0)


def bursts_by_step(parts: DataFrame, factor: float = BURST_FACTOR, rows: int = BASELINE_ROWS) -> DataFrame:
    """District-days that become bursts while a daily table grows, as they stood at that ``step``.

    ``parts`` has the rows of the table (with its key) and the ``step``, from 1, that adds
    them; step 0 is what was there before.  A day is given at the first step that names its
    district and finds it a burst by the rule of ``burst_baseline`` and ``flag_bursts``.
    A task replays one district from its counts per day and step.
    """
    named = parts.where("step > 0").select("district", "step").distinct()
    first = parts.join(named.select("district").distinct(), "district", "left_semi")
    first = first.groupBy("date", "pincode", *DISTRICT).agg(F.min("step").alias("step"))
    counts = first.groupBy("date", *DISTRICT, "step").agg(F.count(F.lit(1)).alias("codes"))
    events = counts.unionByName(named, allowMissingColumns=True)
    schema = "date date, state string, district string, total_updates long, rolling_avg double, update_spike double, step int"
    bursts = events.groupBy("district").applyInPandas(lambda pdf: _replay(pdf, float(factor), rows), schema)
    return bursts.withColumn("issue_type", F.lit("Excessive Corrections"))


def district_counts(
    clean: DataFrame, measures: Sequence[str], total_name: str, drop_null_places: bool = True
) -> DataFrame:
    """Rows per (state, district) as ``update_count``, plus the summed counts.

    Null count cells add 0 to ``total_name``.
    """
    src = clean.where(F.col("state").isNotNull() & F.col("district").isNotNull()) if drop_null_places else clean
    volume = sum((F.coalesce(F.col(m), F.lit(0)) for m in measures[1:]), F.coalesce(F.col(measures[0]), F.lit(0)))
    return src.groupBy(*DISTRICT).agg(
        F.count(F.lit(1)).alias("update_count"), F.sum(volume).cast("bigint").alias(total_name)
    )


def bottom_share(counts: DataFrame, p: float, inclusive: bool = True) -> DataFrame:
    """Districts at or below (strictly below) the exact p-th percentile of update_count.

    The cut is a scalar subquery over the district table, whose size is
    bounded by the number of places, not by the number of lines.
    """
    cut = percentile_cut(counts, "update_count", p)
    cond = F.col("update_count") <= cut if inclusive else F.col("update_count") < cut
    return counts.where(cond)


def bottom_share_approx(counts: DataFrame, p: float, rank_error: float) -> DataFrame:
    """As ``bottom_share`` with an approximate cut of bounded rank error."""
    cut = approx_cut(counts, "update_count", p, rank_error)
    return counts.where(F.col("update_count") <= cut)


def dark_zones(counts: DataFrame, p: float, approx_rank_error: float | None = None) -> DataFrame:
    """The least active share of districts, typed 'Digital Dark Zone'."""
    if approx_rank_error is None:
        flagged = bottom_share(counts, p)
    else:
        flagged = bottom_share_approx(counts, p, approx_rank_error)
    return flagged.select(*DISTRICT, "update_count", F.lit("Digital Dark Zone").alias("zone_type"))


def compliance_gaps(counts: DataFrame, p: float, inclusive: bool = True) -> DataFrame:
    """Bottom share of districts by biometric rows, with a severity per district."""
    cut = percentile_cut(counts, "update_count", p)
    smallest = min_cut(counts, "update_count")
    cond = F.col("update_count") <= cut if inclusive else F.col("update_count") < cut
    return counts.where(cond).select(
        *DISTRICT,
        "update_count",
        gap_severity(F.col("update_count"), smallest, cut, inclusive=inclusive).alias("severity"),
    )


def activity_cuts(counts: DataFrame, feed: str, ps=(0.15, 0.20, 0.50, 0.75)) -> DataFrame:
    """One row of exact cut points of update_count for a feed."""
    pct = F.percentile(F.col("update_count"), F.array(*[F.lit(p) for p in ps]))
    stats = counts.agg(
        F.count(F.lit(1)).alias("districts"),
        F.min("update_count").cast("bigint").alias("min_count"),
        pct.alias("pcts"),
    )
    names = [f"p{int(round(p * 100))}" for p in ps]
    return stats.select(
        F.lit(feed).alias("feed"),
        "districts",
        "min_count",
        *[F.col("pcts")[i].cast("double").alias(n) for i, n in enumerate(names)],
    )
