"""Fitted detectors, stored as tables and used again by later runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from pinpulse.operators.forest import FixedForest, forest_nodes_frame
from pinpulse.sources.sinks import RunWriter, latest_run

SETTINGS = (
    "trees int, sample_size int, max_depth int, features array<string>, seed long, cut double, cut_high double, cut_critical double"
)


@dataclass
class FrozenDetector:
    """A fitted base forest with the cut points it was labelled with."""

    forest: FixedForest
    cut: float | None
    cut_high: float | None
    cut_critical: float | None


def save_detector(spark: SparkSession, detector: FrozenDetector, root: str) -> None:
    """Store the forest's nodes and settings under ``root`` as the current detector."""
    f, run = detector.forest, RunWriter(spark, root)
    settings = (f.trees, f.sample_size, f.max_depth, list(f.features), f.seed, detector.cut, detector.cut_high, detector.cut_critical)
    run.write("forest_nodes", forest_nodes_frame(spark, f))
    run.write("forest_settings", spark.createDataFrame([settings], SETTINGS))
    run.commit()


def load_detector(spark: SparkSession, root: str) -> FrozenDetector:
    """The detector stored last under ``root``; its size is bounded by the forest's settings."""
    run = latest_run(spark, root, "forest_settings")
    if run is None:
        raise FileNotFoundError(f"no stored detector in {root}")
    folder = f"{root.rstrip('/')}/run={run}"
    s = spark.read.parquet(f"{folder}/forest_settings").first()
    nodes = spark.read.parquet(f"{folder}/forest_nodes").collect()
    forest = FixedForest(nodes, s["trees"], s["sample_size"], s["max_depth"], tuple(s["features"]), s["seed"])
    return FrozenDetector(forest, s["cut"], s["cut_high"], s["cut_critical"])
