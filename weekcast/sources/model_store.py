"""Saving and loading one fitted model per segment, with a manifest.

Models live under ``<root>/models/<folder>``, where the folder is a
path-safe slug plus a hash of the exact segment label, so labels with
spaces, accents, commas or case-only differences never collide. The
manifest under ``<root>/manifest/<folder>`` maps the exact label to that
location and holds the model's metrics. A manifest entry is written only
after its model is saved, so a run that stops half way can resume by
skipping the segments that have one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.sources.storage import exists, path_safe

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("cv_rmse_mean", T.DoubleType()),
        T.StructField("cv_rmse_std", T.DoubleType()),
        T.StructField("holdout_rmse", T.DoubleType()),
        T.StructField("baseline_rmse", T.DoubleType()),
        T.StructField("metrics_json", T.StringType()),
        T.StructField("training_data", T.StringType()),
    ]
)


def model_path(root: str, segment: str) -> str:
    return f"{root}/models/{path_safe(segment)}"


def save_model(spark: SparkSession, root: str, segment: str, model: PipelineModel, metrics: dict, metrics_json: str,
               training_data: str = "") -> str:
    """Save (overwriting) one segment's model, then its manifest entry.

    ``training_data`` identifies the rows it was fitted on.
    """
    path = model_path(root, segment)
    model.write().overwrite().save(path)
    row = (
        segment,
        path,
        dt.datetime.now().replace(microsecond=0),
        int(metrics.get("train_rows") or 0),
        metrics.get("cv_rmse_mean"),
        metrics.get("cv_rmse_std"),
        metrics.get("holdout_rmse"),
        metrics.get("baseline_rmse"),
        metrics_json,
        training_data,
    )
    entry = spark.createDataFrame([row], MANIFEST_SCHEMA)
    entry.coalesce(1).write.mode("overwrite").parquet(f"{root}/manifest/{path_safe(segment)}")
    return path


def save_pipeline(root: str, segment: str, pipeline) -> str:
    """Save the unfitted pipeline (stages and settings) used for a segment, overwriting."""
    path = f"{root}/pipelines/{path_safe(segment)}"
    pipeline.write().overwrite().save(path)
    return path


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """All manifest entries under ``root``; empty when nothing was saved yet."""
    if not exists(spark, f"{root}/manifest"):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/manifest")


def saved_segments(spark: SparkSession, root: str) -> dict[str, str]:
    """Labels whose model and manifest entry are both present, with what identifies the training data."""
    entries = read_manifest(spark, root).select("segment", "model_path", "training_data").collect()
    return {r["segment"]: r["training_data"] for r in entries if exists(spark, r["model_path"])}


def load_models(spark: SparkSession, root: str, segments) -> dict[str, PipelineModel]:
    """Load each listed segment's model through the manifest.

    Raises ``LookupError`` naming every segment that has no saved model.
    """
    wanted = list(segments)
    if not wanted:
        return {}
    manifest = {
        r["segment"]: r["model_path"]
        for r in read_manifest(spark, root).where(F.col("segment").isin(wanted)).select("segment", "model_path").collect()
    }
    missing = [s for s in wanted if s not in manifest or not exists(spark, manifest[s])]
    if missing:
        raise LookupError(f"no saved model for segment(s): {sorted(missing)}")
    return {s: PipelineModel.load(manifest[s]) for s in wanted}
