"""Scoring radiographs with saved models, and the classifications stored on the radiographs.

Models are saved once under a version that names their weights and are loaded by every later run. Each
radiograph remembers which version of its image was scored, so a run scores only new and replaced images.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.decisions import THRESHOLD_RULE, threshold_class
from wardline.operators import images as I
from wardline.operators import model as M
from wardline.operators import pixels as X
from wardline.plans.radiographs import CLASSIFICATION_TYPE
from wardline.sources.buckets import Store

MODELS = "models"


def save_model(store: Store, model: LogisticRegressionModel, version: str) -> None:
    """Save a model and enter it into the store's list; a version is saved once."""
    path = f"{store.path}/model_files/{version}-{uuid.uuid4().hex[:8]}"
    model.write().save(path)
    store.append(MODELS, store.spark.createDataFrame(
        [(version, path, dt.datetime.now(dt.timezone.utc))], "version string, path string, saved_at timestamp"))


def load_model(store: Store, version: str | None = None) -> tuple[str, LogisticRegressionModel]:
    """A saved model by version; the one saved last by default."""
    models = store.read(MODELS)
    if models is not None and version is not None:
        models = models.filter(F.col("version") == version)
    last = models and models.orderBy(F.desc("saved_at")).first()
    if not last:
        raise LookupError(f"no saved model {version or ''}".strip())
    return last["version"], LogisticRegressionModel.load(last["path"])


def score_images(model: LogisticRegressionModel, version: str, images: DataFrame) -> DataFrame:
    """A row for each image (object_key, modification_time, content) that can be preprocessed."""
    c = F.col
    # The key carries the time through the image steps, which know one reference.
    ref = F.to_json(F.struct("object_key", F.unix_micros("modification_time").alias("micros")))
    scored = M.score(model, X.image_features(images.select(ref.alias("image_ref"), "content")))
    parts = F.from_json("image_ref", "object_key string, micros long")
    return scored.select(
        parts["object_key"].alias("object_key"), "probabilities", threshold_class(c("probabilities")).alias("predicted_class"),
        F.lit(THRESHOLD_RULE).alias("decision_rule"), F.lit(version).alias("model_version"),
        F.current_timestamp().alias("predicted_at"), F.timestamp_micros(parts["micros"]).alias("version_time"))


def set_classifications(store: Store, rows: DataFrame, run_id: str) -> None:
    """Put one classification per object_key onto its stored radiograph; keys without a radiograph change nothing.

    ``rows`` has the columns of ``score_images``; version_time may be missing.
    """
    if "version_time" not in rows.columns:
        rows = rows.withColumn("version_time", F.lit(None).cast("timestamp"))
    buckets = store.touched(rows, "object_key")
    stored = store.current("radiographs", buckets)
    if stored is None:
        return
    fresh = rows.withColumn("new", F.lit(True)).withColumn("probabilities", F.map_entries("probabilities"))
    runs = F.coalesce(F.col("classification.runs"), F.lit(0)) + 1
    made = F.struct("predicted_class", "probabilities", "model_version", "decision_rule", "predicted_at", "version_time", runs)
    changed = stored.join(fresh, "object_key", "left").select(
        *(c for c in stored.columns if c != "classification"),
        F.when(F.col("new"), made.cast(CLASSIFICATION_TYPE)).otherwise(F.col("classification")).alias("classification"))
    store.commit_changes(run_id, {"radiographs": (changed, ("object_key",))}, buckets)


def classifications(store: Store) -> DataFrame:
    """The stored classifications, one row per classified radiograph."""
    rows = store.current("radiographs").filter(F.col("classification").isNotNull()).select("object_key", "classification.*")
    return rows.withColumn("probabilities", F.map_from_entries("probabilities"))


def classify_uploads(store: Store, uploads: DataFrame, run_id: str, version: str | None = None) -> None:
    """Score the latest version of each stored radiograph unless that version was scored before.

    The image bytes are read for those versions only.
    """
    version, model = load_model(store, version)
    latest = I.sync(I.ingest(uploads))
    waiting = latest.join(store.current("radiographs").select("object_key", "classification.version_time"), "object_key").filter(
        F.col("version_time").isNull() | (F.col("version_time") < F.col("stored_modification_time")))
    rows = score_images(model, version, I.stored_images(uploads, waiting))
    # Written first: finding the buckets and the join would score the images twice.
    set_classifications(store, store.commit("new_scores", rows, run_id), run_id)
