"""Image and model jobs: preprocess, profile, augment, train, classify.

Training writes its intermediate tables (split membership, features) and
the model under the session's shared work folder, so later stages read
files instead of re-decoding images, and a lost executor costs only a
re-read.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.decisions import ARGMAX_RULE, THRESHOLD_RULE, argmax_class, threshold_class
from wardline.operators import dataset as D
from wardline.operators import evaluation as E
from wardline.operators import images as I
from wardline.operators import model as M
from wardline.operators import pixels as X
from wardline.plans.classification import (classifications, classify_uploads, save_model, score_images,
                                           set_classifications)
from wardline.plans.evaluation import labelled
from wardline.plans.radiographs import attach_radiographs, attach_to_patients, stored_images
from wardline.plans.store import batched
from wardline.session import fresh_dir
from wardline.sources.buckets import Store
from wardline.sources.tables import read_table

MODEL_FAMILY = "wardline-logreg"
DEFAULT_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def labelled_content(spark: SparkSession, root: str) -> DataFrame:
    """Labelled images with their bytes, image_ref = path."""
    files = read_table(spark, root, "training_images").select("path", "content")
    return labelled(spark, root).join(files, "path").withColumnRenamed("path", "image_ref")


def image_preprocess(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs for stored uploads (latest versions) and labelled images."""
    uploads = stored_images(spark, root).select(F.col("object_key").alias("image_ref"), "content")
    train = labelled_content(spark, root).select("image_ref", "content")
    return X.preprocess(uploads.unionByName(train))


def image_quality_profile(spark: SparkSession, root: str, black_max: float = 0.05,
                          uniform_range: float = 0.05, warn_spread: float = 0.02) -> DataFrame:
    """Per labelled image brightness and flags, plus a per-label spread of means."""
    c = F.col
    prof = X.brightness_profile(labelled_content(spark, root))
    per_image = prof.select(
        c("image_ref").alias("path"), "label", "min", "max", "mean",
        F.lit(None).cast("double").alias("spread"),
        F.when(c("max") < black_max, "black").when(c("max") - c("min") < uniform_range, "uniform")
        .otherwise("ok").alias("flag"))
    per_label = prof.groupBy("label").agg((F.max("mean") - F.min("mean")).alias("spread")).select(
        F.lit(None).cast("string").alias("path"), "label", *[F.lit(None).cast("double").alias(x)
                                                             for x in ("min", "max", "mean")],
        "spread", F.when(c("spread") < warn_spread, "warn").otherwise("ok").alias("flag"))
    return per_image.unionByName(per_label)


def image_augment(spark: SparkSession, root: str, copies: int = 1) -> DataFrame:
    """Augmented copies of the train split's images."""
    split = D.stratified_split(labelled(spark, root)).filter(F.col("split") == "train")
    imgs = labelled_content(spark, root).join(
        split.select(F.col("path").alias("image_ref")), "image_ref", "left_semi")
    return X.augment(X.preprocess(imgs.select("image_ref", "content")), copies=copies)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


class Training:
    """One training job: split, features, weights, candidate fits and selection."""

    def __init__(self, spark: SparkSession, root: str, augment_copies: int = 0,
                 seed: int = D.DEFAULT_SEED):
        self.spark, self.root = spark, root
        self.work = fresh_dir(spark, "training")
        lab = labelled(spark, root)
        self.split = _write(D.stratified_split(lab, seed), f"{self.work}/split")
        content = labelled_content(spark, root).select("image_ref", "content")
        feats = X.image_features(content)
        if augment_copies:
            train_refs = self.split.filter(F.col("split") == "train").select(
                F.col("path").alias("image_ref"))
            # Chosen before they are decoded: the files are far smaller than their pixels.
            aug = X.augment(X.preprocess(content.join(train_refs, "image_ref", "left_semi")), copies=augment_copies)
            aug_feats = X.features(aug.select("image_ref", F.lit("ok").alias("status"), "pixels"))
            feats = feats.withColumn("augmented", F.lit(False)).unionByName(
                aug_feats.withColumn("augmented", F.lit(True)))
        else:
            feats = feats.withColumn("augmented", F.lit(False))
        weights = D.class_weights(self.split).filter(F.col("mode") == "sqrt").select("label", "weight")
        members = self.split.select(F.col("path").alias("image_ref"), "label", "split")
        self.rows = _write(feats.join(members, "image_ref").join(weights, "label"),
                           f"{self.work}/features")
        train = M.as_training_rows(self.rows.filter(F.col("split") == "train"))

        def candidate(reg):
            model = M.fit(train, reg)
            return self._macro_f1(model, "validation"), reg, model

        # The candidates are independent Spark jobs; submitting them from
        # threads lets the scheduler run them side by side.
        with ThreadPoolExecutor(max_workers=len(M.REG_PARAMS)) as pool:
            results = list(pool.map(candidate, M.REG_PARAMS))
        best = None
        for f1, reg, model in results:
            if best is None or f1 > best[0]:
                best = (f1, reg, model)
        _, self.reg_param, self.model = best
        self.version = f"{MODEL_FAMILY}-{M.digest(self.model)}"

    def _macro_f1(self, model, split: str) -> float:
        m = self.metrics(model, split, THRESHOLD_RULE).filter(F.col("class") == "overall")
        value = m.select("macro_f1").first()
        return float(value[0]) if value and value[0] is not None else 0.0

    def predictions(self, model, split: str) -> DataFrame:
        rows = self.rows.filter((F.col("split") == split) & ~F.col("augmented"))
        scored = M.score(model, rows)
        return scored.select("image_ref", F.col("label").alias("actual"), "probabilities",
                             threshold_class(F.col("probabilities")).alias("threshold_class"),
                             argmax_class(F.col("probabilities")).alias("argmax_class"))

    def metrics(self, model, split: str, rule: str) -> DataFrame:
        column = "threshold_class" if rule == THRESHOLD_RULE else "argmax_class"
        pred = self.predictions(model, split).select("actual", F.col(column).alias("predicted"),
                                                     F.lit(split).alias("split"))
        return E.metrics(E.dense_confusion(pred, ["split"]), ["split"])

    def report(self, rule: str = THRESHOLD_RULE) -> DataFrame:
        out = None
        for split in ("validation", "test"):
            part = self.metrics(self.model, split, rule)
            out = part if out is None else out.unionByName(part)
        return out.select(F.lit(self.version).alias("model_version"), "split", "class", "support",
                          "precision", "recall", "f1", "accuracy", "macro_f1")

    def save(self, store: Store | None = None) -> Store:
        """Save the model and its test report under its version; by default in a store of the job's own."""
        store = store or Store(self.spark, f"{self.work}/store")
        save_model(store, self.model, self.version)
        store.append("model_reports", self.report())
        return store


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit, select on validation, save; per split and class metrics of the threshold rule."""
    job = Training(spark, root)
    job.save()
    return job.report()


def training_run(spark: SparkSession, root: str) -> DataFrame:
    """The offline job with augmentation; test metrics under both decision rules."""
    started = dt.datetime.now(dt.timezone.utc)
    job = Training(spark, root, augment_copies=1)
    job.save()
    test_images = job.split.filter(F.col("split") == "test").agg(F.count(F.lit(1))).scalar()
    out = None
    for rule in (THRESHOLD_RULE, ARGMAX_RULE):
        m = E.wide_summary(job.metrics(job.model, "test", rule), ["split"])
        part = m.select(F.lit(job.version).alias("model_version"), F.lit(rule).alias("decision_rule"),
                        test_images.alias("test_images"), "accuracy", "macro_f1", "covid_recall")
        out = part if out is None else out.unionByName(part)
    result = _write(out, f"{job.work}/test_metrics")
    finished = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame(
        [(job.version, "start", "training", started, "running"),
         (job.version, "finish", None, finished, "success")],
        "run_id string, event string, trigger_type string, event_at timestamp, status string",
    ).write.mode("append").parquet(f"{job.work}/run_events")
    return result


def batch_classify(spark: SparkSession, root: str, job: Training | None = None) -> DataFrame:
    """Score every stored upload that preprocesses cleanly; one row per object key.

    The classifications of attached radiographs are stored on them.
    """
    job = job or Training(spark, root)
    store = job.save()
    attach_to_patients(store, attach_radiographs(spark, root), "attach")
    rows = store.commit("scores", score_images(job.model, job.version, stored_images(spark, root)), "score")
    set_classifications(store, rows, "classify")
    return rows.drop("version_time")


def classify_new_uploads(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                         job: Training | None = None) -> DataFrame:
    """Two scoring runs with one saved model: over the uploads before ``cutoff``, then over all.

    Returns the classifications stored on the radiographs after both.
    """
    store = (job or Training(spark, root)).save(Store(spark, fresh_dir(spark, "store")))
    patients = batched(spark, root).upserted_patients().select("external_id")
    every = read_table(spark, root, "radiograph_uploads")
    for run_id, seen in (("before", every.filter(F.col("modification_time") < F.lit(cutoff))), ("after", every)):
        attach_to_patients(store, I.attach(I.ingest(seen), patients), f"attach-{run_id}")
        classify_uploads(store, seen, f"classify-{run_id}")
    return classifications(store).select("object_key", "version_time", "runs", "probabilities", "predicted_class",
                                         "decision_rule", "model_version")
