"""Model jobs: shapes, probability ranges, determinism, and brightness flags.

Images built here are made up for the tests.
"""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_pixels import encode_png
from wardline.operators import images as I
from wardline.operators import model as M
from wardline.operators import pixels as X
from wardline.plans import classification, radiographs, training
from wardline.sources.buckets import Store


@pytest.fixture(scope="module")
def job(spark, sf001):
    return training.Training(spark, sf001)


def test_report_covers_both_splits_and_saved_model_loads(spark, job):
    report = {(r.split, r["class"]): r for r in job.report().collect()}
    assert set(report) == {(s, c) for s in ("validation", "test")
                           for c in ("Normal", "Pneumonia", "COVID-19", "overall")}
    assert 0.0 <= report["test", "overall"].accuracy <= 1.0
    version, loaded = classification.load_model(job.save())
    assert version == job.version and loaded.numClasses == 3
    assert M.digest(loaded) == M.digest(job.model)


@pytest.fixture(scope="module")
def replaced_later(spark, sf001):
    """The tables with a later version, after the default cutoff, of every second early upload."""
    root = tempfile.mkdtemp(prefix="wardline-uploads-", dir="/tmp")
    for name in ("raw_patients", "raw_admissions"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    uploads = spark.read.parquet(f"{sf001}/radiograph_uploads.parquet")
    time = F.col("modification_time")
    later = uploads.filter((time < F.lit(training.DEFAULT_CUTOFF)) & (F.crc32(F.col("path").cast("binary")) % 2 == 0))
    uploads.unionByName(later.withColumn("modification_time", time + F.expr("INTERVAL 400 DAYS"))).write.parquet(
        f"{root}/radiograph_uploads.parquet")
    return root


def test_one_saved_model_scores_each_version_once(spark, replaced_later, job, monkeypatch):
    scored = []
    score = classification.score_images
    monkeypatch.setattr(classification, "score_images", lambda model, version, images: scored.append(images.select(
        "object_key", "modification_time").collect()) or score(model, version, images))
    rows = {r.object_key: r for r in training.classify_new_uploads(spark, replaced_later, job=job).collect()}
    first, second = ({(r.object_key, r.modification_time) for r in part} for part in scored)
    # Only images that can't be decoded, and so have no score, are tried again.
    assert first and second and not first & second & {(key, r.version_time) for key, r in rows.items()}
    assert {r.model_version for r in rows.values()} == {job.version} and {r.runs for r in rows.values()} == {1, 2}
    replaced = {key for key, _ in first} & {key for key, _ in second}
    assert {key for key, r in rows.items() if r.runs == 2} <= replaced
    every = {r.object_key: r.probabilities for r in training.batch_classify(spark, replaced_later, job).collect()}
    same = [key for key, r in rows.items() if (key, r.version_time) in second or key not in {k for k, _ in second}]
    assert same and all(rows[key].probabilities == every[key] for key in same)


def test_features_in_one_pass_equal_those_of_preprocessed_images(spark):
    rng = np.random.default_rng(5)
    images = [(f"i{n}", encode_png(rng.integers(0, 256, (40 + n, 60)))) for n in range(20)]
    images += [("small", encode_png(np.zeros((8, 8)))), ("broken", b"\x89PNG\r\n\x1a\nxx"), ("empty", b""), ("none", None)]
    df = spark.createDataFrame(images, "image_ref string, content binary").coalesce(1)
    two_steps = {r.image_ref: r.features for r in X.features(X.preprocess(df)).collect()}
    one_pass = X.image_features(df).withColumn("task", F.spark_partition_id()).collect()
    assert {r.image_ref: r.features for r in one_pass} == two_steps and len(one_pass) == len(two_steps) == 20
    # One file of small images keeps more than one core busy.
    assert len({r.task for r in one_pass}) > 1


def test_pixels_stay_in_the_task_that_scores_them(spark, job):
    df = spark.createDataFrame([("a", dt.datetime(2025, 3, 1), encode_png(np.full((40, 40), 9)))],
                               "object_key string, modification_time timestamp, content binary")
    scored = classification.score_images(job.model, job.version, df)
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert [r.object_key for r in scored.collect()] == ["a"]


def test_attachments_are_worked_out_once(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="wardline-store-", dir="/tmp"), buckets=2)
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame(
        [(f"HOSP-{n:06d}/a.png", f"HOSP-{n:06d}", "a.png", 100, dt.datetime(2025, 3, 1), n != 3) for n in range(6)],
        "object_key string, patient_external_id string, original_filename string, file_size_bytes long, "
        "ingested_at timestamp, attached boolean")
    radiographs.attach_to_patients(store, rows.mapInArrow(count, rows.schema), "attach")
    assert store.current("radiographs").count() == 5 and seen.value == 6


def test_late_older_uploads_replace_no_newer_image(spark):
    day = lambda n: dt.datetime(2025, 3, n)
    store = Store(spark, tempfile.mkdtemp(prefix="wardline-store-", dir="/tmp"), buckets=2)

    def take_in(run_id, *files):
        uploads = spark.createDataFrame([(f"landing/radiographs/{name}", day(n), len(png), png) for name, n, png in files],
                                        "path string, modification_time timestamp, length long, content binary")
        radiographs.store_images(store, uploads, I.sync(I.ingest(uploads)), run_id)

    one, two = (encode_png(np.full((40, 40), n)) for n in (1, 2))
    take_in("first", ("HOSP-000001_a.png", 5, one), ("HOSP-000002_b.png", 5, one))
    take_in("late", ("HOSP-000001_a.png", 3, two), ("HOSP-000003_c.png", 3, one))
    got = {r.object_key[-5:-4]: (r.modification_time.day, bytes(r.content)) for r in radiographs.image_bytes(store).collect()}
    assert got == {"a": (5, one), "b": (5, one), "c": (3, one)}
    assert store.read(radiographs.IMAGE_BYTES).count() == 2


def test_brightness_flags(spark):
    rows = [("black", "Normal", encode_png(np.full((40, 40), 5))),
            ("flat", "Normal", encode_png(np.full((40, 40), 128))),
            ("ok", "Normal", encode_png(np.tile(np.arange(40) * 6, (40, 1)))),
            ("broken", "Normal", b"\x89PNG\r\n\x1a\nxx")]
    df = spark.createDataFrame(rows, "image_ref string, label string, content binary")
    prof = {r.image_ref: r for r in X.brightness_profile(df).collect()}
    assert set(prof) == {"black", "flat", "ok"}
    assert prof["black"].max == pytest.approx(5 / 255)
    assert prof["ok"].min == 0.0 and prof["ok"].max == pytest.approx(234 / 255)


def test_quality_profile_flags_follow_values(spark, sf001):
    rows = training.image_quality_profile(spark, sf001).collect()
    images = [r for r in rows if r.path is not None]
    labels = {r.label: r for r in rows if r.path is None}
    assert images and set(labels) == {r.label for r in images}
    for r in images:
        expected = "black" if r.max < 0.05 else ("uniform" if r.max - r.min < 0.05 else "ok")
        assert r.flag == expected
    for label, row in labels.items():
        means = [r.mean for r in images if r.label == label]
        assert row.spread == pytest.approx(max(means) - min(means))
        assert row.flag == ("warn" if row.spread < 0.02 else "ok")
