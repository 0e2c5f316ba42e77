"""Image operators on Arrow batches: preprocess, brightness profile, augment, features.

Decoding and resampling are the only per-image Python work; they run in
``mapInArrow`` tasks that Spark schedules over the image table's
partitions. Output batches are kept small because one preprocessed image
is 224 x 224 floats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import pixels as P

MODEL_SIZE = (224, 224)
MIN_SIDE = 32
OUT_ROWS = 64
TASKS_PER_CORE = 3
POOL = 16
HIST_BINS = 16

PREPROCESS_SCHEMA = ("image_ref string, status string, reason string, width int, height int, "
                     "pixels array<float>")
PROFILE_SCHEMA = "image_ref string, label string, min double, max double, mean double"
FEATURE_SCHEMA = "image_ref string, features array<double>"
AUGMENT_SCHEMA = "image_ref string, copy int, angle double, zoom double, brightness double, pixels array<float>"


def _float_lists(arrays, dtype=np.float32):
    """An Arrow list array from NumPy vectors (None for a null list)."""
    offsets, values, valid = [0], [], []
    for a in arrays:
        if a is None:
            offsets.append(offsets[-1])
            valid.append(False)
        else:
            values.append(np.asarray(a, dtype=dtype).ravel())
            offsets.append(offsets[-1] + values[-1].size)
            valid.append(True)
    flat = np.concatenate(values) if values else np.zeros(0, dtype=dtype)
    mask = pa.array([not v for v in valid], type=pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(flat), mask=mask)


def _values(column):
    """The values of an Arrow column, one at a time; lists as NumPy arrays over the column's own memory.

    A batch of pixels turned into Python numbers as a whole would take many times its size.
    """
    if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
        return (value.values.to_numpy(zero_copy_only=False) for value in column)
    return (value.as_py() for value in column)


def _chunked(batches, columns, build):
    """Run ``build`` per row over input batches, yielding output batches of OUT_ROWS rows."""
    rows = []
    for batch in batches:
        for values in zip(*(_values(batch.column(c)) for c in columns)):
            rows.append(build(*values))
            if len(rows) >= OUT_ROWS:
                yield rows
                rows = []
    if rows:
        yield rows


def _preprocess_rows(batches, height=MODEL_SIZE[0], width=MODEL_SIZE[1], min_side=MIN_SIDE):
    def build(ref, content):
        if not content:
            return ref, "rejected", "empty", None, None, None
        try:
            grey = P.decode_grey(bytes(content))
        except (P.DecodeError, ValueError):
            return ref, "rejected", "undecodable", None, None, None
        h, w = grey.shape
        if h < min_side or w < min_side:
            return ref, "rejected", "too small", w, h, None
        return ref, "ok", None, w, h, (P.resize(grey, height, width) / 255.0).astype(np.float32)

    for rows in _chunked(batches, ["image_ref", "content"], build):
        refs, status, reason, w, h, px = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(refs, pa.string()), pa.array(status, pa.string()),
             pa.array(reason, pa.string()), pa.array(w, pa.int32()), pa.array(h, pa.int32()),
             _float_lists(px)],
            names=["image_ref", "status", "reason", "width", "height", "pixels"])


def _spread(images: DataFrame) -> DataFrame:
    """Images dealt over tasks for every core: a few files can hold many small images, each milliseconds of work."""
    spark = images.sparkSession
    tasks = max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return images.select("image_ref", "content").repartition(tasks, "image_ref")


def preprocess(images: DataFrame) -> DataFrame:
    """image_ref and content in; status, reason, size and 224x224 pixels in [0,1] out."""
    return _spread(images).mapInArrow(_preprocess_rows, PREPROCESS_SCHEMA)


def _profile_rows(batches):
    def build(ref, label, content):
        try:
            grey = P.decode_grey(bytes(content or b"")) / 255.0
        except (P.DecodeError, ValueError):
            return None
        return ref, label, float(grey.min()), float(grey.max()), float(grey.mean())

    for rows in _chunked(batches, ["image_ref", "label", "content"], build):
        rows = [r for r in rows if r is not None]
        if rows:
            cols = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cols[0], pa.string()), pa.array(cols[1], pa.string()),
                 *[pa.array(cols[i], pa.float64()) for i in (2, 3, 4)]],
                names=["image_ref", "label", "min", "max", "mean"])


def brightness_profile(images: DataFrame) -> DataFrame:
    """Per decodable image: min, max and mean grey level over 255, at native size."""
    return images.select("image_ref", "label", "content").mapInArrow(_profile_rows, PROFILE_SCHEMA)


def _feature_rows(batches, pool=POOL, bins=HIST_BINS):
    def build(ref, pixels):
        img = np.asarray(pixels, dtype=np.float64).reshape(MODEL_SIZE)
        h, w = MODEL_SIZE
        pooled = img.reshape(h // pool, pool, w // pool, pool).mean(axis=(1, 3)).ravel()
        levels = np.minimum((img * bins).astype(np.intp), bins - 1)
        hist = np.bincount(levels.ravel(), minlength=bins) / img.size
        edges = np.abs(np.diff(img, axis=0)).mean(), np.abs(np.diff(img, axis=1)).mean()
        return ref, np.concatenate([pooled, hist, edges, [img.mean(), img.std()]])

    for rows in _chunked(batches, ["image_ref", "pixels"], build):
        refs, feats = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(refs, pa.string()),
                                          _float_lists(feats, np.float64)],
                                         names=["image_ref", "features"])


def features(preprocessed: DataFrame) -> DataFrame:
    """Compact model features of ok images: block means, grey histogram, edges, mean, spread."""
    ok = preprocessed.filter(F.col("status") == "ok").select("image_ref", "pixels")
    return ok.mapInArrow(_feature_rows, FEATURE_SCHEMA)


def _image_feature_rows(batches):
    return _feature_rows(batch.filter(pc.equal(batch.column("status"), "ok")) for batch in _preprocess_rows(batches))


def image_features(images: DataFrame) -> DataFrame:
    """The features of preprocessed images, as ``features(preprocess(images))`` gives them, in one pass.

    Pixels take many times the size of their file; here they never leave the task that decodes them.
    """
    return _spread(images).mapInArrow(_image_feature_rows, FEATURE_SCHEMA)


def _augment_rows(batches):
    def build(ref, copy, angle, zoom, brightness, pixels):
        img = np.asarray(pixels, dtype=np.float64).reshape(MODEL_SIZE)
        moved = P.affine_sample(img, angle, zoom)
        return ref, copy, angle, zoom, brightness, np.clip(moved + brightness, 0.0, 1.0).astype(np.float32)

    cols = ["image_ref", "copy", "angle", "zoom", "brightness", "pixels"]
    for rows in _chunked(batches, cols, build):
        ref, copy, angle, zoom, bright, px = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ref, pa.string()), pa.array(copy, pa.int32()), pa.array(angle, pa.float64()),
             pa.array(zoom, pa.float64()), pa.array(bright, pa.float64()), _float_lists(px)],
            names=cols)


def augment(preprocessed: DataFrame, copies: int = 1, max_degrees: float = 10.0,
            max_zoom: float = 0.10, max_brightness: float = 0.10, seed: int = 42) -> DataFrame:
    """``copies`` randomly rotated, zoomed and brightened versions of each ok image; never flipped.

    The random parameters are hashes of (seed, image, copy) computed in
    Spark, so a recomputed partition gives the same images.
    """
    c = F.col

    def uniform(salt):
        h = F.xxhash64(F.lit(seed), F.lit(salt), c("image_ref"), c("copy"))
        return (F.pmod(h, F.lit(1_000_003)) / F.lit(1_000_002.0)) * 2.0 - 1.0

    ok = preprocessed.filter(c("status") == "ok").select("image_ref", "pixels")
    copied = ok.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(int(copies)))))
    params = copied.select(
        "image_ref", c("copy").cast("int").alias("copy"),
        (uniform("angle") * max_degrees).alias("angle"),
        (F.lit(1.0) + uniform("zoom") * max_zoom).alias("zoom"),
        (uniform("brightness") * max_brightness).alias("brightness"), "pixels")
    return params.mapInArrow(_augment_rows, AUGMENT_SCHEMA)
