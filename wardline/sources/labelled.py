"""The labelled radiograph set: class folders of images mapped to the three labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Class folder name -> label of the three-class task. Other folders are skipped.
CLASS_FOLDERS = {"COVID": "COVID-19", "Normal": "Normal", "Viral Pneumonia": "Pneumonia"}
IMAGES_FOLDER = "images"
_LAYOUT = r"^([^/]+)/([^/]+)/([^/]+)/([^/]+)$"


def scan_labelled(files: DataFrame) -> DataFrame:
    """path and label of every kept image; content is never read.

    Files are ROOT/CLASS/SUB/FILE; kept when SUB is ``images`` and FILE ends
    in ``.png``. The job fails when a kept class folder has no images
    folder: the check is one aggregate that raises at run time, without a collect.
    """
    c = F.col
    parts = files.select(
        "path", F.regexp_extract("path", _LAYOUT, 2).alias("_class"),
        F.regexp_extract("path", _LAYOUT, 3).alias("_sub"),
        F.regexp_extract("path", _LAYOUT, 4).alias("_file"))
    label = None
    for folder, name in CLASS_FOLDERS.items():
        label = (F.when(c("_class") == folder, F.lit(name)) if label is None
                 else label.when(c("_class") == folder, F.lit(name)))
    parts = parts.withColumn("label", label)
    known = parts.filter(c("label").isNotNull())
    missing = (known.groupBy("_class").agg(F.bool_or(c("_sub") == IMAGES_FOLDER).alias("_has"))
               .agg(F.count_if(~c("_has")).alias("_n"),
                    F.concat_ws(", ", F.array_sort(F.collect_set(
                        F.when(~c("_has"), c("_class"))))).alias("_names")))
    # One row that is always computed, and raises or vanishes: the check holds even if no image is kept.
    alarm = missing.select(F.when(c("_n") > 0, F.raise_error(F.concat(
        F.lit("class folders without an images folder: "), c("_names"))).cast("string")).alias("path"),
        F.lit(None).cast("string").alias("label")).filter(c("path").isNotNull())
    kept = known.filter((c("_sub") == IMAGES_FOLDER) & c("_file").endswith(".png"))
    return kept.select("path", "label").unionByName(alarm)
