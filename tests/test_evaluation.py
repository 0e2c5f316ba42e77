"""Published figures: metrics from a confusion matrix, split sizes, class weights, decisions.

Scores, paths and labels built here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F
from wardline.operators import dataset as D

CLASSES = ("Normal", "Pneumonia", "COVID-19")
MATRIX = ((907, 17, 95), (7, 125, 3), (59, 6, 296))


def labelled(spark, counts):
    parts = [spark.range(n).select(F.concat(F.lit(f"{label}/"), F.col("id").cast("string")).alias("path"),
                                   F.lit(label).alias("label")) for label, n in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_split_sizes_round_half_even(spark):
    split = D.stratified_split(labelled(spark, {"Normal": 10192, "Pneumonia": 1345, "COVID-19": 3616}))
    got = {(r.label, r.split): r.images for r in D.split_counts(split).collect()}
    assert (got["Normal", "train"], got["Normal", "validation"], got["Normal", "test"]) == (8154, 1019, 1019)
    assert (got["Pneumonia", "train"], got["Pneumonia", "validation"], got["Pneumonia", "test"]) == (1076, 134, 135)
    assert (got["COVID-19", "train"], got["COVID-19", "validation"], got["COVID-19", "test"]) == (2893, 362, 361)
    again = D.stratified_split(labelled(spark, {"Normal": 10192, "Pneumonia": 1345, "COVID-19": 3616}))
    assert split.select("path", "split").exceptAll(again.select("path", "split")).isEmpty()


def test_ratios_must_sum_to_one(spark):
    with pytest.raises(ValueError):
        D.stratified_split(labelled(spark, {"Normal": 10}), ratios=(0.8, 0.1, 0.2))


def test_sqrt_class_weights(spark):
    split = labelled(spark, {"Normal": 8154, "Pneumonia": 1076, "COVID-19": 2893}).withColumn(
        "split", F.lit("train"))
    w = {(r.mode, r.label): r.weight for r in D.class_weights(split).collect()}
    assert w["sqrt", "Normal"] == pytest.approx(0.552316, abs=1e-6)
    assert w["sqrt", "Pneumonia"] == pytest.approx(1.520431, abs=1e-6)
    assert w["sqrt", "COVID-19"] == pytest.approx(0.927254, abs=1e-6)
    assert w["none", "Normal"] == 1.0


def test_labelled_scan_keeps_images_and_fails_without_images_folder(spark):
    from pyspark.errors import PySparkException

    from wardline.sources.labelled import scan_labelled

    paths = ["set/COVID/images/a.png", "set/COVID/masks/a.png", "set/Normal/images/b.png",
             "set/Normal/images/c.PNG", "set/Viral Pneumonia/images/d.png",
             "set/Lung_Opacity/images/e.png", "set/Normal/images/sub/f.png"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = sorted((r.path, r.label) for r in scan_labelled(df).collect())
    assert got == [("set/COVID/images/a.png", "COVID-19"), ("set/Normal/images/b.png", "Normal"),
                   ("set/Viral Pneumonia/images/d.png", "Pneumonia")]
    broken = spark.createDataFrame([("set/COVID/masks/a.png",), ("set/Normal/images/b.png",)],
                                   "path string")
    with pytest.raises(PySparkException):
        scan_labelled(broken).collect()
