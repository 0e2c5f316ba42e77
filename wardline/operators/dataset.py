"""Train/validation/test split and class weights of the labelled set."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.numbering import number_within

DEFAULT_SEED = 42
DEFAULT_RATIOS = (0.8, 0.1, 0.1)
SPLITS = ("train", "validation", "test")
WEIGHT_MODES = ("balanced", "sqrt", "none")


def check_ratios(ratios) -> None:
    if len(ratios) != 3 or abs(sum(ratios) - 1.0) > 1e-6:
        raise ValueError(f"split ratios must be three values summing to 1, got {ratios}")


def stratified_split(labelled: DataFrame, seed: int = DEFAULT_SEED,
                     ratios=DEFAULT_RATIOS) -> DataFrame:
    """Add split: per label, a seeded shuffle cut at round-half-even sizes.

    Train gets round(n * r_train) images, validation round(n * r_val), test
    the rest. The shuffle order is a hash of (seed, path), numbered with
    the balanced numbering, so a large class is not ranked in one task.
    """
    check_ratios(ratios)
    c = F.col
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("_n")).select(
        "label", F.bround(c("_n") * F.lit(float(ratios[0])), 0).cast("bigint").alias("_train"),
        F.bround(c("_n") * F.lit(float(ratios[1])), 0).cast("bigint").alias("_val"))
    keyed = labelled.withColumn("_order", F.xxhash64(F.lit(int(seed)), c("path")))
    ranked = number_within(keyed, ["label"], ["_order", "path"], name="_rank")
    split = (F.when(c("_rank") <= c("_train"), F.lit("train"))
             .when(c("_rank") <= c("_train") + c("_val"), F.lit("validation"))
             .otherwise(F.lit("test")))
    return ranked.join(sizes, "label").withColumn("split", split).drop(
        "_order", "_rank", "_train", "_val")


def split_counts(split: DataFrame) -> DataFrame:
    return split.groupBy("label", "split").agg(F.count(F.lit(1)).alias("images"))


def class_weights(split: DataFrame) -> DataFrame:
    """Weights per mode and label from train counts.

    The per-label counts are a handful of rows, so the window over all of
    them is a single small task.
    """
    c = F.col
    counts = split.filter(c("split") == "train").groupBy("label").agg(
        F.count(F.lit(1)).alias("_nc"))
    everything = Window.partitionBy()
    balanced = (F.sum("_nc").over(everything).cast("double")
                / (F.count(F.lit(1)).over(everything) * c("_nc")))
    w = counts.withColumn("_b", balanced).withColumn("_s", F.sqrt("_b"))
    w = w.withColumn("_sq", c("_s") / F.avg("_s").over(everything))
    rows = F.array(F.struct(F.lit("balanced").alias("mode"), c("_b").alias("weight")),
                   F.struct(F.lit("sqrt").alias("mode"), c("_sq").alias("weight")),
                   F.struct(F.lit("none").alias("mode"), F.lit(1.0).alias("weight")))
    return w.select("label", F.inline(rows)).select("mode", "label", "weight")
