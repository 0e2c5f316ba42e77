"""Temperatures that make a classifier's probabilities agree with how often it is right.

At temperature t a row's probabilities p become p^(1/t) over their sum. The mean loss is convex in 1/t, so its slope
at a few points tells between which of them the best value lies; a few such passes over the fitting rows find it. Each
pass is one aggregation with a row per model version, whatever the number of scores.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.decisions import CLASSES, argmax_class

LEAST = 0.0001
LOWEST, HIGHEST = 0.2, 5.0
POINTS, PASSES = 16, 5


def temperatures(rows: DataFrame, logs: list[str]) -> DataFrame:
    """temperature of each model_version; ``own`` is the logarithm of the actual class's probability, ``logs`` are all."""
    c = F.col
    sharpness = rows.groupBy("model_version").agg(
        F.lit(1 / HIGHEST).alias("low"), F.lit(1 / LOWEST).alias("high"),
        F.max(F.greatest(*logs) - F.least(*logs)).alias("spread"))

    def slope(at: Column) -> Column:
        weights = [F.exp(at * c(x)) for x in logs]
        return reduce(add, [w * c(x) for w, x in zip(weights, logs)]) / reduce(add, weights) - c("own")

    for _ in range(PASSES):
        step = (c("high") - c("low")) / POINTS
        falls = F.filter(F.array(*[F.sum(slope(c("low") + step * i)) for i in range(1, POINTS)]), lambda x: x < 0)
        sharpness = rows.join(sharpness, "model_version").groupBy("model_version", "low", "high", "spread").agg(
            F.size(falls).alias("n")).select(
            "model_version", (c("low") + step * c("n")).alias("low"), (c("low") + step * (c("n") + 1)).alias("high"), "spread")
    return sharpness.select("model_version", F.when(c("spread") == 0, 1.0).otherwise(2 / (c("low") + c("high"))).alias("temperature"))


def calibrate(scores: DataFrame, cutoff: Column) -> DataFrame:
    """Temperature of each model version from the scores before ``cutoff``, and loss and gap of the later ones with and without it.

    ``scores`` has model_version, actual, scored_at and probabilities with every class. The gap is how far accuracy and
    mean confidence lie apart within ten equal bins of confidence, on average over the rows.
    """
    c = F.col
    logs = [f"log{i}" for i in range(len(CLASSES))]
    rows = scores.select("model_version", (c("scored_at") < cutoff).alias("fits"), *[
        F.ln(F.greatest(c("probabilities")[name], F.lit(LEAST))).alias(x) for name, x in zip(CLASSES, logs)],
        F.ln(F.greatest(c("probabilities")[c("actual")], F.lit(LEAST))).alias("own"),
        (argmax_class(c("probabilities")) == c("actual")).cast("double").alias("right"))
    numbers = rows.groupBy("model_version").agg(F.count_if("fits").alias("fit_images"), F.count_if(~c("fits")).alias("check_images"))
    fitted = numbers.join(temperatures(rows.filter("fits"), logs), "model_version", "left")
    when = F.explode(F.array(F.struct(F.lit("before").alias("at"), F.lit(1.0).alias("t")),
                             F.struct(F.lit("after").alias("at"), c("temperature").alias("t"))))
    total = F.ln(reduce(add, [F.exp(c(x) / c("s.t")) for x in logs]))
    confidence = F.exp(F.greatest(*logs) / c("s.t") - total)
    bins = (rows.filter(~c("fits")).join(fitted.select("model_version", "temperature"), "model_version")
            .select("*", when.alias("s"))
            .select("model_version", "s.at", (total - c("own") / c("s.t")).alias("loss"), confidence.alias("confidence"), "right")
            .groupBy("model_version", "at", F.least(F.floor(c("confidence") * 10), F.lit(9)).alias("bin"))
            .agg(F.sum("loss").alias("loss"), F.abs(F.sum("right") - F.sum("confidence")).alias("gap"), F.count("*").alias("n")))

    def mean(name: str, at: str) -> Column:
        here = c("at") == at
        return F.try_divide(F.sum(F.when(here, c(name))), F.sum(F.when(here, c("n")))).alias(f"{name}_{at}")

    checked = bins.groupBy("model_version").agg(*[mean(name, at) for name in ("loss", "gap") for at in ("before", "after")])
    return fitted.join(checked, "model_version", "left").select(
        "model_version", "temperature", "fit_images", "check_images", "loss_before", "loss_after", "gap_before", "gap_after")
