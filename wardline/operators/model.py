"""A class-weighted three-class classifier on image features, with MLlib.

Multinomial logistic regression is fitted on compact features derived from
the preprocessed images; the weight column carries the per-class weights.
Candidates differ in regularisation; the one with the best validation
macro-F1 is kept.
"""

from __future__ import annotations

import hashlib

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.decisions import CLASSES

REG_PARAMS = (0.0, 0.001, 0.01, 0.1)
MAX_ITER = 200


def label_index():
    idx = None
    for i, cls in enumerate(CLASSES):
        idx = (F.when(F.col("label") == cls, F.lit(float(i))) if idx is None
               else idx.when(F.col("label") == cls, F.lit(float(i))))
    return idx


def as_training_rows(rows: DataFrame) -> DataFrame:
    """features (array) + label + weight into MLlib's vector/label/weight columns."""
    return rows.select("image_ref", array_to_vector("features").alias("vec"),
                       label_index().alias("idx"), F.col("weight").cast("double").alias("weight"))


def fit(train: DataFrame, reg_param: float) -> LogisticRegressionModel:
    lr = LogisticRegression(featuresCol="vec", labelCol="idx", weightCol="weight",
                            family="multinomial", regParam=reg_param, maxIter=MAX_ITER,
                            standardization=True)
    return lr.fit(train)


def digest(model: LogisticRegressionModel) -> str:
    """A short name for the fitted weights: models that score differently have different names."""
    weights = model.coefficientMatrix.toArray().tobytes() + model.interceptVector.toArray().tobytes()
    return hashlib.sha256(weights).hexdigest()[:12]


def score(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Add probabilities: a map from class to probability (doubles summing to 1)."""
    scored = model.transform(rows.withColumn("vec", array_to_vector("features")))
    probs = vector_to_array("probability")
    as_map = F.map_from_arrays(F.array(*[F.lit(c) for c in CLASSES]),
                               F.array(*[probs[i] for i in range(len(CLASSES))]))
    return scored.withColumn("probabilities", as_map).drop(
        "vec", "rawPrediction", "probability", "prediction")
