"""Select documents by a graded quality rating learnt from labelled ones.

The rating of a labelled document is 0 to 2: one point for good quality and one for not being
toxic. A cumulative-link (proportional odds) model shares one weight for each hashed feature of the text
between all grades and puts ordered thresholds on the sum, which gives each document an expected
grade and the probability of the top grade. Features are the words that occur in a text and
coarse shares of capitals, signs, digits and repeated words.

The model is fitted on at most ``sample`` labelled documents, taken by the hash of their doc_id;
every document is scored on its whole text. Null and empty texts are scored from the shares alone.
Labels that are null or name no document are left out of the fit. With no labels at all, every
document is kept with an expected grade of 2. Repeated rows are scored row by row.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.words import SPACES, text_slices, word_spans
from wardline.sources.tables import read_table

BITS = 21
GRADES = 3
SAMPLE = 20_000
RARE = 5
LEAST = 0.6
_APART = SPACES.copy()
_APART[[ord(c) for c in string.punctuation]] = True
_KINDS = np.zeros(256, np.int64)
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[[ord(c) for c in string.punctuation]] = 3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct feature numbers of all texts one after another, and each text's number of them."""
    hashes, starts, ends = word_spans(texts, _APART)
    words = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    found = []
    for text, a, b in zip(texts, starts.tolist(), ends.tolist()):
        distinct = np.unique(words[a:b])
        data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)
        shares = np.bincount(_KINDS[data], minlength=4)[1:] / max(1, len(data))
        repeated = 1 - len(distinct) / max(1, b - a)
        steps = np.minimum(15, np.append(shares * 50, repeated * 15)).astype(np.int64)
        found.append(np.concatenate([distinct, (1 << BITS) + np.arange(4) * 16 + steps]))
    return np.concatenate(found), np.array([len(x) for x in found])


class GradeModel:
    """Weights of hashed features and ordered thresholds between the grades."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights.astype(np.float32), thresholds

    def at_least(self, texts: pa.Array) -> np.ndarray:
        """Probability of grade 1 or more, 2 or more, ... for each text."""
        numbers, sizes = features(texts)
        sums = np.add.reduceat(self.weights[numbers], np.cumsum(sizes) - sizes)
        return _sigmoid(sums[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(numbers: np.ndarray, sizes: np.ndarray, grades: np.ndarray, steps: int = 300,
        decay: float = 0.1, rate: float = 0.05) -> GradeModel:
    """Maximum likelihood with a penalty on the weights; features of few documents get none."""
    size = (1 << BITS) + 64
    weights = np.zeros(size)
    thresholds = np.linspace(-1, 1, GRADES - 1)
    if not len(grades):
        return GradeModel(weights, thresholds - 30)
    often = np.bincount(numbers, minlength=size) >= RARE
    used = np.flatnonzero(often)
    place = np.cumsum(often) - 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[often[numbers]]
    columns = place[numbers[often[numbers]]]
    w = np.zeros(len(used) + GRADES - 1)
    w[-1], w[1 - GRADES:-1] = 1.0, -1.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        bounds = np.sort(w[1 - GRADES:])
        sums = np.bincount(rows, w[columns], len(sizes))
        above = np.column_stack([np.ones(len(sizes)), _sigmoid(sums[:, None] - bounds), np.zeros(len(sizes))])
        upper, lower = (above[np.arange(len(sizes)), grades + k] for k in (0, 1))
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.append(np.bincount(columns, (upper + lower - 1)[rows], len(used)) + decay * len(sizes) ** 0.5 * w[: len(used)],
                          np.zeros(GRADES - 1))
        for k in range(1, GRADES):
            edge = above[:, k] * (1 - above[:, k]) / chance
            slope[len(used) + k - 1] = edge[grades == k].sum() - edge[grades == k - 1].sum()
        slope /= len(sizes)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope * slope
        w -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights[used] = w[: len(used)]
    return GradeModel(weights, np.sort(w[1 - GRADES:]))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> GradeModel:
    """Fit the model on at most ``sample`` labelled documents."""
    graded = (labels.select(F.col("doc_id").alias("id"), (F.col("quality") + 1 - F.col("toxic")).cast("int").alias("grade"))
              .where("id IS NOT NULL AND grade IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(sample))
    # The sample's size is fixed, so it can go to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(graded), F.col("doc_id") == F.col("id")).select("text", "grade")

    def run(batches):
        for part in text_slices(batches):
            numbers, sizes = features(part.column("text"))
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), numbers.astype(np.int32))
            yield pa.RecordBatch.from_arrays([lists, part.column("grade")], ["numbers", "grade"])

    rows = texts.mapInArrow(run, "numbers array<int>, grade int").toArrow()
    lists = rows.column("numbers").combine_chunks()
    grades = rows.column("grade").to_numpy().astype(np.int64)
    return fit(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
               np.asarray(lists.value_lengths()).astype(np.int64), grades)


def grade(docs: DataFrame, model: GradeModel) -> DataFrame:
    """doc_id, expected_grade and top_probability of every document."""
    def run(batches):
        for part in text_slices(batches):
            above = model.at_least(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(above.sum(1)), pa.array(above[:, -1])],
                                             ["doc_id", "expected_grade", "top_probability"])

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, expected_grade double, top_probability double")


def select_documents(docs: DataFrame, model: GradeModel, least: float = LEAST) -> DataFrame:
    """The documents whose top grade has a probability of ``least`` or more, with all their columns."""
    def run(batches):
        for part in text_slices(batches):
            yield part.filter(pa.array(model.at_least(part.column("text"))[:, -1] >= least))

    return docs.mapInArrow(run, docs.schema)


def selected_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents worth keeping, with expected grade and probability of the top grade."""
    docs = read_table(spark, root, "documents")
    model = train(docs, read_table(spark, root, "labels"))
    return grade(docs, model).where(F.col("top_probability") >= LEAST)
