"""Graded quality of texts by ordinal regression.

A cumulative-link model gives each text one latent quality, a weighted sum of
its hashed words, and parts the grades by ordered thresholds:
P(grade > k) = sigmoid(quality - threshold k).  All grades share the weights.
The expected grade ranks texts, and the probability of the top grades selects
them.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelscope.llm.tables import labelled_sample

#: Buckets of word shapes, and of words, which come after them.
SHAPE_BUCKETS, WORD_BUCKETS = 1 << 15, 1 << 17
BUCKETS = SHAPE_BUCKETS + WORD_BUCKETS
#: What a word counts that a text has: the same in long texts, where a share
#: would hide a telling word.
WORD_VALUE = 0.1
#: Graded documents that the model is fitted on, about.
LEARNED_DOCUMENTS = 6_000
STEPS = 250
RATE = 0.05
SHRINK = 1e-4
#: Words and letter endings that a Python worker remembers the buckets of.
REMEMBERED_WORDS = 600_000

_EDGE = re.compile(r"^[\W_]+|[\W_]+$")


class WordBuckets(dict):
    """word -> buckets of its shape and of the word itself.

    The shape (ends, length and marks) carries over to words that no graded text
    had; the word, in small letters and without marks around it, tells apart
    those of like shape.
    """

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        letters = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
                          for c in word[:1] + word[-3:])
        shape = word if len(word) <= 3 else f"{letters}{min(len(word), 12)}"
        found = [zlib.crc32(shape.encode("utf-8", "surrogatepass")) % SHAPE_BUCKETS]
        if plain := _EDGE.sub("", word).lower():
            found.append(SHAPE_BUCKETS + zlib.crc32(plain.encode("utf-8", "surrogatepass")) % WORD_BUCKETS)
        self[word] = out = tuple(found)
        return out


def text_features(text: str | None, buckets: WordBuckets) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, values) of a text: shares of its shapes, square-rooted, and its words;
    one more bucket counts how much of the text repeats itself."""
    words = text.split() if text else []
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    found = Counter(chain.from_iterable(map(buckets.__getitem__, words)))
    places = np.fromiter(found, np.int64, len(found))
    values = np.sqrt(np.fromiter(found.values(), float, len(found)) / len(words))
    values[places >= SHAPE_BUCKETS] = WORD_VALUE
    repeats = 1 - len(set(zip(words, words[1:]))) / max(1, len(words) - 1)
    return np.append(places, BUCKETS), np.append(values, repeats)


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than grades

    def tails(self, quality: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and each k but the last."""
        return 1 / (1 + np.exp(-np.clip(quality[:, None] - self.thresholds, -30, 30)))


def fit_ordinal(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray) -> OrdinalModel:
    """Maximum likelihood by Adam; thresholds stay ordered as their gaps are
    exponentials."""
    top = max(1, int(grades.max(initial=0)))
    if not rows:
        return OrdinalModel(np.zeros(BUCKETS + 1), np.zeros(top))
    text = np.repeat(np.arange(len(rows)), [len(p) for p, _ in rows])
    place, value = np.concatenate([p for p, _ in rows]), np.concatenate([v for _, v in rows])
    over = np.array([(grades > k).mean() for k in range(top)]).clip(0.001, 0.999)
    first = -np.log(over / (1 - over))
    params = np.concatenate([np.zeros(BUCKETS + 1), first[:1], np.log(np.diff(first).clip(0.1))])
    mean, square = np.zeros_like(params), np.zeros_like(params)

    def model() -> OrdinalModel:
        own = params[BUCKETS + 1:]
        return OrdinalModel(params[:BUCKETS + 1], own[0] + np.concatenate([[0], np.cumsum(np.exp(own[1:]))]))

    for step in range(1, STEPS + 1):
        now = model()
        quality = np.bincount(text, value * now.weights[place], len(rows))
        # P(grade = g) is a difference of neighbouring tails, 1 before and 0 after all.
        tails = np.concatenate([np.ones((len(rows), 1)), now.tails(quality), np.zeros((len(rows), 1))], 1)
        at = np.arange(len(rows))
        above, below = tails[at, grades], tails[at, grades + 1]
        chance = (above - below).clip(1e-9)
        slope_above, slope_below = above * (1 - above) / chance, below * (1 - below) / chance
        by_quality = -(slope_above - slope_below) / len(rows)
        by_threshold = (np.bincount(grades, slope_above, top + 2)[1:top + 1]
                        - np.bincount(grades + 1, slope_below, top + 2)[1:top + 1]) / len(rows)
        tail_sums = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate([
            np.bincount(place, value * by_quality[text], BUCKETS + 1) + SHRINK * now.weights,
            tail_sums[:1], tail_sums[1:] * np.exp(params[BUCKETS + 2:])])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        params = params - RATE * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return model()


def learn_grades(docs: DataFrame, ratings: DataFrame,
                 learned_documents: int = LEARNED_DOCUMENTS) -> OrdinalModel:
    """A model from ``docs`` (doc_id, text) and ``ratings`` (doc_id, grade 0, 1,
    2 and so on; one an id).

    About ``learned_documents`` rows are used, chosen by a hash of their id, of
    which only hashed features reach the driver.  Null grades are left out.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), ratings.where("grade is not null"),
                             learned_documents)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = WordBuckets()
        for batch in batches:
            rows = [text_features(t, buckets) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "places": pa.array([p.astype("<i4").tobytes() for p, _ in rows], pa.binary()),
                "weights": pa.array([v.astype("<f4").tobytes() for _, v in rows], pa.binary()),
                "grade": batch.column(1)})

    found = sample.select("text", F.col("grade").cast("int")).mapInArrow(
        features, "places binary, weights binary, grade int").collect()
    return fit_ordinal([(np.frombuffer(r["places"], "<i4"), np.frombuffer(r["weights"], "<f4"))
                        for r in found], np.array([r["grade"] for r in found], np.int64))


def grade_texts(docs: DataFrame, model: OrdinalModel, top_grade: int | None = None) -> DataFrame:
    """``docs`` with expected_grade, and top_probability: the probability of
    ``top_grade`` (the highest by default) or better.

    Null and empty texts have no words, and get what the thresholds alone give.
    Other columns keep their values; those of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    tail = (top_grade or len(model.thresholds)) - 1
    remembered: list[WordBuckets] = []

    def batch(texts: pa.Array) -> pa.Array:
        if not remembered:
            remembered.append(WordBuckets())
        quality = np.array([float(v @ shared.value.weights[p]) for p, v in (
            text_features(t, remembered[0]) for t in texts.to_pylist())])
        tails = shared.value.tails(quality)
        return pa.StructArray.from_arrays(
            [pa.array(tails.sum(axis=1)), pa.array(tails[:, tail])],
            ["expected_grade", "top_probability"])
    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    names = ("expected_grade", "top_probability")
    found = F.arrow_udf(batch, "expected_grade double, top_probability double")
    return docs.withColumn("_grades", found("text")).select(
        *[c for c in docs.columns if c not in names], "_grades.*")
