"""Language of texts, and of the stretches of mixed-language texts.

A model holds, for each language, the log-probabilities of its words' letter
groups, and which scripts it is written in.  A word is scored only for the
languages that its script allows.  A Viterbi pass over the words of a text, with
a penalty for each change of language, then labels every word; neighbours with
one label form a span, and the language of most letters is the text's.
"""

from __future__ import annotations

import math
import re
import unicodedata
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.llm.tables import hash_share, read_text_table

UNKNOWN = "und"
#: Documents a language is learned from, about; more are sampled by their id.
LEARNED_DOCUMENTS = 400
#: Languages that a model can hold, the most frequent ones.
MAX_LANGUAGES = 500
#: Letter groups kept for each language, the most frequent ones.
KEPT_GROUPS = 40_000
#: Log-probability that a change of language costs.
SWITCH_PENALTY = 12.0
REMEMBERED_WORDS = 400_000
#: Words scored together.
SCORED_WORDS = 50_000
#: Words labelled together, which bounds the memory of a pass.
PASS_WORDS = 1_000_000

_RUN = re.compile(r"[^\W\d_]+")


@lru_cache(maxsize=100_000)
def script(letter: str) -> str:
    """The script that a letter's Unicode name begins with, such as LATIN."""
    return unicodedata.name(letter, "OTHER").split()[0]


def letter_groups(run: str) -> Iterator[str]:
    """Groups of one to three letters of a word with its borders marked."""
    marked = f"^{run}$"
    for size in (1, 2, 3):
        for i in range(len(marked) - size + 1):
            yield marked[i:i + size]


@dataclass
class LanguageModel:
    languages: list[str]
    groups: dict[str, int]  # the row of ``weights`` for each letter group
    scripts: dict[str, int]  # and the one that bars languages of other scripts
    weights: np.ndarray  # by row and language; the last row is for unseen groups
    _rows: dict[str, int] = field(default_factory=dict)
    _scores: np.ndarray | None = None
    _letters: np.ndarray | None = None

    def __getstate__(self):
        return self.__dict__ | {"_rows": {}, "_scores": None, "_letters": None}

    def score(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(log-probability for each language, number of letters) of each word."""
        row, unseen = self.groups.get, len(self.weights) - 1
        rows, ends, letters = array("i"), [], []
        for word in words:
            n = 0
            for run in _RUN.findall(word):
                n += len(run) if run.isalpha() else sum(map(str.isalpha, run))
                rows.extend([row(g, unseen) for g in letter_groups(run)])
                barring = self.scripts.get(script(run[0]))
                if barring is not None:
                    rows.append(barring)
            ends.append(len(rows))
            letters.append(n)
        rows = np.frombuffer(rows, np.int32) if rows else np.zeros(0, np.int32)
        of_word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        # A language at a time, as a very long word has millions of groups.
        total = np.stack([np.bincount(of_word, of_language[rows], len(words))
                          for of_language in self.weights.T], axis=1) / 3  # a letter is in three groups
        return (total - total.max(axis=1, keepdims=True)).astype(np.float32), np.array(letters, np.int64)

    def rows(self, words: list[str]) -> np.ndarray:
        """The places of ``words`` in the remembered scores."""
        if len(self._rows) > REMEMBERED_WORDS:
            self._rows, self._scores, self._letters = {}, None, None
        new = list(dict.fromkeys(w for w in words if w not in self._rows))
        for at in range(0, len(new), SCORED_WORDS):
            some = new[at:at + SCORED_WORDS]
            scores, letters = self.score(some)
            self._rows.update(zip(some, range(len(self._rows), len(self._rows) + len(some))))
            self._scores = scores if self._scores is None else np.concatenate([self._scores, scores])
            self._letters = letters if self._letters is None else np.concatenate(
                [self._letters, letters])
        return np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))

    def label(self, texts: list[list[str]]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each list of words: every word's language, and its letters."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        labels: list = [None] * len(texts)
        letters: list = [None] * len(texts)
        at = 0
        while at < len(order):
            stop, held = at, 0
            while stop < len(order) and (stop == at or held + sizes[order[stop]] <= PASS_WORDS):
                held += sizes[order[stop]]
                stop += 1
            some = order[at:stop]
            rows = self.rows([w for i in some for w in texts[i]])
            if not len(rows):
                for i in some:
                    labels[i] = letters[i] = rows
                break
            ends = np.cumsum(sizes[some])
            path = viterbi(self._scores[rows], ends - sizes[some], sizes[some])
            for i, of_path, of_letters in zip(some, np.split(path, ends[:-1]),
                                              np.split(self._letters[rows], ends[:-1])):
                labels[i], letters[i] = of_path, of_letters
            at = stop
        return labels, letters


def viterbi(scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
            penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of every word of several texts at once.

    ``scores`` has a row a word; text i has ``sizes[i]`` rows from
    ``starts[i]`` on, and texts come in order of falling size.  A step handles
    one word of every text that is long enough.
    """
    path = np.zeros(len(scores), np.int64)
    if not len(scores):
        return path
    switched = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int64)
    running = np.count_nonzero(sizes > np.arange(sizes[0])[:, None], axis=1) if len(sizes) < 64 \
        else np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    best = np.zeros((running[0], scores.shape[1]), np.float32)
    last = np.zeros(len(sizes), np.int64)
    for step, n in enumerate(running.tolist()):
        if n < len(best):
            last[n:len(best)] = best[n:].argmax(axis=1)
            best = best[:n]
        rows = starts[:n] + step
        if step:
            top = best.argmax(axis=1)
            changed = best[np.arange(n), top][:, None] - penalty
            switched[rows] = changed > best
            source[rows] = top
            best = np.maximum(best, changed)
        best = best + scores[rows]
    last[:len(best)] = best.argmax(axis=1)
    state = last.copy()
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        rows = starts[:n] + step
        path[rows] = state[:n]
        state[:n] = np.where(switched[rows, state[:n]], source[rows], state[:n])
    return path


def learn_languages(docs: DataFrame, learned_documents: int = LEARNED_DOCUMENTS) -> LanguageModel:
    """A model from ``docs`` (doc_id, text, lang), null languages left out.

    About ``learned_documents`` documents of each language are used, chosen by
    a hash of their id, so that what reaches the driver does not grow.
    """
    known = docs.where("lang is not null and text is not null")
    sizes = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("of_lang"))
                        .orderBy(F.desc("of_lang"), "lang").limit(MAX_LANGUAGES))
    share = F.least(F.lit(1.0), F.lit(1.0 * learned_documents) / F.col("of_lang"))
    sample = known.join(sizes, "lang").where(
        hash_share("doc_id", 1 << 30) < share * (1 << 30)).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                words[lang].update(_RUN.findall(text.lower()))
        for lang, runs in words.items():
            groups: Counter = Counter()
            for run, n in runs.items():
                for g in letter_groups(run):
                    groups[g] += n
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * len(groups), "letters": list(groups), "n": list(groups.values())})

    counts = (sample.mapInArrow(count, "lang string, letters string, n long")
              .groupBy("lang", "letters").agg(F.sum("n").alias("n")))
    by_lang: dict[str, list] = defaultdict(list)
    for row in counts.where("n > 1").toLocalIterator():
        by_lang[row["lang"]].append((row["n"], row["letters"]))
    languages = sorted(by_lang)
    groups: dict[str, np.ndarray] = {}
    scripts: dict[str, Counter] = defaultdict(Counter)
    unseen = np.zeros(max(1, len(languages)))
    totals = {k: sum(n for n, _ in v) for k, v in by_lang.items()}
    for i, lang in enumerate(languages):
        unseen[i] = -math.log(totals[lang] + 1)
    # One floor for all, so that a language with little text does not win by it.
    unseen[:] = unseen.min()
    for i, lang in enumerate(languages):
        for n, g in sorted(by_lang[lang], reverse=True)[:KEPT_GROUPS]:
            groups.setdefault(g, unseen.copy())[i] = math.log(n / totals[lang])
            if len(g) == 1 and g.isalpha():
                scripts[script(g)][i] += n
    weights = list(groups.values())
    rows = dict(zip(groups, range(len(groups))))
    barring = {}
    for name, of in scripts.items():
        allowed = [i for i, n in of.items() if n > 0.001 * totals[languages[i]]]
        if allowed:
            barring[name] = len(weights)
            weights.append(np.full(len(languages), -150.0))
            weights[-1][allowed] = 0
    return LanguageModel(languages or [UNKNOWN], rows, barring, np.array([*weights, unseen]))


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score and ``spans``.

    ``spans`` lists (lang, first word, number of words) in order.  ``score`` is
    the share of letters in the predicted language.  A null text, or one
    without letters, is "und" with score 0 and no spans.  Other columns keep
    their values, those of the three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("n_words", pa.int64())])

    def batch(texts: pa.Array) -> pa.Array:
        model = shared.value
        labels, letters = model.label([t.lower().split() if t else [] for t in texts.to_pylist()])
        langs, scores, spans = [], [], []
        for path, counts in zip(labels, letters):
            total = int(counts.sum())
            if not total:
                langs.append(UNKNOWN), scores.append(0.0), spans.append([])
                continue
            share = np.bincount(path, counts, len(model.languages)) / total
            langs.append(model.languages[int(share.argmax())])
            scores.append(float(share.max()))
            starts = np.flatnonzero(np.diff(path, prepend=-1))
            spans.append([{"lang": model.languages[path[a]], "start": int(a), "n_words": int(b - a)}
                          for a, b in zip(starts, [*starts[1:], len(path)])])
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
             pa.array(spans, pa.list_(span))], ["lang_pred", "score", "spans"])
    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    kind = ("lang_pred string, score double, "
            "spans array<struct<lang:string,start:long,n_words:long>>")
    names = ("lang_pred", "score", "spans")
    return docs.withColumn("_found", F.arrow_udf(batch, kind)("text")).select(
        *[c for c in docs.columns if c not in names], "_found.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model of three quarters of them;
    ``held_out`` marks the others, on which its accuracy can be measured."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = learn_languages(docs.where("not held_out"))
    return language_spans(docs.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans")
