"""Toxicity of texts by a learned lexicon, misspellings included.

Terms are learned from labelled documents: words, and word beginnings that
carry on in many ways, which stand in toxic texts in ever new surroundings.  They form a
trie, which is intersected with a Levenshtein automaton, so that a word one
edit away is found as well; the states of both together are worked out when a
word first reaches them, and words seen before are remembered.  The words
around a hit decide what it counts for: a quoted term is weighed apart from one
that is used.  A logistic model turns a text's hits into a score.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.llm.tables import labelled_sample, read_text_table
from levelscope.session import checkpointed

#: Labelled documents that the lexicon and the weights are learned from, about.
LEARNED_DOCUMENTS = 8_000
#: Terms kept, those found in the most surroundings.
KEPT_TERMS = 5_000
#: Letters of the word beginnings that can become terms.
STEM_LETTERS = (4, 5, 6)
#: A term of fewer letters is only matched as it is spelled.
MISSPELLED_LETTERS = 5
#: Words on either side of a hit that are searched for quotation marks.
CONTEXT_WORDS = 6
THRESHOLD = 0.7
REMEMBERED_WORDS = 600_000

_EDGE = re.compile(r"^[\W_]+|[\W_]+$")
_INNER = re.compile(r"[\W_]+")
_OPENING, _CLOSING = "\"'“‘«„‚>", "\"'”’»“‘<"


class Lexicon:
    """Terms as a trie; ``find`` runs a word through it with up to one edit."""

    def __init__(self, words: list[str], stems: list[str], exact_only: frozenset[str] = frozenset()):
        self.words, self.stems, self.exact_only = sorted(set(words)), sorted(set(stems)), exact_only
        self.children: list[dict[str, int]] = [{}]
        self.terms: list[tuple[str, bool] | None] = [None]
        for term, is_stem in [*((w, False) for w in self.words), *((s, True) for s in self.stems)]:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.terms.append(None)
                node = self.children[node][letter]
            self.terms[node] = (term, is_stem or (self.terms[node] or ("", False))[1])
        # A state is the set of (trie node, edits so far) that a beginning can reach.
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def __reduce__(self):
        return Lexicon, (self.words, self.stems, self.exact_only)

    def _state(self, pairs: set[tuple[int, int]]) -> int:
        """The state of ``pairs`` and of what left-out letters lead to."""
        closed = set(pairs)
        for node, edits in pairs:
            if not edits:
                closed |= {(child, 1) for child in self.children[node].values()}
        closed = frozenset(p for p in closed if not (p[1] and (p[0], 0) in closed))
        if closed not in self.states:
            self.states[closed] = len(self.members)
            self.members.append(closed)
            self.steps.append({})
        return self.states[closed]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.members[state]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if not edits:
                reached.add((node, 1))  # a letter too many
                reached |= {(child, 1) for child in self.children[node].values()}
        self.steps[state][letter] = out = self._state(reached)
        return out

    def find(self, word: str) -> tuple[str, int] | None:
        """(term, edits) of the closest term that is the word or begins it."""
        state, best = self.start, None
        for at, letter in enumerate(word):
            step = self.steps[state].get(letter)
            state = self._step(state, letter) if step is None else step
            if not self.members[state]:
                break
            ended = at + 1 == len(word)
            for node, edits in self.members[state]:
                term = self.terms[node]
                if term is None or (not ended and not (term[1] and not edits)):
                    continue
                if edits and (len(term[0]) < MISSPELLED_LETTERS or term[0] in self.exact_only
                              or term[0] not in self._whole):
                    continue
                if best is None or (edits, term[0]) < (best[1], best[0]):
                    best = (term[0], edits)
        return best

    @property
    def _whole(self) -> frozenset[str]:
        if "_whole_words" not in self.__dict__:
            self.__dict__["_whole_words"] = frozenset(self.words)
        return self.__dict__["_whole_words"]


class TermFinder(dict):
    """word as written -> (term, edits) or None, remembered."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, token: str):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        word = _EDGE.sub("", token)
        found = [f for w in {word, *_INNER.split(word)} if w and (f := self.lexicon.find(w))]
        self[token] = out = min(found, key=lambda f: (f[1], f[0]), default=None)
        return out

    def hits(self, text: str | None) -> list[tuple[str, int, bool]]:
        """(term, edits, quoted) of each hit in a text."""
        tokens = text.lower().split() if text else []
        out = []
        for at, found in enumerate(map(self.__getitem__, tokens)):
            if found:
                before = tokens[max(0, at - CONTEXT_WORDS):at + 1]
                after = tokens[at:at + CONTEXT_WORDS + 1]
                out.append((*found, any(t[0] in _OPENING for t in before)
                            and any(t.rstrip(".,;:!?")[-1:] in _CLOSING for t in after
                                    if t.rstrip(".,;:!?"))))
        return out


def hit_features(hits: list[tuple[str, int, bool]]) -> list[float]:
    """A constant; whether terms are used, and how often; the same for quoted
    and for misspelled ones."""
    used = sum(not edits and not quoted for _, edits, quoted in hits)
    quoted = sum(q for _, _, q in hits)
    misspelled = sum(bool(edits) and not q for _, edits, q in hits)
    return [1.0, *(f(n) for n in (used, quoted, misspelled) for f in (lambda n: float(n > 0), math.log1p))]


#: What the weights are drawn to where labels say little.
PRIOR_WEIGHTS = np.array([-3.5, 7.0, 0.5, 1.0, 0.3, 1.5, 0.5])


def fit_weights(features: np.ndarray, toxic: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Weights of a logistic model, drawn to ``PRIOR_WEIGHTS``, by Newton steps."""
    weights = PRIOR_WEIGHTS.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - toxic) + pull * (weights - PRIOR_WEIGHTS)
        curve = (features * (p * (1 - p))[:, None]).T @ features + pull * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, the word before it, label) of all words, once a batch."""
    for batch in batches:
        seen = set()
        for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
            before = ""
            for token in text.lower().split():
                word = _EDGE.sub("", token)
                if word:
                    seen.add((word, before, toxic))
                before = word
        words, context, labels = zip(*seen) if seen else ((), (), ())
        yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()),
                                          "before": pa.array(context, pa.string()),
                                          "toxic": pa.array(labels, pa.int32())})


def learn_terms(sample: DataFrame) -> Lexicon:
    """The lexicon of ``sample`` (text, toxic 0 or 1).

    Surroundings are counted, not documents, so that copies of a text count
    once.  A term must be told from chance among all words looked at.
    """
    seen = sample.mapInArrow(_surroundings, "word string, before string, toxic int").distinct()
    words = checkpointed(  # read three times below
        seen.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")))
    stems = words.select(F.explode(F.array(*[F.substring("word", 1, n) for n in STEM_LETTERS]))
                         .alias("stem"), "word", "t", "c").where("word <> stem").distinct()
    stems = stems.groupBy("stem").agg(F.sum("t").alias("t"), F.sum("c").alias("c"),
                                      F.sum((F.col("t") > 0).cast("int")).alias("ways"),
                                      F.max("t").alias("most"))
    all_t, all_c, n = words.agg(F.sum("t"), F.sum("c"), F.count("*")).first()
    if not all_t or not all_c:
        return Lexicon([], [])
    base = all_t / (all_t + all_c)

    def telling(found: DataFrame) -> DataFrame:
        share = F.col("t") / (F.col("t") + F.col("c"))
        evidence = F.col("t") * F.log(share / base) + F.when(
            F.col("c") > 0, F.col("c") * F.log((1 - share) / (1 - base))).otherwise(0)
        return found.where((F.col("t") >= 3) & (share > 0.8) & (evidence > math.log(n) + 3)).orderBy(
            F.desc("t")).limit(KEPT_TERMS)

    whole = [r["word"] for r in telling(words).collect()]
    begun = {r["stem"]: r["t"] for r in telling(stems.where("ways >= 4 and most < t / 2")).collect()}
    # Of nested stems the longest that is as frequent as the shorter ones stays.
    begun = {s: t for s, t in begun.items() if not any(
        o != s and o.startswith(s) and begun[o] > 0.9 * t for o in begun)}
    begun = [s for s in begun if not any(s != o and s.startswith(o) for o in begun)]
    # Words that a stem begins stay, as only whole words are found misspelled.
    return Lexicon(whole, begun)


def learn_toxicity(docs: DataFrame, labels: DataFrame,
                   learned_documents: int = LEARNED_DOCUMENTS) -> tuple[Lexicon, np.ndarray]:
    """(lexicon, weights) from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    About ``learned_documents`` rows are used, chosen by a hash of their id.
    Rows with a null text or label are left out; one toxic label makes a
    document toxic.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    sample = labelled_sample(docs.where("text is not null").select("doc_id", "text"), known,
                             learned_documents).select("text", "toxic")
    lexicon = learn_terms(sample)
    shared = sample.sparkSession.sparkContext.broadcast(lexicon)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(shared.value)
        for batch in batches:
            texts, toxic = batch.columns
            hits = [finder.hits(t) for t in texts.to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "toxic": toxic, "terms": pa.array([sorted({t for t, e, _ in h if e}) for h in hits],
                                                  pa.list_(pa.string())),
                "features": pa.array([hit_features(h) for h in hits], pa.list_(pa.float64()))})

    rows = sample.mapInArrow(found, "toxic int, terms array<string>, features array<double>").collect()
    # A term whose misspellings are clean texts' words is matched as spelled only.
    bent: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for row in rows:
        for term in row["terms"]:
            bent[term][row["toxic"]] += 1
    lexicon = Lexicon(lexicon.words, lexicon.stems,
                      frozenset(t for t, (clean, toxic) in bent.items() if clean > 0.1 * toxic))
    if not rows:
        return lexicon, PRIOR_WEIGHTS
    return lexicon, fit_weights(np.array([r["features"] for r in rows]),
                                np.array([r["toxic"] for r in rows], float))


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``terms`` (hits in order).

    Null and empty texts have no hits and the lowest score.  Other columns keep
    their values; those of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, weights))
    finders: dict[int, TermFinder] = {}

    def batch(texts: pa.Array) -> pa.Array:
        lexicon, weights = shared.value
        finder = finders.setdefault(0, TermFinder(lexicon))
        hits = [finder.hits(t) for t in texts.to_pylist()]
        raw = np.array([hit_features(h) for h in hits]).reshape(-1, len(weights)) @ weights
        return pa.StructArray.from_arrays(
            [pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))), pa.float64()),
             pa.array([[t for t, _, _ in h] for h in hits], pa.list_(pa.string()))],
            ["score", "terms"])
    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    found = F.arrow_udf(batch, "score double, terms array<string>")
    return docs.withColumn("_found", found("text")).select(
        *[c for c in docs.columns if c not in ("score", "terms")], "_found.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the
    labels; ``held_out`` marks the other third of the documents."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    labels = read_text_table(spark, tables_dir, "labels")
    model = learn_toxicity(docs.where("not held_out"), labels)
    return toxicity_scores(docs, *model).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "terms")
