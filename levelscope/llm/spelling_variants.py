"""Words grouped with the more usual words that they are misspellings of.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near words differ little in how often they hold each letter: the
squared distance of their letter counts is at most two.  Those distances come
from Gram matrices, products of blocks of letter counts, between words of equal
and of adjacent length; the few pairs that they leave are verified letter by
letter.

So that not every word meets every other, the letters are dealt to four sets.
One edit changes the counts of at most two sets, so near words agree on the
other two, and a block holds only words that agree on two given sets.  A block
of many words is cut into tiles, and each pair of tiles is a task's work of its
own: memory stays bounded and no pair is left out.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelscope.session import checkpointed

MIN_LETTERS, MIN_OCCURRENCES = 5, 3
LETTER_SETS = 4
#: Words of one tile; a block of more is cut.
TILE_WORDS = 4096
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
#: Rows of one product of letter counts, and words of small blocks that share one.
GRAM_ROWS, COMPARED_WORDS = 1024, 512

_DIMENSIONS = 32
_SET_PAIRS = list(itertools.combinations(range(LETTER_SETS), 2))
#: For each set of agreeing letter sets (as bits), the first pair among them.
_FIRST_PAIR = np.array([next((p for p, (a, b) in enumerate(_SET_PAIRS) if bits >> a & bits >> b & 1), -1)
                        for bits in range(1 << LETTER_SETS)])
_LETTERS = re.compile("[a-zÀ-ÿ]+")


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS,
                min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """(word, n): how often each word of at least ``min_letters`` occurs in all
    texts, if at least ``min_occurrences`` times.

    Words are runs of Latin letters; only A to Z are lower-cased.  A null text
    has no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            rows = [(w, n) for w, n in counts.items() if len(w) >= min_letters]
            return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in rows], pa.string()),
                                               "n": pa.array([n for _, n in rows], pa.int64())})
        for batch in batches:
            for t in batch.column(0).cast(pa.binary()).to_pylist():
                if t:
                    counts.update(_LETTERS.findall(t.lower().decode()))
            if len(counts) > COUNTED_WORDS:
                yield counted()
                counts.clear()
        yield counted()

    return (docs.select(text).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_occurrences))


def letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(codes, lengths): one row of code points a word, padded with zeros."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.zeros((len(words), int(lengths.max(initial=0))), np.uint32)
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = np.frombuffer(
        "".join(words).encode("utf-32-le"), np.uint32)
    return codes, lengths


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word holds each letter, letters 32 apart counted together."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % _DIMENSIONS
    cells = np.repeat(np.arange(len(words)), lengths) * _DIMENSIONS + letters
    return np.bincount(cells, minlength=len(words) * _DIMENSIONS).reshape(-1, _DIMENSIONS)


def set_hashes(counts: np.ndarray) -> np.ndarray:
    """A hash of each word's counts in each letter set (letters LETTER_SETS
    apart), one column a set."""
    factors = np.random.default_rng(11).integers(1, 1 << 63, _DIMENSIONS, dtype=np.uint64) | np.uint64(1)
    weighed = counts.astype(np.uint64) * factors
    return np.stack([weighed[:, s::LETTER_SETS].sum(axis=1, dtype=np.uint64)
                     for s in range(LETTER_SETS)], axis=1)


def one_edit_apart(codes: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b`` (row numbers; b as long as a or one letter
    longer) differ by exactly one inserted, deleted or replaced letter."""
    out = np.zeros(len(a), bool)
    # Long words are compared a few at a time.
    step = max(1, (1 << 22) // max(1, codes.shape[1]))
    for i in range(0, len(a), step):
        x, y, size = codes[a[i:i + step]], codes[b[i:i + step]], lengths[a[i:i + step]]
        longer = lengths[b[i:i + step]] > size
        differ = x != y
        # b without its first differing letter must go on as a does.
        first = np.where(differ.any(axis=1), differ.argmax(axis=1), size)
        shifted = np.concatenate([y[:, 1:], np.zeros((len(y), 1), y.dtype)], axis=1)
        rest = np.arange(x.shape[1]) >= first[:, None]
        inserted = ~((x != shifted) & rest).any(axis=1)
        out[i:i + step] = np.where(longer, inserted, differ.sum(axis=1) == 1)
    return out


def near_pairs(words: list[str], blocks: np.ndarray, sides: np.ndarray,
               set_pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (i, j) of the near words within each of some blocks.

    ``blocks`` numbers each row's block and ``set_pairs`` says on which letter
    sets it agrees; two words that also agree on an earlier pair of sets are left
    to that block.  Rows of ``sides`` 1 and 2 are only compared with each other,
    those of side 0 with all of their block.
    """
    codes, lengths = letter_codes(words)
    counts = letter_counts(words)
    hashes = set_hashes(counts)
    # The products stay below 2^24, where single precision is exact.
    vectors = counts.astype(np.float32 if codes.shape[1] < 2048 else np.float64)
    norms, ones = (vectors * vectors).sum(axis=1, keepdims=True), np.ones((len(words), 1), vectors.dtype)
    # One product gives |x|^2 - 2xy + |y|^2.
    left, right = np.hstack([norms, -2 * vectors, ones]), np.hstack([ones, vectors, norms])
    rows = {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for length, same_length in rows.items():
        for others in (same_length, rows.get(length + 1)):
            if others is None:
                continue
            for at in range(0, len(same_length), GRAM_ROWS):
                some = same_length[at:at + GRAM_ROWS]
                i, j = np.nonzero(left[some] @ right[others].T < 2.5)
                i, j = some[i], others[j]
                keep = (blocks[i] == blocks[j]) & ((sides[i] == 0) | (sides[i] != sides[j]))
                if others is same_length:
                    keep &= i < j
                i, j = i[keep], j[keep]
                agreeing = (hashes[i] == hashes[j]) @ (1 << np.arange(LETTER_SETS))
                keep = _FIRST_PAIR[agreeing] == set_pairs[i]
                i, j = i[keep], j[keep]
                keep = one_edit_apart(codes, lengths, i, j)
                found.append((i[keep], j[keep]))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _summary(words: list[str], n: np.ndarray, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    """One row for each word of the pairs: how many near words it has there, and
    the most usual of them (of equals the first in code-point order)."""
    word, near = np.concatenate([i, j]), np.concatenate([j, i])
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[near], -n[near], word))
    word, near = word[order], near[order]
    distinct, first, counts = np.unique(word, return_index=True, return_counts=True)
    return pa.RecordBatch.from_pydict({
        "word": pa.array([words[w] for w in distinct], pa.string()), "n_near": pa.array(counts, pa.int64()),
        "near_n": pa.array(n[near[first]], pa.int64()),
        "near": pa.array([words[w] for w in near[first]], pa.string())})


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of rows that come sorted by block.  Small blocks are compared
    together, as one product is quicker than many."""
    def compared(table: pa.Table) -> pa.RecordBatch:
        words, n = table["word"].to_pylist(), table["n"].to_numpy()
        names = [table[c].to_numpy() for c in ("key", "tile", "other_tile")]
        starts = np.concatenate([[True], np.any([c[1:] != c[:-1] for c in names], axis=0)])
        blocks = np.cumsum(starts)
        return _summary(words, n, *near_pairs(words, blocks, table["side"].to_numpy(),
                                              table["set_pair"].to_numpy()))

    waiting: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        names = [waiting[c].to_numpy() for c in ("key", "tile", "other_tile")]
        borders = np.flatnonzero(np.any([c[1:] != c[:-1] for c in names], axis=0)) + 1
        at = 0
        while (later := borders[np.searchsorted(borders, at + COMPARED_WORDS):]).size:
            yield compared(waiting.slice(at, int(later[0]) - at))
            at = int(later[0])
        waiting = waiting.slice(at)
    if waiting is not None and waiting.num_rows:
        yield compared(waiting)


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n; no word twice) that has near words: their
    number n_near, and the most usual of them, ``near``, with its n, near_n."""
    def with_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = set_hashes(letter_counts(batch["word"].to_pylist())).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["word"], batch["n"], *map(pa.array, np.ascontiguousarray(hashes.T))],
                ["word", "n", *(f"h{s}" for s in range(LETTER_SETS))])

    columns = "".join(f", h{s} long" for s in range(LETTER_SETS))
    hashed = checkpointed(words.mapInArrow(with_hashes, f"word string, n long{columns}"))
    keys = F.array(*[F.struct(F.lit(p).alias("set_pair"), F.xxhash64(F.lit(p), f"h{a}", f"h{b}").alias("key"))
                     for p, (a, b) in enumerate(_SET_PAIRS)])
    rows = hashed.select("word", "n", F.inline(keys))
    large = (rows.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > TILE_WORDS)
             .select("key", F.ceil(F.col("size") / TILE_WORDS).alias("tiles")))
    tiled = (rows.join(large, "key", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("word"), "tiles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))))
    tiled = tiled.select(
        "key", F.least("own", "other").alias("tile"), F.greatest("own", "other").alias("other_tile"),
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
        "set_pair", "word", "n")
    block = ["key", "tile", "other_tile"]
    found = tiled.repartition(*block).sortWithinPartitions(*block).mapInArrow(
        _compare_blocks, "word string, n_near long, near_n long, near string")
    # The largest n first, then the smallest word.
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of ``forms`` (word, form) that begins at each
    word ends.  Every turn doubles the steps taken; chains hold no circle."""
    steps = checkpointed(forms.select("word", F.col("form").alias("root"), F.lit(False).alias("ended")))
    while not steps.where("not ended").isEmpty():
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"),
                              F.col("ended").alias("next_ended"))
        # A root without a form of its own ends the chain.
        steps = checkpointed(steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"),
            (F.col("ended") | F.coalesce("next_ended", F.lit(True))).alias("ended")))
    return steps.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The usual form of each of ``words`` (word, n; no word twice, none null).

    Columns: word; ``form``, its most usual near word if that occurs at least
    ``ratio`` times as often, else null; ``root``, the end of the chain of forms
    (the word itself if it has none); n; n_near, the number of near words; and
    form_n.  Of equally usual near words the first in code-point order counts.
    An empty table gives no rows; other columns are left out.
    """
    words = checkpointed(words.select("word", "n"))
    joined = words.join(near_words(words), "word", "left")
    usual = F.col("near_n") >= ratio * F.col("n")
    formed = checkpointed(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")))
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
