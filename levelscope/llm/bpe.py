"""Exact byte-pair encoding and decoding by backtracking.

``BytePairs`` reads a vocabulary file with word-end merges.  A word is encoded
from the longest token that matches at each position (Aho-Corasick), stepping
back to a shorter token whenever two neighbours could not stand side by side
after all merges.  Whether they can is decided once per pair and remembered,
so that a word takes time linear in its length.  The result is the one that
applying the merges in order gives.  Decoding copies slices of one buffer that
holds all tokens' bytes, found by an offset table.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import unicodedata

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.llm.tables import read_text_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: Words whose ids a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 600_000

#: White space of the vocabulary's split pattern (Unicode White_Space).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _ranges(code_points: list[int]) -> str:
    """A regular expression's character class body for sorted code points."""
    out, start = [], None
    for i, c in enumerate(code_points):
        start = c if start is None else start
        if i + 1 == len(code_points) or code_points[i + 1] != c + 1:
            out.append(re.escape(chr(start)) + ("-" + re.escape(chr(c)) if c > start else ""))
            start = None
    return "".join(out)


def _piece_pattern() -> re.Pattern:
    """Contractions, runs of letters, single numbers, and runs of other marks."""
    kinds: dict[str, list[int]] = {"L": [], "N": []}
    for c in range(sys.maxunicode + 1):
        kinds.setdefault(unicodedata.category(chr(c))[0], []).append(c)
    letters, numbers = _ranges(kinds["L"]), _ranges(kinds["N"])
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{SPACE}{letters}{numbers}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files:
    itself if printable in Latin-1, otherwise the next one from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordSplitter:
    """Splits texts into white-space separated words and special tokens, and
    words into the pieces that are encoded on their own."""

    def __init__(self, special: dict[str, int]):
        self.special = special
        self.pieces = _piece_pattern().findall
        self._special = re.compile("|".join(map(re.escape, special))) if special else None
        self._separators = re.compile(f"[{SPACE}]+")
        self._not_separators = re.compile("[\x1c-\x1f]")

    def words(self, text: str) -> list[str]:
        """Lower-cased words in composed normal form, in order."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if self._not_separators.search(text):  # str.split() would part words here
            return [w for w in self._separators.split(text) if w]
        return text.split()

    def parts(self, text: str):
        """(special id or None, plain text) of the stretches of a text."""
        if self._special is None or not any(s in text for s in self.special):
            yield None, text
            return
        at = 0
        for m in self._special.finditer(text):
            yield None, text[at:m.start()]
            yield self.special[m[0]], ""
            at = m.end()
        yield None, text[at:]


class RememberedWords(dict):
    """word -> its ids as little-endian bytes, computed when first asked for."""

    def __init__(self, encode, limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.encode = encode
        self.limit = limit

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        if not word[-1].isalnum() and word[-2:-1].isalpha():
            # Pieces always part between a letter and the mark that follows it.
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self[word] = self.encode(word)
        return ids


class BytePairs:
    """A byte-pair vocabulary with word-end tokens, from its JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        end = model["end_of_word_suffix"]
        symbols = byte_symbols()
        self.splitter = WordSplitter({t["content"]: t["id"] for t in spec["added_tokens"]})

        # A word's last byte with the word end counts as one letter of its own.
        inner = {s: chr(b) for b, s in enumerate(symbols)}
        last = {s: chr(256 + b) for b, s in enumerate(symbols)}

        def letters(token: str) -> str:
            if token.endswith(end) and len(token) > len(end):
                token = token[:-len(end)]
                return "".join(inner[c] for c in token[:-1]) + last[token[-1]]
            return "".join(inner[c] for c in token)

        ids = {letters(t): i for t, i in model["vocab"].items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        made = {i: t for t, i in ids.items()}
        for rank, (a, b) in enumerate(model["merges"]):
            x, y = ids[letters(a)], ids[letters(b)]
            whole = ids[made[x] + made[y]]
            self.merges[x, y] = rank
            self.halves.setdefault(whole, (rank, x, y))
        # Tokens that no merge builds can only stand for a single letter.
        self.tokens = {i: t for t, i in ids.items() if len(t) == 1 or i in self.halves}
        self.ids = {t: i for i, t in self.tokens.items()}
        self.matcher = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.matcher.add_word(token, (len(token), i))
        self.matcher.make_automaton()
        self.sides: dict[tuple[int, int], bool] = {}
        self.remembered = RememberedWords(self._encode_word)

        texts = {i: t.encode() for t, i in model["vocab"].items()}
        texts |= {i: t.encode() for t, i in self.splitter.special.items()}
        rows = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.buffer = b" ".join(rows) + b" "
        self.offsets = np.cumsum([0, *(len(r) + 1 for r in rows)]).tolist()

    def side_by_side(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay apart when their joint text is
        merged: no merge across the border comes before the one that would
        have swallowed either neighbour."""
        known = self.sides.get((left, right))
        if known is None:
            # Of equal ranks the leftmost pair is merged first.
            known = self.sides[left, right] = not any(
                max(self._made_at(x), self._made_at(y)) <= rank < x_ends and rank <= y_ends
                for x, x_ends in self._edge(left, 2) for y, y_ends in self._edge(right, 1)
                if (rank := self.merges.get((x, y))) is not None)
        return known

    def _edge(self, token: int, half: int) -> list[tuple[int, int]]:
        """What stands at one edge of a token over time, last to first, each
        with the rank of the merge that ends it.  half: 1 left, 2 right."""
        out = [(token, len(self.merges))]
        while token in self.halves:
            ends, token = self.halves[token][0], self.halves[token][half]
            out.append((token, ends))
        return out

    def _made_at(self, token: int) -> int:
        return self.halves[token][0] if token in self.halves else -1

    def encode_letters(self, word: str) -> list[int]:
        """Ids of a word given in the vocabulary's letters."""
        whole = self.ids.get(word)
        if whole is not None and len(word) == 1:
            return [whole]
        at: list[list[tuple[int, int]]] = [[] for _ in word]
        for stop, (length, token) in self.matcher.iter(word):
            at[stop - length + 1].append((length, token))
        for options in at:
            options.sort()
        out: list[int] = []
        path = [0]
        dead = set()
        options = at[0][:]
        while path[-1] < len(word):
            here = path[-1]
            while options:
                length, token = options.pop()
                if here + length not in dead and (
                        not out or self.side_by_side(out[-1], token)):
                    out.append(token)
                    path.append(here + length)
                    options = at[here + length][:] if here + length < len(word) else []
                    break
            else:
                # Nothing fits here after the last token: take a shorter one there.
                dead.add(here)
                path.pop()
                tried = len(self.tokens[out.pop()])
                options = [o for o in at[path[-1]] if o[0] < tried]
        return out

    def _encode_word(self, word: str) -> bytes:
        out: list[int] = []
        for piece in self.splitter.pieces(word):
            data = piece.encode("utf-8", "surrogatepass")
            letters = data.decode("latin-1")
            out += self.encode_letters(letters[:-1] + chr(256 + data[-1]))
        return np.array(out, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        out = []
        for special, plain in self.splitter.parts(text or ""):
            if special is not None:
                out.append(special.to_bytes(4, "little"))
            else:
                out += map(self.remembered.__getitem__, self.splitter.words(plain))
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The tokens' texts, one space between them, in UTF-8."""
        buffer, offsets = self.buffer, self.offsets
        return b"".join([buffer[offsets[i]:offsets[i + 1]]
                         for i in np.frombuffer(ids, "<u4").tolist()])[:-1]


_LOADED: dict[str, BytePairs] = {}


def byte_pairs(path: str) -> BytePairs:
    """The vocabulary at ``path``, read once per Python worker."""
    if path not in _LOADED:
        _LOADED[path] = BytePairs(path)
    return _LOADED[path]


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_column(text: str, path: str | None = None) -> F.Column:
    """Ids of column ``text`` as binary, four little-endian bytes an id.

    A null or empty text has no ids.  ``path`` names the vocabulary file, which
    every executor must be able to open.
    """
    path = vocabulary_path(path)

    def batch(texts: pa.Array) -> pa.Array:
        encode = byte_pairs(path).encode
        return pa.array([encode(t) for t in texts.to_pylist()], pa.binary())
    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(batch, "binary")(F.col(text))


def decode_column(ids: str, path: str | None = None) -> F.Column:
    """The text that column ``ids`` of ``encode_column`` decodes to; null for null."""
    path = vocabulary_path(path)

    def batch(rows: pa.Array) -> pa.Array:
        decode = byte_pairs(path).decode
        return pa.array([None if r is None else decode(r).decode() for r in rows.to_pylist()],
                        pa.string())
    batch.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return F.arrow_udf(batch, "string")(F.col(ids))


def round_trip_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Columns of ``docs`` but text, with the number of ids and SHA-256 digests
    of the ids and of the decoded text.

    Both are hashed where they are made, so that neither is sent anywhere.
    Null texts count as empty; repeated rows are kept.
    """
    path = vocabulary_path(path)

    def batch(texts: pa.Array) -> pa.Array:
        pairs = byte_pairs(path)
        sizes, of_ids, of_text = [], [], []
        for text in texts.to_pylist():
            ids = pairs.encode(text)
            sizes.append(len(ids) // 4)
            of_ids.append(hashlib.sha256(ids).hexdigest())
            of_text.append(hashlib.sha256(pairs.decode(ids)).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()),
             pa.array(of_text, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])
    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    digests = F.arrow_udf(batch, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.withColumn("_digests", digests(F.col("text"))).select(
        *[c for c in docs.columns if c != "text"], "_digests.*")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document encodes and decodes: a digest per direction, for
    comparing a tokenised corpus with another encoder's."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    return round_trip_digests(docs)
