"""Texts rearranged for learning to fill in a missing middle.

A text is cut into prefix, middle and suffix, each behind a sentinel, and the
middle moves to the end: ``<P>prefix<S>suffix<M>middle``, or with the suffix
first: ``<S>suffix<P>prefix<M>middle``.  The work happens in one byte buffer:
the sentinels are inserted at the cuts, and two neighbouring blocks change
places by a rotation, which is three reversals.  The same rotation the other
way round restores the text exactly.

A text that holds a sentinel stays as it is ("plain"), so a sentinel in a
rearranged text always marks a cut.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.llm.tables import read_text_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Percent of the texts that are rearranged, and of those with the suffix first.
REARRANGED, WITH_SUFFIX_FIRST = 90, 20


def rotate(buffer: bytearray, start: int, middle: int, stop: int) -> None:
    """Exchange the blocks start:middle and middle:stop of ``buffer``."""
    buffer[start:middle] = buffer[start:middle][::-1]
    buffer[middle:stop] = buffer[middle:stop][::-1]
    buffer[start:stop] = buffer[start:stop][::-1]


def draw(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12)]


def rearrange(text: str, numbers: list[int]) -> tuple[bytes, str, int | None, int | None]:
    """(output in UTF-8, form, characters of the prefix, and of the middle)."""
    data = bytearray(text.encode())
    if not data or any(s in data for s in (PREFIX, SUFFIX, MIDDLE)) or numbers[2] % 100 >= REARRANGED:
        return bytes(data), PLAIN, None, None
    first, second = sorted(n % (len(text) + 1) for n in numbers[:2])
    ascii_only = len(data) == len(text)
    start = first if ascii_only else len(text[:first].encode())
    stop = start + (second - first if ascii_only else len(text[first:second].encode()))
    # The later sentinels first, so that the earlier cuts stay where they are.
    data[stop:stop] = SUFFIX
    data[start:start] = MIDDLE
    data[0:0] = PREFIX
    middle, suffix = start + len(PREFIX), stop + len(PREFIX) + len(MIDDLE)
    form = SUFFIX_FIRST if numbers[3] % 100 < WITH_SUFFIX_FIRST else PREFIX_FIRST
    rotate(data, middle if form == PREFIX_FIRST else 0, suffix, len(data))
    return bytes(data), form, first, second - first


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` made ``output`` from."""
    if form == PLAIN:
        return output
    data = bytearray(output)
    start = data.index(SUFFIX)
    # Where the block that the rotation moved forward ends now.
    border = data.index(MIDDLE if form == PREFIX_FIRST else PREFIX, start)
    rotate(data, start, border, len(data))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = data.index(sentinel)
        del data[at:at + len(sentinel)]
    return bytes(data)


def rearranged_column(doc_id: str, text: str, seed: int = 1) -> Column:
    """A struct of ``output``, ``form``, ``prefix_chars`` and ``middle_chars``
    for each text.

    The cuts depend on the seed and the id.  A null text counts as empty and is
    plain; a null id counts as an empty one; rows of one id and text give equal
    results.
    """
    def batch(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = [rearrange(t or "", draw(i, seed)) for i, t in zip(ids.to_pylist(), texts.to_pylist())]
        outputs, forms, prefixes, middles = zip(*rows) if rows else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(outputs, pa.binary()).cast(pa.string()), pa.array(forms, pa.string()),
             pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64())],
            ["output", "form", "prefix_chars", "middle_chars"])
    batch.__annotations__ = {"ids": pa.Array, "texts": pa.Array, "return": pa.Array}
    kind = "output string, form string, prefix_chars long, middle_chars long"
    return F.arrow_udf(batch, kind)(F.col(doc_id).cast("long"), F.col(text))


def restored_column(output: str, form: str) -> Column:
    """The text behind a rearranged ``output``; null for a null output."""
    def batch(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        rows = zip(outputs.cast(pa.binary()).to_pylist(), forms.to_pylist())
        return pa.array([None if o is None else restore(o, f) for o, f in rows],
                        pa.binary()).cast(pa.string())
    batch.__annotations__ = {"outputs": pa.Array, "forms": pa.Array, "return": pa.Array}
    return F.arrow_udf(batch, "string")(F.col(output), F.col(form))


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` (doc_id, text) rearranged: doc_id, n (characters of the text),
    form, prefix_chars, middle_chars and output.  Other columns are left out,
    and an empty table gives no rows."""
    rows = docs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n"),
                       rearranged_column("doc_id", "text", seed).alias("_made"))
    return rows.select("doc_id", "n", "_made.form", "_made.prefix_chars", "_made.middle_chars",
                       "_made.output")


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is rearranged, with digests of the output and of the
    text restored from it, which show that nothing is lost."""
    made = fill_in_middle(read_text_table(spark, tables_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_column("output", "form"), 256).alias("restored_sha256"))
