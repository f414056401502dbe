"""Rearranged texts against plain slicing, and restored exactly."""

from __future__ import annotations

import hashlib
import random

from levelscope.llm.fill_in_middle import fill_in_middle, restored_column


def sliced(doc_id, text):
    """The same rearrangement by slices of the text."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_slices_and_restores(spark, odd_texts):
    rng = random.Random(5)
    texts = odd_texts + ["<P>", "a<M>b", "<S", "<<S>>", "P>x<", "<P<S<M"] + [
        "".join(rng.choice("aé日😀<>PSM \n") for _ in range(rng.randrange(40))) for _ in range(400)]
    rows = [(i, t, "made up") for i, t in enumerate(texts)] + [(None, "no id", ""), (7, "again", ""), (7, "again", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle(docs).withColumn("back", restored_column("output", "form")).collect()
    assert len(found) == len(rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    expected = sorted((str(i), t or "", len(t or ""), *map(str, sliced(i, t))) for i, t, _ in rows)
    assert expected == sorted((str(r["doc_id"]), r["back"], r["n"], r["form"], str(r["prefix_chars"]),
                               str(r["middle_chars"]), r["output"]) for r in found)


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
