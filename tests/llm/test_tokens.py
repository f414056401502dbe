"""Byte pairs against the tokenizers library, and record files read back."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from levelscope.llm.bpe import byte_pairs, decode_column, encode_column, round_trip_digests, vocabulary_path
from levelscope.llm.token_records import (
    frame,
    read_token_records,
    token_record_digests,
    unframe,
    write_token_records,
)
from levelscope.session import fresh_work_dir

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


def invented_texts() -> list[str]:
    """Random letters, marks, numbers, white space and special tokens."""
    rng = random.Random(3)
    letters = "aabcdeéßñ'.!<>|#ΣİS \t\n\x1c\x85一²½Ⅷ😀12"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(1500)] + [
        "".join(rng.choice("abcdeinrst") for _ in range(rng.randrange(30))) for _ in range(3000)] + [
        "<|endoftext|>a <|ENDOFTEXT|>", "a" * 700, "they're he'd, it's;"]


def test_ids_and_text_equal_the_library(library, odd_texts):
    pairs = byte_pairs(vocabulary_path())
    for text in invented_texts() + odd_texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        got = pairs.encode(text)
        assert np.frombuffer(got, "<u4").tolist() == ids
        assert pairs.decode(got).decode() == library.decode(ids, skip_special_tokens=False)


def test_columns_and_digests_agree(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd_texts)],
                                 "doc_id long, text string, ids string")
    rows = docs.drop("ids").withColumn("ids", encode_column("text")).withColumn(
        "back", decode_column("ids")).collect()
    digests = {r["doc_id"]: r for r in round_trip_digests(docs).collect()}
    for row in rows:
        assert digests[row["doc_id"]]["n_tokens"] == len(row["ids"]) // 4
        assert digests[row["doc_id"]]["ids"] == "x"


def test_damaged_records_are_noticed():
    data = frame(b"abc") + frame(b"")
    assert unframe(io.BytesIO(data), 0) == b"abc" and unframe(io.BytesIO(data), 19) == b""
    for at in range(19):
        broken = data[:at] + bytes([data[at] ^ 1]) + data[at + 1:]
        with pytest.raises(ValueError):
            unframe(io.BytesIO(broken), 0)


def test_record_files_hold_documents_in_order(spark, library, odd_texts):
    rows = [(i * 7 % 12, t) for i, t in enumerate(odd_texts)] + [(None, "no id"), (3, "again"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    folder = fresh_work_dir(spark, "records")
    manifest = write_token_records(docs, folder)
    found = sorted(read_token_records(manifest, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    at, texts = 0, {(i, t) for i, t in rows}
    for r in found:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == at and len(ids) == r["n_tokens"] and ids[-1] == 1
        assert ids[:-1] in [library.encode(t or "", add_special_tokens=False).ids
                            for i, t in texts if i == r["doc_id"]]
        at += len(ids)
    sums = {r["start"]: r["ids_crc32"] for r in token_record_digests(manifest, folder).collect()}
    assert sums == {r["start"]: zlib.crc32(r["ids"]) for r in found}


def test_no_documents(spark):
    folder = fresh_work_dir(spark, "records")
    manifest = write_token_records(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert token_record_digests(manifest, folder).count() == 0
