"""The corpus pipeline on a few invented documents."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pipeline_keeps_one_clean_copy(spark):
    rng = random.Random(1)
    texts = [" ".join(str(rng.randrange(10 ** 6)) for _ in range(80)) for _ in range(6)]
    item = " ".join(texts[5].split()[20:32])
    rows = [(i, t, "xx", "made up") for i, t in enumerate([*texts, texts[0], "too short", "", None])]
    rows += [rows[1], (None, texts[2], None, None)]
    tables = tempfile.mkdtemp(prefix="corpus-")
    for name, data, kind in (
            ("documents", rows, "doc_id long, text string, lang string, source string"),
            ("labels", [], "doc_id long, quality int, toxic int"),
            ("benchmark", [(7, item)], "item_id long, text string")):
        spark.createDataFrame(data, kind).write.parquet(f"{tables}/{name}.parquet")
    kept = corpus_pipeline.run(spark, tables).collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 1, 2, 3, 4]
    assert all(len(r["ids"]) == 4 * r["n_tokens"] for r in kept)
