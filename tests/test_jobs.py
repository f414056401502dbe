"""Jobs that write: the model table as CSV with its completeness report, and
catalog tables created with the declared schemas."""

from __future__ import annotations

import os
import tempfile

from levelscope.plans.features import MODEL_COLUMNS, build_model_table, run_model_job
from levelscope.sources.catalog import SCHEMAS, catalog_scan, create_tables
from levelscope.sources.landed import MODEL_FIELD_NAMES, error_rows, parsed_lines, typed_rows


def test_model_job_writes_loadable_csv(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="model-job-")
    report = run_model_job(spark, base, out)
    model = build_model_table(spark, base)
    assert report["total_rows"] == model.count()
    assert report["complete_rows"] <= report["total_rows"]
    files = [f for f in os.listdir(report["path"]) if f.endswith(".csv")]
    assert files
    # the written files load without errors through the landed-file reader
    lines = []
    for f in files:
        with open(os.path.join(report["path"], f), encoding="utf-8") as fh:
            for no, text in enumerate(fh.read().split("\n"), start=1):
                if text:
                    lines.append((f"out/{f}", None, no, text))
    df = spark.createDataFrame(lines, "file_name string, arrived_at timestamp_ntz, "
                                      "line_no int, line string")
    header = df.filter("line_no = 1").select("line").distinct().collect()
    assert [r[0] for r in header] == [",".join(c for c, _ in MODEL_COLUMNS)]
    parsed = parsed_lines(df)
    assert typed_rows(parsed).count() == report["total_rows"]
    # level keys of these tables exceed the warehouse's 32-bit id: only that
    # column may fail; every other value loads
    failing = {(r["column_name"], r["reason"]) for r in error_rows(parsed).collect()}
    assert failing <= {("id", "bad_number")}
    assert MODEL_FIELD_NAMES == [c for c, _ in MODEL_COLUMNS]


def test_create_tables_and_catalog_scan(spark):
    location = tempfile.mkdtemp(prefix="catalog-")
    create_tables(spark, "levels_test", location, ["traps", "trap_details"])
    traps = catalog_scan(spark, "levels_test", "traps")
    assert traps.schema.simpleString() == SCHEMAS["traps"].simpleString()
    spark.createDataFrame([(4000, "Spikes", "made up", 3)], SCHEMAS["traps"]) \
        .write.insertInto("levels_test.traps")
    assert catalog_scan(spark, "levels_test", "traps").count() == 1
