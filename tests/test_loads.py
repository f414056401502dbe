"""Landed model files: parsing against a plain-Python reader, load errors,
all-or-nothing runs, and the streaming load across restarts.

All lines below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest

from levelscope.plans.loads import load_errors, load_on_arrival, loadable_rows, run_bulk_copy
from levelscope.sources.landed import (
    MODEL_FIELD_NAMES,
    first_deliveries,
    parsed_lines,
    text_rows,
)
from levelscope.streaming import arrival
from levelscope.streaming.arrival import (
    commit_deliveries,
    create_load,
    delivery_status,
    load_arrivals,
    loaded_table,
    stage_batch,
    start_arrival_load,
)

HEADER = ",".join(MODEL_FIELD_NAMES)
SCHEMA = "file_name string, arrived_at timestamp_ntz, line_no int, line string"


def good(i, label="1", name='"Made Up Galaxy"', hits="2.5"):
    return (f'{i},{name},"{label}","N",1,20,30,"Y","None","N","2025-01-01 00:00:00",3,2,'
            f'"Easy",{hits},0.0,1.0,-2.5,13.0,0.49')


def file_lines(name, at, body, bom=False, crlf=False):
    lines = [("﻿" if bom else "") + HEADER] + body
    end = "\r" if crlf else ""
    return [(name, at, n + 1, text + end) for n, text in enumerate(lines)]


T0 = dt.datetime(2025, 6, 1, 12, 0, 0)


def made_up_lines():
    rows = []
    rows += file_lines("d/run-1/part-0.csv", T0, [
        good(1), good(2, name='"Quote ""Inside"" Galaxy"'),
        '3,"",,"N",,,,"","","","",,,"",,,,,,',          # quoted empty vs unquoted empty
        good(4) + ",extra"],                             # extra field: listed, not blocking
        bom=True, crlf=True)
    rows += file_lines("d/run-1/part-1.csv", T0 + dt.timedelta(minutes=1), [good(5)])
    # the same file landing again later counts once
    rows += file_lines("d/run-1/part-1.csv", T0 + dt.timedelta(days=1), [good(5)])
    rows += file_lines("d/run-2/part-0.csv", T0, [good(6), good(7, hits="??")])
    rows += file_lines("d/run-2/part-1.csv", T0, [good(8)])
    rows += file_lines("d/run-3/part-0.csv", T0, [good(9), "10,short"])
    rows += file_lines("d/run-4/part-0.csv", T0, [good(11, label="TOOLONG")])
    return rows


def python_fields(line):
    """Reference reader: split on commas outside quotes, unquote."""
    line = line.lstrip("﻿").rstrip("\r")
    fields, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            out.append(f[1:-1].replace('""', '"'))
        else:
            out.append(None if f == "" else f)
    return out


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(made_up_lines(), SCHEMA)


def test_text_rows_match_python_reader(lines):
    got = {(r["file_name"], r["line_no"]): tuple(r[c] for c in MODEL_FIELD_NAMES)
           for r in text_rows(parsed_lines(first_deliveries(lines))).collect()}
    want = {}
    for name, at, no, text in made_up_lines():
        if no == 1 or (name == "d/run-1/part-1.csv" and at != T0 + dt.timedelta(minutes=1)):
            continue
        f = python_fields(text)
        want[(name, no)] = tuple((f + [None] * 20)[:20])
    assert got == want
    assert got[("d/run-1/part-0.csv", 3)][1] == 'Quote "Inside" Galaxy'
    assert got[("d/run-1/part-0.csv", 4)][1] == "" and got[("d/run-1/part-0.csv", 4)][2] is None


def test_load_errors(lines):
    got = sorted((r["file_name"], r["line_no"], r["column_name"], r["raw_value"], r["reason"])
                 for r in load_errors(lines).collect())
    assert got == sorted([
        ("d/run-1/part-0.csv", 5, None, None, "extra_fields"),
        ("d/run-2/part-0.csv", 3, "avg_hits", "??", "bad_number"),
        ("d/run-3/part-0.csv", 3, None, None, "missing_fields"),
        ("d/run-4/part-0.csv", 2, "star_label", "TOOLONG", "too_long"),
    ])


def test_bulk_copy_is_all_or_nothing_per_run(lines):
    rows = loadable_rows(lines).collect()
    assert sorted(r["id"] for r in rows) == [1, 2, 3, 4, 5]
    one = next(r for r in rows if r["id"] == 1)
    assert one["avg_hits"] == decimal.Decimal(3)        # 2.5 rounds half away from zero
    assert one["enemy_rank"] == decimal.Decimal(-3)     # -2.5 as well
    assert one["power_rank"] == decimal.Decimal(0)
    three = next(r for r in rows if r["id"] == 3)
    assert three["galaxy_name"] == "" and three["star_label"] is None and three["deaths"] is None


def _write_landing(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _folders() -> tuple[str, str]:
    scratch = tempfile.mkdtemp(prefix="arrival-")
    return os.path.join(scratch, "work"), os.path.join(scratch, "table")


def test_streaming_load_survives_restarts(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    work, table = _folders()
    first = [r for r in made_up_lines() if r[1] < T0 + dt.timedelta(days=1)]
    later = [r for r in made_up_lines() if r[1] >= T0 + dt.timedelta(days=1)]
    # a re-landed name with different content must add nothing
    later += [(n, at, no, t.replace("Made Up", "Changed")) for n, at, no, t in
              file_lines("d/run-1/part-0.csv", T0 + dt.timedelta(days=2), [good(1)])]
    _write_landing(spark, landing, first, "a")
    rows = load_arrivals(spark, os.path.join(landing, "*"), work, table, max_files_per_trigger=1)
    after_first = sorted(r["id"] for r in rows.collect())
    # every file is its own load here: only files with a failing value stay out
    assert after_first == [1, 2, 3, 4, 5, 8]
    _write_landing(spark, landing, later, "b")
    load_arrivals(spark, os.path.join(landing, "*"), work, table)
    rows = load_arrivals(spark, os.path.join(landing, "*"), work, table).collect()
    assert sorted(r["id"] for r in rows) == after_first
    assert all("Changed" not in (r["galaxy_name"] or "") for r in rows)


def _stage(spark, work, batch_id, *files):
    stage_batch(spark.createDataFrame([r for f in files for r in f], SCHEMA), batch_id, work)


def _ids(spark, table):
    return sorted(r["id"] for r in loaded_table(spark, table).collect())


def test_rerun_of_a_batch_adds_nothing(spark):
    work, table = _folders()
    create_load(spark, work, table)
    for _ in range(2):
        _stage(spark, work, 0, file_lines("d/run-9/part-0.csv", T0, [good(1), good(2)]))
    commit_deliveries(spark, work, table)
    commit_deliveries(spark, work, table)
    assert _ids(spark, table) == [1, 2]


def test_delivery_split_over_batches_loads_whole_or_not_at_all(spark):
    work, table = _folders()
    create_load(spark, work, table)
    whole = file_lines("d/run-9/part-0.csv", T0, [good(1), good(2), good(3)])
    broken = file_lines("d/run-9/part-1.csv", T0, [good(4), good(5, hits="??")])
    _stage(spark, work, 0, whole[:2], broken[:2])
    _stage(spark, work, 1, whole[2:], broken[2:])
    commit_deliveries(spark, work, table)
    assert _ids(spark, table) == [1, 2, 3]
    assert {r["file_name"][-5]: r["status"] for r in delivery_status(spark, work).collect()} == {
        "0": "loaded", "1": "failed"}


def test_loaded_rows_never_leave_the_table(spark):
    """Made-up deliveries that come after their file name was decided: an earlier
    arrival time, a line that fails, and an empty file that fills later."""
    work, table = _folders()
    create_load(spark, work, table)
    _stage(spark, work, 0, file_lines("d/a.csv", T0, [good(1), good(2)]), file_lines("d/b.csv", T0, []))
    commit_deliveries(spark, work, table)
    before = sorted(os.listdir(os.path.join(table, "load_id=0")))
    _stage(spark, work, 1, file_lines("d/a.csv", T0 - dt.timedelta(days=3), [good(7)]))
    _stage(spark, work, 2, file_lines("d/a.csv", T0, [good(9, hits="??")]),
           file_lines("d/b.csv", T0 + dt.timedelta(days=1), [good(8)]), file_lines("d/c.csv", T0, [good(3)]))
    commit_deliveries(spark, work, table)
    assert _ids(spark, table) == [1, 2, 3]
    assert sorted(os.listdir(os.path.join(table, "load_id=0"))) == before
    assert sorted(r["status"] for r in delivery_status(spark, work).collect()) == [
        "loaded", "loaded", "loaded", "repeat", "repeat", "repeat"]


def test_interrupted_commit_is_finished(spark, monkeypatch):
    work, table = _folders()
    create_load(spark, work, table)
    _stage(spark, work, 0, file_lines("d/a.csv", T0, [good(1)]))
    with monkeypatch.context() as patch:
        patch.setattr(arrival, "_apply", lambda *_: (_ for _ in ()).throw(OSError("made-up failure")))
        with pytest.raises(OSError):
            commit_deliveries(spark, work, table)
    assert _ids(spark, table) == []
    _stage(spark, work, 1, file_lines("d/a.csv", T0, [good(5)]), file_lines("d/b.csv", T0, [good(2)]))
    commit_deliveries(spark, work, table)
    assert _ids(spark, table) == [1, 2]


def test_running_stream_commits_each_batch(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    work, table = _folders()
    for i in range(3):
        _write_landing(spark, landing, file_lines(f"d/{i}.csv", T0, [good(i)]), str(i))
    start_arrival_load(spark, os.path.join(landing, "*"), work, table, max_files_per_trigger=1,
                       commit_batches=True).awaitTermination()
    assert _ids(spark, table) == [0, 1, 2]


def test_table_of_part_files_streams_like_one_file(spark):
    rows = made_up_lines()
    found = []
    for parts in (1, 5):
        tables = tempfile.mkdtemp(prefix="landed-")
        spark.createDataFrame(rows, SCHEMA).repartition(parts).write.parquet(
            os.path.join(tables, "landed_lines.parquet"))
        found.append(sorted(r["id"] for r in load_on_arrival(spark, tables).collect()))
    assert found[0] == found[1] == [1, 2, 3, 4, 5, 8]


def test_very_long_lines_are_parsed(spark):
    text = ",".join(['"a, b"'] * 20_000)
    lines = spark.createDataFrame([("d/run-1/part-0.csv", T0, 2, text)], SCHEMA)
    assert [r["reason"] for r in load_errors(lines).collect() if r["column_name"] is None] == [
        "extra_fields"]


def test_bulk_copy_appends_and_lists_failures(spark, lines):
    table = os.path.join(tempfile.mkdtemp(prefix="bulk-"), "model_table")
    failures = run_bulk_copy(lines, table)
    assert failures.count() == 4 and spark.read.parquet(table).count() == 5
    run_bulk_copy(lines.filter("file_name like '%run-2%'"), table)
    assert spark.read.parquet(table).count() == 5
