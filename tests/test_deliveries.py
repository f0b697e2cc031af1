"""Merging deliveries and the restartable stream give the batch answer in any order or grouping."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from commutegrid.plans.flows import block_flows
from commutegrid.plans.upsert import current_table, merge_delivery, merge_rows, state_rows, stored_table
from commutegrid.sources.tables import LODES_OD_COLUMNS
from commutegrid.streaming.work_totals import run_work_totals_stream, work_totals

from .helpers import as_multiset


def _row(h, w, s000, date, extra="1"):
    return (w, h, s000) + (extra,) * 9 + (date,)


# Made-up commuting rows: repeats, a later revision, an equal-date addition, unreadable counts.
ROWS = [
    _row("h1", "w1", "3", "20200101"), _row("h1", "w1", "3", "20200101"),
    _row("h1", "w1", "5", "20210101"), _row("h1", "w1", " 2", "20210101", extra="2"),
    _row("h2", "w1", "NA", "20200101"), _row("h2", "w1", "4", "20200101", extra="3"),
    _row("h3", "w2", "1e1", "20200101"), _row("h3", "w2", "2.5", "20190101"),
    _row("h4", "w2", "-1", "20200101"), _row("h4", "w2", None, "20180101"),
    _row("h5", "w3", "two", "20200101"), _row("h5", "w3", "7", "20220101"),
]


@pytest.fixture(scope="module")
def od(spark):
    return spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in LODES_OD_COLUMNS))


def _merge_all(spark, batches):
    state = None
    for b in batches:
        state = merge_rows(state, spark.createDataFrame(b, ", ".join(f"{c} string" for c in LODES_OD_COLUMNS)))
        state = spark.createDataFrame(state.collect(), state.schema)
    return current_table(state)


def test_any_order_and_rerun_give_block_flows(spark, od):
    expected = block_flows(od).collect()
    dates = {(r.h_geocode, r.w_geocode): r.createdate for r in
             od.groupBy("h_geocode", "w_geocode").agg(F.max("createdate").alias("createdate")).collect()}
    rnd = random.Random(7)
    for trial in range(4):
        rows = ROWS[:]
        rnd.shuffle(rows)
        cut = sorted(rnd.sample(range(1, len(rows)), 3))
        batches = [rows[a:b] for a, b in zip([0] + cut, cut + [len(rows)])]
        batches.append(batches[0])
        got = _merge_all(spark, batches).collect()
        assert as_multiset([(r.h_geocode, r.w_geocode, r.commuters) for r in got]) == as_multiset(expected)
        assert all(r.createdate == dates[(r.h_geocode, r.w_geocode)] for r in got)


def test_stream_restart_gives_batch_totals(spark, od, tmp_path):
    src = tmp_path / "src"
    rows = od.collect()
    schema = od.schema
    # Three files arrive before the first run and two after it.
    parts = [rows[0:3], rows[3:6], rows[6:8], rows[8:10], rows[10:]]
    for i, part in enumerate(parts[:3]):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(str(src / f"part{i}"))
    out = str(tmp_path / "out")
    flat = tmp_path / "flat"
    flat.mkdir()

    def publish():
        for d in src.iterdir():
            for f in d.glob("*.parquet"):
                target = flat / f"{d.name}.parquet"
                if not target.exists():
                    target.write_bytes(f.read_bytes())

    publish()
    run_work_totals_stream(spark, str(flat), out, files_per_batch=1)
    for i, part in enumerate(parts[3:], start=3):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(str(src / f"part{i}"))
    publish()
    run_work_totals_stream(spark, str(flat), out)
    got = run_work_totals_stream(spark, str(flat), out).collect()
    expected = work_totals(merge_rows(None, od)).collect()
    assert as_multiset(got) == as_multiset(expected)
    by_block = {r.w_geocode: r.commuters for r in got}
    assert by_block == {"w1": None, "w2": 9, "w3": 7}


def test_block_flow_rules(spark, od):
    got = {(r.h_geocode, r.w_geocode): r.commuters for r in block_flows(od).collect()}
    assert got == {("h1", "w1"): 7, ("h2", "w1"): None, ("h3", "w2"): 10, ("h4", "w2"): -1, ("h5", "w3"): 7}


def test_a_delivery_rewrites_only_its_buckets(spark, od, tmp_path):
    """Deliveries in several orders, each merged twice, end in the batch answer; other buckets keep their files."""
    expected = as_multiset(current_table(merge_rows(None, od)).collect())
    parts = [od.filter(F.col("h_geocode").isin(*homes)) for homes in (("h1", "h5"), ("h2",), ("h3", "h4"))]
    parts = [part.filter(F.col("createdate") < "20200101") for part in parts] + [part.filter(F.col("createdate") >= "20200101") for part in parts]
    for trial, order in enumerate(((0, 1, 2, 3, 4, 5), (5, 3, 1, 0, 4, 2, 2, 5))):
        state = None
        for at, part in enumerate(order):
            before = set(state_rows(spark, state).inputFiles()) if state else set()
            state = merge_delivery(spark, state, parts[part], str(tmp_path / f"{trial}-{at}"), buckets=16)
            after, homes = state_rows(spark, state), parts[part].select("h_geocode", "w_geocode").distinct().count()
            assert len(before - set(after.inputFiles())) <= homes
        assert as_multiset(current_table(after).collect()) == expected
    assert state_rows(spark, merge_delivery(spark, None, od.limit(0), str(tmp_path / "none"))).collect() == []


@pytest.mark.parametrize("small", [0, 100])
def test_small_and_large_deliveries_end_in_the_same_table(spark, od, tmp_path, small):
    state = None
    for at, date in enumerate(("20200101", "20220101", "20180101", "20210101", "20190101")):
        state = merge_delivery(spark, state, od.filter(F.col("createdate") == date), str(tmp_path / str(at)), buckets=2, small=small)
    assert as_multiset(stored_table(spark, state).collect()) == as_multiset(current_table(merge_rows(None, od)).collect())


def test_a_delivery_merged_again_writes_no_rows(spark, od, tmp_path):
    old, new = od.filter(F.col("createdate") < "20210101"), od.filter(F.col("createdate") >= "20210101")
    state = None
    for at, part in enumerate((old, new)):
        state = merge_delivery(spark, state, part, str(tmp_path / str(at)), buckets=4)
    files = set(state_rows(spark, state).inputFiles())
    # The same rows in another order are the same delivery; one more copy of a row makes another one.
    again = merge_delivery(spark, state, old.orderBy(F.desc("h_geocode")), str(tmp_path / "again"), buckets=4)
    assert set(state_rows(spark, again).inputFiles()) == files and not (tmp_path / "again" / "rows").exists()
    other = merge_delivery(spark, again, old.unionByName(old.limit(1)), str(tmp_path / "other"), buckets=4)
    assert set(state_rows(spark, other).inputFiles()) != files
    expected = as_multiset(current_table(merge_rows(None, od)).collect())
    assert as_multiset(stored_table(spark, again).collect()) == as_multiset(stored_table(spark, other).collect()) == expected
