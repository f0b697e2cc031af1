"""Steps that keep a task's rows, and the rows that move between tasks, few in large tables."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from commutegrid import jobs
from commutegrid.functions.parsing import parse_count
from commutegrid.plans import flows
from commutegrid.session import more_partitions
from commutegrid.sources.tables import LODES_OD_COLUMNS


def _commuting(spark, rows):
    """Commuting rows from (home, work, count); the other counts are 0."""
    return spark.createDataFrame([(work, home, count, *["0"] * 9, "20200101") for home, work, count in rows],
                                 ", ".join(f"{name} string" for name in LODES_OD_COLUMNS))


def test_large_tables_get_more_partitions_than_the_setting(spark):
    given = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert more_partitions(spark.range(10 * given), most=10) is None
    assert more_partitions(spark.range(10 * given + 1), most=10) == given + 1


def test_block_flows_are_dealt_into_the_partitions_that_a_large_table_needs(spark, monkeypatch):
    monkeypatch.setattr(flows, "more_partitions", lambda rows: 21)
    found = flows.block_flows(_commuting(spark, [(f"h{at}", "w", "2") for at in range(50)]))
    assert found.rdd.getNumPartitions() == 21
    assert found.count() == 50


def test_tract_flows_need_no_sums_per_block_pair(spark, capsys):
    rows = [("a", "w", "2"), ("a", "w", "3"), ("a", "w", "3"), ("b", "w", "NA"), ("c", "w", " 4")]
    old = spark.createDataFrame([("w", "a", "9", *["0"] * 9, "20190101")], _commuting(spark, rows).schema)
    found = flows.current_commuters(_commuting(spark, rows).unionByName(old))
    assert sorted(map(str, map(tuple, found.collect()))) == [
        "('a', 'w', 2)", "('a', 'w', 3)", "('b', 'w', None)", "('c', 'w', 4)"]
    capsys.readouterr()
    found.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_rows_with_commas_or_nulls_are_not_taken_for_repeats(spark):
    rows = [("w", "h", "1", first, second, *["0"] * 7, "20200101") for first, second in
            (("1,2", "3"), ("1", "2,3"), (None, "3"), ("", "3"), ("", "3"))]
    od = spark.createDataFrame(rows, _commuting(spark, [("a", "w", "1")]).schema)
    assert flows.current_commuters(od).count() == 4


def test_plain_counts_are_read_without_the_general_rule(spark):
    texts = {"7": 7, "007": 7, "+7": 7, "-7": -7, " 7": 7, "7.0": 7, "7.5": None, "1e1": 10, "": None, "NA": None, None: None,
             "9223372036854775807": 2**63 - 1, "9223372036854775808": None}
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    assert dict(map(tuple, table.select("text", parse_count(F.col("text"))).collect())) == texts
    assert "[0-9]{1,18}" not in str(parse_count(F.col("text")))


def test_a_home_tract_that_is_there_is_not_looked_up_again(spark):
    crosswalk = spark.createDataFrame([("a", "A"), ("b", "A"), ("w", "W")], "tabblk2010 string, trct string")
    counted = flows.block_flows(_commuting(spark, [("a", "w", "2"), ("b", "w", "3"), ("lost", "w", "4")]), ("h_geocode",))
    placed = flows.with_home_tract(counted, crosswalk)
    assert {(row.h_geocode, row.h_tract) for row in placed.collect()} == {("a", "A"), ("b", "A"), ("lost", None)}
    other = spark.createDataFrame([("w", "W")], "tabblk2010 string, trct string")
    assert set(map(tuple, flows.tract_flows(placed, other).collect())) == {("A", "W", 5), (None, "W", 4)}


def test_misplaced_commuters_are_summed_where_their_home_block_lies(spark, data_root, capsys):
    jobs.block_tract_mismatch(spark, str(data_root / "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(h_geocode" in plan
    assert not re.search(r"hashpartitioning\(h_geocode#\d+, w_geocode", plan)
