"""Delimited text readers keep codes as text and feed the block-flow rules unchanged."""

from __future__ import annotations

import gzip

from commutegrid.plans.flows import block_flows
from commutegrid.sources.tables import LODES_OD_COLUMNS, read_csv_strings, read_csv_typed

# Made-up commuting rows: leading zeros in codes, an 'NA' count, a padded count, a repeated row and two revisions.
ROWS = [
    ["010010201001000", "010010201001001", "3", "20200127"],
    ["010010201001000", "010010201001001", "3", "20200127"],
    ["010010201001000", "010010201001001", "5", "20220611"],
    ["020010201001000", "010010201001001", "NA", "20200127"],
    ["030010201001000", "010010201001001", " 2.0", "20200127"],
]


def _write(tmp_path):
    header = LODES_OD_COLUMNS
    lines = [",".join(header)]
    for h, w, s000, date in ROWS:
        values = {c: "0" for c in header} | {"h_geocode": h, "w_geocode": w, "s000": s000, "createdate": date}
        lines.append(",".join(values[c] for c in header))
    path = tmp_path / "od.csv.gz"
    with gzip.open(path, "wt") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_strings_keep_codes_and_missing_markers(spark, tmp_path):
    df = read_csv_strings(spark, str(_write(tmp_path)))
    assert all(t == "string" for _, t in df.dtypes)
    got = {tuple(r) for r in df.select("h_geocode", "s000").collect()}
    assert ("010010201001000", "3") in got and ("020010201001000", "NA") in got and ("030010201001000", " 2.0") in got


def test_block_flows_over_text_input(spark, tmp_path):
    flows = block_flows(read_csv_strings(spark, str(_write(tmp_path))))
    out = {(r.h_geocode, r.w_geocode): r.commuters for r in flows.collect()}
    assert out == {("010010201001000", "010010201001001"): 5,
                   ("020010201001000", "010010201001001"): None,
                   ("030010201001000", "010010201001001"): 2}


def test_typed_reader_applies_the_schema(spark, tmp_path):
    path = tmp_path / "t.csv"
    # Made-up values; the quoted field holds a comma.
    path.write_text('code,name,share\n00123,"Main St, North",0.25\n00456,Elm,\n')
    df = read_csv_typed(spark, str(path), "code string, name string, share double")
    assert df.dtypes == [("code", "string"), ("name", "string"), ("share", "double")]
    assert sorted(map(tuple, df.collect())) == [("00123", "Main St, North", 0.25), ("00456", "Elm", None)]


def test_rows_are_repeats_only_if_all_texts_agree(spark):
    """Made-up counts with commas and nulls in different places, which would look alike if they were only joined."""
    rows = [("h", "w", "2", "1,2", None, "2020"), ("h", "w", "2", "1", "2", "2020"), ("h", "w", "2", None, "1,2", "2020"),
            ("h", "w", "2", "1", "2", "2020"), ("h", "w", "9", "1", "2", "2019")]
    od = spark.createDataFrame(rows, "h_geocode string, w_geocode string, s000 string, sa01 string, sa02 string, createdate string")
    for place in (("h_geocode", "w_geocode"), ("h_geocode",)):
        assert [r.commuters for r in block_flows(od, place).collect()] == [6]
