"""Published files: columns by each file's own header, and lines set aside for repair.  All lines are made up for the test."""

from __future__ import annotations

import gzip

import pytest

from commutegrid import jobs
from commutegrid.functions.text import clean_names
from commutegrid.sources.tables import LODES_OD_COLUMNS, read_published, read_published_counts


def write(path, text):
    with gzip.open(path, "wt", newline="") as file:
        file.write(text)


def test_columns_follow_each_files_header(spark, tmp_path):
    write(tmp_path / "a.csv.gz", 'Home Code,S000,Note\n001,3,"x, ""y""\nz"\n002,NA,\n')
    write(tmp_path / "b.csv.gz", "Note,Home Code,S000\n na ,003,4\n")
    rows = read_published(spark, str(tmp_path)).select("home_code", "s000", "note")
    assert sorted(map(tuple, rows.collect())) == [("001", "3", 'x, "y"\nz'), ("002", None, None), ("003", "4", " na ")]


def test_other_columns_stop_the_job(spark, tmp_path):
    write(tmp_path / "a.csv.gz", "a,b\n1,2\n")
    write(tmp_path / "b.csv.gz", "a,c\n1,2\n")
    with pytest.raises(Exception, match="columns"):
        read_published(spark, str(tmp_path)).collect()


GOOD = ["1,01,3", ' 2 ,01,"1e1"', "NA,,NA", "-1,x, NA ", "2.0,x,"]
BAD = ["na,01,3", "two,x,1", "1.5,x,1", "99999999999999999999,x,1", "1,x", "1,x,2,", '1,"x, y",2,3', '"1,\n2",x,""']


def test_good_and_bad_lines_add_up(spark, tmp_path):
    write(tmp_path / "a.csv.gz", "\n".join(["n,code,m", *GOOD[:3], *BAD[:5]]) + "\n")
    write(tmp_path / "b.csv.gz", "\n".join(["n,code,m", *BAD[5:], *GOOD[3:]]))
    rows = read_published_counts(spark, str(tmp_path), ("code",)).collect()
    assert sorted(r._record for r in rows if r._bad) == sorted(BAD)
    good = sorted(((r.n, r.code, r.m) for r in rows if not r._bad), key=str)
    assert good == sorted([(1, "01", 3), (2, "01", 10), (None, None, None), (-1, "x", None), (2, "x", None)], key=str)


def test_typed_commuting(spark, tmp_path):
    header = [name.upper() for name in LODES_OD_COLUMNS]
    assert clean_names(header) == LODES_OD_COLUMNS
    line = dict.fromkeys(header, "1") | {"W_GEOCODE": "01", "H_GEOCODE": "02", "CREATEDATE": "20200101"}
    lines = [line, line | {"S000": "few"}, line | {"SI03": " 3"}]
    write(tmp_path / "a.csv.gz", "\n".join([",".join(header), *(",".join(x.values()) for x in lines)]))
    found = jobs.load_typed_commuting(spark, str(tmp_path))
    assert found.columns == LODES_OD_COLUMNS and dict(found.dtypes)["s000"] == "bigint" and dict(found.dtypes)["w_geocode"] == "string"
    assert sorted((r.w_geocode, r.s000, r.si03) for r in found.collect()) == [("01", 1, 1), ("01", 1, 3)]
