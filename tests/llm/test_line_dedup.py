"""Boilerplate lines of a site."""

import random
from collections import Counter

from commutegrid.llm.line_dedup import without_boilerplate


def test_lines_on_many_pages_of_one_site_go(spark):
    rows = [(i, f"menu\nown {i}\n\nmenu", "a", 5) for i in range(20)] + [(100, "menu\nx", "b", 5), (101, None, "a", 5), (102, "menu", None, 5)]
    found = {r.doc_id: r for r in without_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines int")).collect()}
    assert (found[3].text, found[3].n_lines, found[3].n_dropped) == ("own 3\n", 4, 2)
    assert (found[100].text, found[102].text) == ("menu\nx", "menu")
    assert (found[101].text, found[101].n_lines, found[101].n_dropped) == (None, 0, 0)


def test_rare_lines_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "same", "a") for i in range(4)], "doc_id long, text string, source string")
    assert {r.text for r in without_boilerplate(docs).collect()} == {""}
    assert {r.text for r in without_boilerplate(docs, least=5).collect()} == {"same"}
    assert without_boilerplate(docs.limit(0)).collect() == []


def test_a_line_on_a_few_hundredths_of_a_large_site_goes(spark):
    """A licence on 7% of the pages goes; a short line that 3% have by chance stays, and so do copies of a page."""
    rows = [(i, f"own {i}" + "\nAll rights reserved." * (i % 100 < 7) + "\nYes." * (i % 100 > 96), "a") for i in range(1000)]
    rows += [(1000 + i, "a page\nwith copies", "a") for i in range(200)]
    found = {r.doc_id: r.text for r in without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[3] == "own 3" and found[99] == "own 99\nYes." and found[1000] == "a page\nwith copies"


def test_sites_of_any_size_equal_a_plain_version(spark):
    """Pages of random lines, some common; every site's share decides alone."""
    draw = random.Random(6)
    lines = [*"abcdefgh", "", " ", *(f"line {i}" for i in range(300))]
    rows = [(i, "\n".join([str(i), *draw.choices(lines, [9] * 10 + [1] * 300, k=6)]), f"s{draw.choice([1, 2, 2, 3, 3, 3, 3, 3, 3])}") for i in range(400)]
    rows += [(1000, "a\nb", "two"), (1001, "a\nc", "two"), (1002, "a\nb", "one")]
    found = {r.doc_id: r.text for r in without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), ratio=0.1).collect()}
    pages = Counter(site for _, _, site in rows)
    on = Counter((site, line) for _, text, site in rows for line in set(text.split("\n")))
    for name, text, site in rows:
        kept = [line for line in text.split("\n") if not line.strip() or on[site, line] < 2 or on[site, line] <= 0.1 * pages[site]]
        assert found[name] == "\n".join(kept)
