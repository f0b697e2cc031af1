"""Every job over tables with nulls in all columns, repeated rows, a very long text and columns that clash, and over none."""

import os

import pytest

import corpus_pipeline
from commutegrid.llm import jobs

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their own columns.
CLASHING = ["size", "target", "copies", "source_size", "n_lines", "n_dropped", "score", "print", "component", "first", "word",
            "line", "lines", "pages", "value", "kept", "failed", "owners", "weight", "level", "mask", "toxic", "grams", "order"]
# Made up for the test.
ROWS = [(1, "call +1 (555) 010-0199 or a@b.example\nmenu", "en", "a", 40), (1, "call +1 (555) 010-0199 or a@b.example\nmenu", "en", "a", 40),
        (2, None, None, None, None), (None, "x y z", "en", None, 5), (None, None, None, None, None), (3, "", "en", "a", 0),
        (4, "word " * 300_000, "en", "b", 1_500_000), (5, "語" * 200_000, "zh", "b", 200_000), (6, " \n\t ", "en", "a", 4)]
OF_DOCUMENTS = [jobs.personal_data, jobs.secret_spans, jobs.quality_verdicts, jobs.toxicity_scores, jobs.text_fingerprints,
                jobs.near_duplicate_groups, jobs.source_mixture, jobs.boilerplate_lines, jobs.packed_sequences]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """A folder of odd tables and one of empty tables."""
    made = []
    for rows in (ROWS, []):
        folder = str(tmp_path_factory.mktemp("tables"))
        docs = spark.createDataFrame(rows, DOCS)
        docs.selectExpr("*", *(f"'x' AS {name}" for name in CLASHING)).write.parquet(f"{folder}/documents.parquet")
        labels = [(1, 1, 1), (3, 0, 0), (4, None, 0), (None, 1, 1), (5, 1, None)] if rows else []
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html", "'x' AS refers_to").write.parquet(f"{folder}/pages.parquet")
        made.append(folder)
    return made


@pytest.mark.parametrize("job", OF_DOCUMENTS, ids=lambda job: job.__name__)
def test_each_document_has_its_row(spark, folders, job):
    if job is jobs.packed_sequences and not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    odd, empty = folders
    found = job(spark, odd)
    found = [r.doc_id for r in (found.where("piece = 0") if "piece" in found.columns else found).collect()]
    assert sorted(found, key=str) == sorted((row[0] for row in ROWS), key=str)
    assert job(spark, empty).collect() == []


def test_each_page_has_its_record(spark, folders):
    assert sorted((r.page_id for r in jobs.web_archive(spark, folders[0]).collect()), key=str) == sorted((r[0] for r in ROWS), key=str)
    assert jobs.web_archive(spark, folders[1]).collect() == []


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_pipeline(spark, folders):
    packed = corpus_pipeline.run(spark, folders[0])
    assert packed.where("piece = 0").count() > 0
    assert corpus_pipeline.run(spark, folders[1]).collect() == []
