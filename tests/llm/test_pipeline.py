"""The pipeline's stages over a small folder of tables."""

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_packing_covers_what_they_keep(spark, data_root, folder):
    docs = spark.read.parquet(str(data_root / folder / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(data_root / folder)).cache()
        assert docs.columns == before.columns, name
        assert docs.count() > 0.5 * before.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(data_root / folder))
    assert packed.where("piece = 0").count() == docs.count()
