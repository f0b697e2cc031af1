"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as Parquet and read again as the
next stage's documents.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commutegrid.llm import line_dedup, mixing, packing, simhash, toxicity
from commutegrid.llm.jobs import TOXIC, token_ranks
from commutegrid.llm.rows import table
from commutegrid.session import new_output_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out the documents that the toxicity model rejects; the model learns from the labelled documents."""
    model = toxicity.train(docs, table(spark, sf_dir, "labels"))
    scores = toxicity.scored(docs.select(*COLUMNS, F.col("text").alias("_scored")), model, "_scored")
    return scores.where(F.col("score") < TOXIC).select(*COLUMNS)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes the lines out of the texts that a source repeats on over a twentieth of its documents."""
    return line_dedup.without_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose SimHashes over three-word shingles are linked by two bits or fewer."""
    return simhash.one_of_each_group(docs, width=3, distance=2).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents, so that each source comes near its share of the words."""
    return mixing.mixed(docs).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the token ids of the documents into sequences of at most 2048."""
    return packing.packed(docs, token_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; the stages' tables stay in a new folder below the shared one."""
    docs, folder = table(spark, sf_dir, "documents"), new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
