"""Ready-made corpus jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding, label) as Parquet.  Every job covers its whole table and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_dir
from . import archives, line_dedup, mixing, packing, quality, sampling, simhash, toxicity, vector_dedup, whitening
from . import personal_data as personal
from . import secrets as credentials
from .rows import saved, table

TOXIC = 0.7


def token_ranks() -> str:
    """The byte-pair ranks that sequences are packed with, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in each document."""
    docs = table(spark, data_dir, "documents")
    return personal.personal_data(docs, personal.train(docs))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to seekable archives below the shared folder and reads every record back."""
    folder = new_output_dir(spark, "web_archive")
    index = saved(archives.written(table(spark, data_dir, "pages"), folder))
    return archives.read(index, folder)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 2048 tokens, with a checksum."""
    pieces = packing.packed(table(spark, data_dir, "documents"), token_ranks())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix by source weights takes from each document, repeats counted."""
    rows = mixing.with_copies(table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without the lines that over a twentieth of their source's documents contain."""
    return line_dedup.without_boilerplate(table(spark, data_dir, "documents").select("doc_id", "source", "text"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document, told apart by how many sources have them."""
    return credentials.secrets(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document, and whether it and its source pass."""
    return quality.judged(table(spark, data_dir, "documents"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document, and how like they are to those of its edited text and of the next document."""
    return sampling.compared(table(spark, data_dir, "documents"))


def _held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document; a third of the documents is held out from learning."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train(docs, table(spark, data_dir, "labels").where(~_held_out()))
    scores = toxicity.scored(docs.select("doc_id", "text"), model)
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of each document over three-word shingles and the group of documents within two bits."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), width=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened coordinates of each embedding."""
    found = whitening.whitened(table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of at least 0.98: links and group of each, and whether it stays."""
    found = vector_dedup.near_duplicates(table(spark, data_dir, "embeddings"), least=0.98)
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), F.expr("vec_id <=> component").alias("kept"))
