"""Readers for the input tables.

Inputs are Parquet tables named after what they hold; each loader selects only
the columns the analysis needs, so the scan reads no other column.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from operator import or_

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text
from ..functions.parsing import parse_count, strip_space
from ..functions.text import clean_names

# Tasks get these modules' functions with their code, so executors need no installed copy.
for module in (sys.modules[__name__], text):
    cloudpickle.register_pickle_by_value(module)

# Columns of the block-to-block commuting file; every one is text, counts included.
LODES_OD_COLUMNS = ["w_geocode", "h_geocode", "s000", "sa01", "sa02", "sa03", "se01", "se02", "se03",
                    "si01", "si02", "si03", "createdate"]
LODES_OD_DDL = ", ".join(f"{c} STRING" for c in LODES_OD_COLUMNS)

INPUT_TABLES = ("lodes_od", "block_xwalk", "tract_shapes", "census_values", "route_lines", "transit_stops")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def read_csv_strings(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read delimited text with a header and every column as a string.

    Nothing is inferred, so identifiers keep leading zeros; ``NA`` is kept as
    text so that counting rules decide what is missing.  Gzip input is read
    whole per file (it cannot be split): stage large files as Parquet first.
    """
    return spark.read.options(header=True, inferSchema=False, **options).csv(path)


def read_csv_typed(spark: SparkSession, path: str, ddl: str, **options) -> DataFrame:
    """Read delimited text with a header and an explicit schema (DDL string)."""
    return spark.read.schema(ddl).options(header=True, **options).csv(path)


# Quoted fields may hold commas, doubled quotes and line breaks.
CSV_OPTIONS = {"header": False, "multiLine": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}
# Columns declared beyond those of a file.  A record with fewer fields than declared keeps its text.
SPARE = 20


def _published_names(spark: SparkSession, path: str) -> list[str]:
    """The cleaned column names of one of the files."""
    first = spark.read.options(**CSV_OPTIONS).csv(path).first()
    if first is None:
        raise ValueError(f"no header line in {path}")
    return clean_names([name or "" for name in first])


def published_records(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """All records of published files, with values under ``names`` by each file's own header, whatever its order.

    Every value is text as it stands in the file.  ``_record`` is the record's text, ``_fields`` the number of its fields
    and ``_file`` the file's name.  A file whose header has other names stops the job.  A gzipped file can't be split: each
    is read by one task, so a large publication is best delivered as several files.
    """
    given = [f"_{at}" for at in range(len(names) + SPARE)]
    schema = ", ".join(f"{name} string" for name in [*given, "_record"])
    read = spark.read.schema(schema).options(**CSV_OPTIONS, columnNameOfCorruptRecord="_record").csv(path)
    # Commas outside quotes part the fields.  A record of exactly the declared number of fields is written anew.
    record = F.coalesce("_record", F.to_csv(F.struct(*given)))
    bare = F.when(F.contains(record, F.lit('"')), F.regexp_replace(record, '"[^"]*"', "")).otherwise(record)
    fields = F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1
    read = read.select(*given, record.alias("_record"), fields.alias("_fields"), F.col("_metadata.file_path").alias("_file"))
    kept = ["_record", "_fields", "_file"]

    def by_name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Records of a file follow its header within one task."""
        file, order = None, []
        for batch in batches:
            files = batch.column("_file").to_pylist()
            starts = [at for at in range(len(files)) if files[at] != (files[at - 1] if at else file)]
            for start, end in pairwise(sorted({0, *starts, len(files)})):
                if start in starts:
                    file, count = files[start], batch.column("_fields")[start].as_py()
                    header = clean_names([batch.column(at)[start].as_py() or "" for at in range(min(count, len(given)))])
                    if sorted(header) != sorted(names):
                        raise ValueError(f"columns {header} of {file} are not {names}")
                    order, start = [header.index(name) for name in names], start + 1
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*(part.column(at) for at in order), *map(part.column, kept)], [*names, *kept])

    return read.mapInArrow(by_name, ", ".join(f"`{name}` string" for name in names) + ", _record string, _fields int, _file string")


def known_text(name: str) -> Column:
    """A published text value; empty fields and ``NA`` are null."""
    return F.when(~F.col(name).isin("", "NA"), F.col(name)).alias(name)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read published comma-separated files, gzipped or not, with every column as text.

    Nothing is inferred, so identifiers keep leading zeros and white space stays.  Empty fields and ``NA`` are null.
    The header's names become unique snake_case ones; files may have their columns in different orders.
    """
    names = _published_names(spark, path)
    return published_records(spark, path, names).select(*map(known_text, names))


def read_published_counts(spark: SparkSession, path: str, texts: tuple[str, ...]) -> DataFrame:
    """Read published files whose columns are whole numbers, but for ``texts``.

    Empty fields and ``NA`` are null.  ``_bad`` tells records with any other text in a count, or with too few or too many
    fields; ``_record`` and ``_file`` say what stands where.
    """
    names = _published_names(spark, path)
    counts = [name for name in names if name not in texts]
    missing = {name: F.coalesce(strip_space(F.col(name)).isin("", "NA"), F.lit(True)) for name in counts}
    bad = reduce(or_, (~missing[name] & parse_count(F.col(name)).isNull() for name in counts), F.col("_fields") != len(names))
    return published_records(spark, path, names).select(
        *(parse_count(F.col(name)).alias(name) if name in missing else known_text(name) for name in names),
        bad.alias("_bad"), "_record", "_file")
