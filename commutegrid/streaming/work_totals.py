"""Jobs per work block, maintained from the commuting file read as a stream.

Each micro-batch writes its own rows under its batch id and nothing else, so the work of a run follows the new rows.  A
batch that is replayed after a stop replaces its own folder.  The totals are computed once at the end of a run from the
rows of all batches, by the block-flow rule, which doesn't depend on how rows were batched or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.aggregates import strict_sum
from ..plans.upsert import current_table, merge_rows
from ..sources.tables import LODES_OD_DDL


def work_totals(rows: DataFrame) -> DataFrame:
    """Commuters per work block over the current pair counts of raw rows, NULL if any pair's count is NULL."""
    return (current_table(merge_rows(None, rows)).groupBy("w_geocode")
            .agg(strict_sum("commuters").cast("bigint").alias("commuters")))


def run_work_totals_stream(spark: SparkSession, source: str, out_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Take in all new files of ``source``, stop, write the totals and return them.

    ``source`` is a folder of Parquet files or a pattern.  The schema is fixed, so no file is sampled.  A second call
    with the same ``out_dir`` goes on where the first stopped and reads only files that it has not seen.
    """
    stream = spark.readStream.schema(LODES_OD_DDL).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    # Totals can be read before the first rows arrive.
    spark.createDataFrame([], LODES_OD_DDL).write.mode("overwrite").parquet(f"{out_dir}/rows/batch=none")

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/rows/batch={batch_id}")

    query = (stream.writeStream.foreachBatch(keep).option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    rows = spark.read.schema(LODES_OD_DDL).parquet(f"{out_dir}/rows/batch=*")
    work_totals(rows).write.mode("overwrite").parquet(f"{out_dir}/totals")
    return spark.read.parquet(f"{out_dir}/totals")
