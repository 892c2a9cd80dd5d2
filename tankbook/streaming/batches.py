"""Read landing folders as streams and process their micro-batches with ``foreachBatch``."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tankbook.sources.warehouse import Warehouse

# By default Spark skips files a week older than the newest one, as moved or unzipped files can be.
_MAX_FILE_AGE = "365000d"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, regardless of file age."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(schema).parquet(path)


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, tag)`` for each micro-batch.

    ``every`` is a trigger interval such as ``"5 minutes"``. Without it, the query processes the
    available data and stops. A replayed batch keeps its original tag. The query is checkpointed in
    the warehouse under ``name`` and resumes from there.
    """
    query_id: Future[str] = Future()

    def process_tagged_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, f"{query_id.result()}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", (warehouse.root / "streams" / name).path)
        .foreachBatch(process_tagged_batch)
        .trigger(**trigger)
        .start()
    )
    query_id.set_result(query.id)
    return query
