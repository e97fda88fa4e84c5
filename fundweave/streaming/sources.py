"""Stream sources over raw tables stored as Parquet files in a folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundweave.sources.tables import table_path

def table_glob(name: str) -> str:
    """File names of one table: ``name.parquet`` or ``name-<part>.parquet``."""
    return f"{name}{{,-*}}.parquet"


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``, each file read once.

    A table stored as a folder ``name.parquet`` is streamed with every part file added to it;
    otherwise ``name.parquet`` itself and any ``name-<part>.parquet`` file added later.
    """
    table = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = table.getFileSystem(spark._jsc.hadoopConfiguration())
    pattern = table_glob(name)
    if files.exists(table) and files.getFileStatus(table).isDirectory():
        folder, pattern = table_path(folder, name), "*"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder.rstrip("/")).schema
    reader = (spark.readStream.format("parquet").schema(schema)
              .option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder.rstrip("/"))


def tagged_stream(spark: SparkSession, folder: str, names: list[str],
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Several tables as one stream: ``kind`` names a row's table, and the column of that name
    holds the row."""
    streams = {name: table_stream(spark, folder, name, max_files_per_trigger) for name in names}
    types = {name: stream.schema.simpleString() for name, stream in streams.items()}
    rows = [stream.select(F.lit(own).alias("kind"), *[
        (F.struct("*") if name == own else F.lit(None).cast(types[name])).alias(name) for name in names])
        for own, stream in streams.items()]
    return reduce(DataFrame.unionByName, rows)


def start_batches(stream: DataFrame, apply, checkpoint: str, processing_time: str | None = None,
                  output_mode: str | None = None) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``apply(batch, batch_id)``.

    Without ``processing_time`` it drains what has landed and stops (``availableNow``);
    with it, it keeps running and starts a batch at that interval.  Progress is kept in
    ``checkpoint`` either way, so a stopped query resumes where it left off.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    if output_mode:
        writer = writer.outputMode(output_mode)
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
