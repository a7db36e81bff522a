"""Streaming sources and the runner that passes their micro-batches to a job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tricorn.plans.storage import materialize, scratch_scope
from tricorn.sources.edge_files import parse_lines, check_hidden_files
from tricorn.sources.tables import SCHEMAS


def event_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the change feed from Parquet files as they arrive under ``path``."""
    return (
        _file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS["friend_events"])
        .parquet(path)
    )


def line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream parsed edge lines from text files as they arrive under ``path``."""
    check_hidden_files(spark, path, strict=False)
    return parse_lines(_file_stream_reader(spark, files_per_batch).text(path))


def follow(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch(df, batch)`` for each micro-batch, numbered from 1.

    The query processes the available data and stops, or polls indefinitely if given an
    ``interval`` such as ``"1 minute"``. Restarting with the same ``checkpoint`` resumes it.
    Batch numbers come from the checkpoint, so it must be retained as long as the job's tables.
    Intermediate tables are deleted at the end of each batch.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that it can be reused, and read it with the caller's session:
        # the stream's cloned session may have adaptive query execution disabled.
        with scratch_scope():
            apply_batch(materialize(batch_df, read_with=spark).df, batch_id + 1)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


def replay_events(events: DataFrame, path: str, deliveries: int) -> None:
    """Write a stored feed as files for ``event_stream``, split into equal ``logged_at`` intervals."""
    logged_at_expr = "unix_micros(logged_at)"
    min_micros, max_micros = (
        events.selectExpr(f"min({logged_at_expr})", f"max({logged_at_expr})")
        .fillna(0)
        .first()
    )
    interval_micros = (max_micros - min_micros) // deliveries + 1
    for delivery in range(deliveries):
        delivery_events = events.where(
            f"({logged_at_expr} - ({min_micros}L)) div {interval_micros}L = {delivery}"
        )
        delivery_events.write.parquet(f"{path}/delivery-{delivery:04d}")


def _file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", "true")
    # By default the source ignores files that are a week older than the newest it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
