"""Shared streaming utilities: sources, late-data handling and micro-batch writers."""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hitmill.functions.clock import to_epoch_micros, from_epoch_micros, to_micros
from hitmill.session import session_settings
from hitmill.sinks.commits import LoadId
from hitmill.sinks.merged_table import MergedTable
from hitmill.sources.tables import SCHEMAS

MAX_DELAY = timedelta(minutes=10)


class _WriterWithSettings(DataStreamWriter):
    """Writer that overrides session settings only during ``start``, when the query copies them."""

    def __init__(self, stream_df: DataFrame, settings: Mapping[str, str]) -> None:
        super().__init__(stream_df)
        self._session = stream_df.sparkSession
        self._settings = settings

    def start(self, *args: object, **kwargs: object) -> StreamingQuery:
        with session_settings(self._session, self._settings):
            return super().start(*args, **kwargs)


def read_table_stream(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream the Parquet files that appear under ``path``, using the schema of ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def foreach_batch_writer(
    stream_df: DataFrame,
    progress_path: str,
    write_batch: Callable[[DataFrame, LoadId], object],
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` per batch and checkpoints to ``progress_path``.

    ``write_batch`` must be idempotent: after a crash, Spark replays the last batch with the same
    ``LoadId``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, LoadId(f"stream {query_id or progress_path}", batch_id))

    return stream_df.writeStream.option(
        "checkpointLocation", progress_path
    ).foreachBatch(process_batch)


def merge_updates(table: MergedTable, load_id: LoadId, updates: DataFrame) -> None:
    """Merge the output of a stateful batch into ``table``.

    A replayed batch is evaluated even if already merged; otherwise Spark would not commit its state.
    """
    if table.has_applied(load_id):
        updates.write.format("noop").mode("append").save()
    else:
        table.merge(load_id, updates)


def parquet_stream_writer(
    stream_df: DataFrame,
    path: str,
    progress_path: str,
    settings: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """Return a writer that appends each row to the Parquet table at ``path`` exactly once.

    ``settings`` overrides session settings for this stream only.
    """
    writer = _WriterWithSettings(stream_df, settings or {})
    return writer.format("parquet").options(path=path, checkpointLocation=progress_path)


def is_on_time(max_delay: timedelta) -> Column:
    """Check whether a request was shipped within ``max_delay`` after being logged; never null."""
    delay = F.col("shipped_at") - F.col("logged_at")
    return F.coalesce(
        delay.between(F.lit(timedelta(0)), F.lit(max_delay)), F.lit(False)
    )


def on_time_events(requests: DataFrame, max_delay: timedelta) -> DataFrame:
    """Return on-time requests with a watermarked ``event_time`` derived from ``logged_at``.

    If requests arrive in ``shipped_at`` order, none of these rows falls behind the watermark.
    Filtering first prevents clock skew from advancing the watermark.
    """
    # Add a margin, since a row exactly on the watermark can still extend a session ending there.
    watermark_delay = format_interval(max_delay + timedelta(seconds=1))
    return (
        requests.filter(is_on_time(max_delay))
        .withColumn(
            "event_time", F.timestamp_micros(to_epoch_micros(F.col("logged_at")))
        )
        .withWatermark("event_time", watermark_delay)
    )


def from_event_time(event_time: Column) -> Column:
    """Convert an ``event_time`` back to its original ``timestamp_ntz`` value."""
    return from_epoch_micros(F.unix_micros(event_time))


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"
