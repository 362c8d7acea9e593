"""Starting, draining and flushing streaming queries."""

from __future__ import annotations

import hashlib
import threading
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from shoptrail.sources.tables import COMPRESSION

# Default trigger for long-running ingestion: 10-second processing-time micro-batches.
DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
DRAIN = {"availableNow": True}


def run_id_for(checkpoint: str) -> str:
    """A run id fixed by the checkpoint path: a restart of the same query
    (same checkpoint) gets the same id, so a retried micro-batch rewrites its
    own output folder; a new checkpoint (a replay) gets a new one."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def start_foreach_batch(
    stream: DataFrame,
    write_batch,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``write_batch(batch_df, batch_id)`` per micro-batch.

    An exception raised by ``write_batch`` stops the query, and the error
    surfaces in ``awaitTermination``; offsets are committed only after the
    batch returns, so a restart retries it.
    """
    # Append and update are the same for stateless plans; an upstream
    # aggregation that re-emits updated keys runs in update mode.
    writer = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_file_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by=(),
    output_mode: str = "append",
) -> StreamingQuery:
    """Append a stream to a Parquet folder; the sink's log makes it exactly-once."""
    writer = (
        stream.writeStream.format("parquet")
        .option("compression", COMPRESSION)
        .outputMode(output_mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` to finish, re-raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Late rows dropped by the query's stateful operators across recent batches."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else []:
            total += int(op.get("numRowsDroppedByWatermark", 0))
    return total


class LateRowCounter(StreamingQueryListener):
    """Adds up the rows that a query drops as too late, over all of its batches.

    A query's own progress keeps only its last batches. Register the counter with
    ``spark.streams.addListener`` before the query starts.
    """

    def __init__(self):
        self.dropped, self.ended = defaultdict(dict), defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        self.dropped[str(p.runId)][p.batchId] = sum(op.numRowsDroppedByWatermark for op in p.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()

    def total(self, query: StreamingQuery, seconds: float = 60) -> int:
        """Late rows of an ended query; its last events may arrive a moment after it."""
        if not self.ended[str(query.runId)].wait(seconds):
            raise TimeoutError("the query has not ended")
        return sum(self.dropped[str(query.runId)].values())

    def record(self, query: StreamingQuery, spark: SparkSession, path: str) -> int:
        """Add the total of an ended run to a table: ``query_id, run_id, late_rows``.

        A query keeps its id over restarts, so its rows add up to all that it dropped since its first start.
        """
        late = self.total(query)
        row = [(str(query.id), str(query.runId), late)]
        spark.createDataFrame(row, "query_id string, run_id string, late_rows long").coalesce(1).write.mode("append").parquet(path)
        return late


def write_end_marker(spark: SparkSession, control_dir: str, schema, time_col: str, at: str | None = "2999-12-31 00:00:00") -> None:
    """Append an end-of-input marker to a job's control folder.

    Event-time operators only emit a window once the watermark passes it,
    so a stream whose input is complete (a backfill) never closes its last
    windows. A marker far in event-time future moves the watermark past
    them; the marker's own window never closes, and jobs drop marker rows
    (``is_marker``) before aggregating measures. Write it only after the data
    has drained: any data read after it counts as late. With ``at=None`` the
    folder is created without a marker.
    """
    row = spark.range(1 if at else 0).select(
        *[
            (F.to_timestamp(F.lit(at)) if f.name == time_col else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    row.write.mode("append").parquet(control_dir)


def with_control(spark: SparkSession, stream: DataFrame, control_dir: str, schema) -> DataFrame:
    """Union a stream with its control folder (end-of-input markers)."""
    control = spark.readStream.schema(schema).parquet(control_dir)
    return stream.unionByName(control)


def stream_to_table(stream: DataFrame, transform, sink, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Transform each micro-batch and hand it to ``sink(rows, batch_id)``.

    The common shape of the ingestion jobs: a batch transform (parse,
    validate, enrich) followed by a table writer. A sink error stops the query.
    """
    return start_foreach_batch(stream, lambda batch, batch_id: sink(transform(batch), batch_id), checkpoint, trigger)
