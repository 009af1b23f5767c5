"""Checkpointed streaming sinks that can be stopped at any point and resumed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cubbyhouse.sources.scratch import materialize, temporary_stages
from cubbyhouse.sources.warehouse import Warehouse


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    """Start the query for table ``name``, triggered at the interval ``every`` (e.g. ``5 minutes``) or ``availableNow``."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", f"{warehouse.path}/_streams/{name}"
    ).start()


def start_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame], object],
    warehouse: Warehouse,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_fn``, which must be idempotent to handle replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(warehouse.spark):
            batch_fn(batch_df)

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        warehouse,
        name,
        every,
    )


def start_upsert_stream(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    warehouse: Warehouse,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into the table ``name``.

    Each micro-batch contains the new values of the changed keys rather than increments, so a batch
    replayed after a restart writes the same rows again and nothing is double-counted.
    """
    table = warehouse.table(name)
    return start_foreach_batch(
        aggregate_df,
        lambda updates: table.upsert(materialize(updates), keys),
        warehouse,
        name,
        every,
    )
