"""Streaming jobs over the placement feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from cubbyhouse.jobs.placements import (
    PLACEMENTS,
    children_changed_since,
    merge_placements,
)
from cubbyhouse.operators.days import DateRange
from cubbyhouse.operators.relational import (
    compute_changes,
    consolidate_changes,
    union_by_name,
)
from cubbyhouse.plans.placements import build_placement_timelines
from cubbyhouse.sources.scratch import materialize
from cubbyhouse.sources.tables import VersionedTable
from cubbyhouse.sources.warehouse import Warehouse
from cubbyhouse.streaming.sinks import start_foreach_batch

GROUP_HEADCOUNTS = "group_headcounts"
CHILD_PLACEMENTS = "child_placements"


def start_placements_stream(
    placements: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the placements table. An older version never overwrites a newer one."""
    return start_foreach_batch(
        placements,
        lambda batch_df: merge_placements(batch_df, warehouse),
        warehouse,
        PLACEMENTS,
        every,
    )


def start_group_headcounts_stream(
    placements: DataFrame, warehouse: Warehouse, day: date, every: str | None = None
) -> StreamingQuery:
    """Merge placements like ``start_placements_stream``, and also maintain each group's headcount on ``day``."""

    def process_batch(batch_df: DataFrame) -> None:
        merge_placements(batch_df, warehouse)
        update_group_headcounts(warehouse, day)

    return start_foreach_batch(
        placements, process_batch, warehouse, GROUP_HEADCOUNTS, every
    )


def update_group_headcounts(warehouse: Warehouse, day: date) -> None:
    """Incrementally update the headcounts from the placements table. Empty groups have no row.

    Only children whose placements changed are recounted: their old contribution is subtracted and their
    new one is added. Only the pages for those children and their groups are read. The counts are
    committed together with the placements version they reflect, so each change is applied exactly
    once. Changing ``day`` triggers a full recompute.
    """
    child_placements = _sync_placements_by_child(warehouse)
    headcounts = warehouse.table(GROUP_HEADCOUNTS)
    markers = headcounts.commit().marks
    processed_version = warehouse.as_of(markers).versions.get(CHILD_PLACEMENTS)
    target_markers = {"day": day.isoformat()} | warehouse.version_marks(
        [CHILD_PLACEMENTS]
    )
    if markers == target_markers:
        return
    if processed_version and markers["day"] == target_markers["day"]:
        before, after = children_changed_since(child_placements, processed_version)
        deltas = materialize(
            _sum_deltas_by_group(
                [
                    _get_headcount_deltas(before, day, -1),
                    _get_headcount_deltas(after, day, 1),
                ]
            )
        )
        old_counts = headcounts.look_up(deltas.select("group_id"))
        headcounts.apply(
            compute_changes(old_counts, _sum_deltas_by_group([old_counts, deltas])),
            ["group_id"],
            **target_markers,
        )
    else:
        headcounts.sync(
            _sum_deltas_by_group(
                [_get_headcount_deltas(child_placements.read(), day, 1)]
            ),
            ["group_id"],
            **target_markers,
        )


def _sync_placements_by_child(warehouse: Warehouse) -> VersionedTable:
    """Incrementally sync and return a replica of the placements table that is clustered by child."""
    placements = warehouse.table(PLACEMENTS)
    replica = warehouse.table(CHILD_PLACEMENTS)
    keys = ("child_id", "placement_id")
    markers = warehouse.version_marks([PLACEMENTS])
    if not replica.exists():
        replica.sync(placements.read(), keys, **markers)
    elif replica.commit().marks != markers:
        synced_version = warehouse.as_of(replica.commit().marks).versions[PLACEMENTS]
        replica.apply(
            consolidate_changes(placements.changes_since(synced_version)),
            keys,
            **markers,
        )
    return replica


def _sum_deltas_by_group(delta_dfs: list[DataFrame]) -> DataFrame:
    return (
        union_by_name(delta_dfs)
        .groupBy("group_id")
        .agg(F.sum("attending").alias("attending"))
        .filter("attending != 0")
    )


def _get_headcount_deltas(placements: DataFrame, day: date, sign: int) -> DataFrame:
    return (
        DateRange(day, day)
        .clip(build_placement_timelines(placements))
        .select("group_id", lit(sign).alias("attending"))
    )
