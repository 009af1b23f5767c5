"""Allocate limited capacity in rank order without processing applicants sequentially."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cubbyhouse.operators.ordering import (
    SLICE_COLUMN,
    assign_range_slices,
    running_sums,
)
from cubbyhouse.operators.relational import join_null_safe, coalesce_zero, union_by_name
from cubbyhouse.sources.scratch import materialize


def allocate(
    choices: DataFrame,
    applicant_col: str,
    place_col: str,
    preference_col: str,
    rank_col: str,
    capacity_col: str,
) -> DataFrame:
    """Return the accepted rows of ``choices``, at most one per applicant, without ``capacity_col``.

    The result is the same as if each applicant, in ascending rank order, took the place with their
    lowest preference number that still had capacity. Ranks must be unique across applicants.

    Uses deferred acceptance (Gale and Shapley, 1962), which gives exactly that result when all places
    share one ranking. Each applicant proposes to their best remaining place, and a choice is rejected
    once better-ranked proposals fill that place. A proposal is final if the place also has capacity for
    every better-ranked applicant that still lists it. Finalized applicants and the capacity they use are
    removed, so each iteration reads only pending choices. The loop ends when no proposal is rejected.
    """
    pending = assign_range_slices(
        choices.filter(col(capacity_col) > 0), [place_col, rank_col]
    )
    accepted = []
    is_proposal = col("_asks") == 1
    capacity = col(capacity_col)
    is_rejected = col("_asking") - col("_asks") >= capacity
    while True:
        top_preferences = pending.groupBy(applicant_col).agg(
            F.min(preference_col).alias("_best")
        )
        proposal_flag = (col(preference_col) == col("_best")).cast("int")
        flagged = join_null_safe(pending, top_preferences, [applicant_col]).withColumn(
            "_asks", proposal_flag
        )
        queues = materialize(
            running_sums(
                flagged,
                [place_col],
                [rank_col],
                {"_listing": lit(1), "_asking": col("_asks")},
            )
        )
        if queues.filter(is_proposal & is_rejected).isEmpty():
            return (
                union_by_name([*accepted, queues.filter(is_proposal)])
                .select(*choices.columns)
                .drop(capacity_col)
            )

        finalized = queues.filter(is_proposal & (col("_listing") <= capacity))
        accepted.append(finalized)
        used_capacity = finalized.groupBy(place_col).agg(count("*").alias("_taken"))
        remaining = join_null_safe(
            queues.filter(~is_rejected),
            finalized.select(applicant_col),
            [applicant_col],
            "left_anti",
        )
        updated = join_null_safe(
            remaining, used_capacity, [place_col], "left"
        ).withColumn(capacity_col, capacity - coalesce_zero("_taken"))
        pending = materialize(updated.select(*choices.columns, SLICE_COLUMN))
