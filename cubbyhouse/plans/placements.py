"""Convert the raw placement, group and move request feeds into intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cubbyhouse.operators.days import END, START
from cubbyhouse.operators.relational import get_latest_per_key
from cubbyhouse.operators.temporal_joins import as_of_join
from cubbyhouse.operators.timelines import build_scd2_timeline
from cubbyhouse.settings import DEFAULT_DATES, ReportDates
from cubbyhouse.sources.feeds import read_feed

# A placement's latest version is the row with the highest values in these columns.
PLACEMENT_VERSION_COLUMNS = ("updated_at", "extracted_on")
GROUP_ATTRIBUTES = ("age_cat_id", "work_type_id", "max_count")


def current_placements(feed: DataFrame) -> DataFrame:
    """Return the latest version of each placement, regardless of late or duplicate deliveries."""
    return get_latest_per_key(feed, ["placement_id"], PLACEMENT_VERSION_COLUMNS)


def build_placement_timelines(placements: DataFrame) -> DataFrame:
    """Build one timeline per child from the latest placement versions.

    The source often leaves a placement open after the child moves, so each placement is truncated
    at the start of the child's next one. ``cut_short`` flags the truncated rows.
    """
    intervals = placements.filter("start_date IS NOT NULL").select(
        "placement_id",
        "child_id",
        "group_id",
        col("start_date").alias(START),
        col("end_date").alias(END),
    )
    return build_scd2_timeline(
        intervals, ["child_id"], "placement_id", cut_flag="cut_short"
    )


def build_group_timelines(group_history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 timeline per group. Gaps are periods when the group was inactive."""
    versions = group_history.select(
        "version_id", "group_id", "unit_id", START, END, *GROUP_ATTRIBUTES
    )
    return build_scd2_timeline(versions, ["group_id"], "version_id")


def move_requests(movements: DataFrame) -> DataFrame:
    """Return one interval per group change request that was open for at least one day."""
    requests = movements.select(
        "movement_id",
        "child_id",
        "from_group_id",
        "to_group_id",
        col("request_date").alias(START),
        col("close_date").alias(END),
    )
    return requests.filter(
        f"{START} IS NOT NULL AND ({END} IS NULL OR {START} < {END})"
    ).distinct()


def placement_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Return each child's placements as non-overlapping intervals."""
    return build_placement_timelines(
        current_placements(read_feed(spark, source, "placements"))
    )


def placement_group_as_of(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Join each placement to its group's version as of the placement start date."""
    placements = current_placements(read_feed(spark, source, "placements"))
    group_versions = build_group_timelines(read_feed(spark, source, "group_history"))
    placement_starts = placements.select("placement_id", "group_id", "start_date")
    return as_of_join(
        placement_starts, group_versions, ["group_id"], "start_date", dates.history
    )
