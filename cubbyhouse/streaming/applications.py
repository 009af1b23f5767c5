"""Streaming jobs over the application status log.

To detect duplicates however late they arrive, the aggregating streams keep every counted status event
in state. For a large register, use the RocksDB state store, as ``session.build_session`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from cubbyhouse.functions.periods import week_start
from cubbyhouse.operators.relational import (
    compute_changes,
    join_null_safe,
    union_by_name,
)
from cubbyhouse.plans.applications import (
    STATUS_ORDER,
    clean_application_headers,
    is_open,
)
from cubbyhouse.sources.scratch import materialize
from cubbyhouse.sources.warehouse import Warehouse
from cubbyhouse.streaming.sinks import start_foreach_batch, start_upsert_stream

APPLICATION_STATES = "application_states"
WEEKLY_REFERRALS = "weekly_referrals"
REFERRAL_NOTICES = "referral_notices"
NOTICE_HEADERS = "notice_headers"
UNMATCHED_REFERRALS = "unmatched_referrals"


def start_application_states_stream(
    statuses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each application's latest status, first status date, and event and referral counts."""
    states = (
        _deduplicate_status_events(statuses)
        .groupBy("application_id")
        .agg(
            F.max(struct(*STATUS_ORDER, "status")).alias("latest"),
            F.min("status_date").alias("first_date"),
            count("*").alias("event_cnt"),
            count_if(col("status") == "referred").alias("referral_cnt"),
        )
        .select(
            "application_id",
            "latest.status",
            "latest.status_date",
            "latest.seq",
            is_open(col("latest.status")).alias("is_open"),
            "first_date",
            "event_cnt",
            "referral_cnt",
        )
    )
    return start_upsert_stream(
        states, ["application_id"], warehouse, APPLICATION_STATES, every
    )


def start_weekly_referrals_stream(
    statuses: DataFrame,
    kindergartens: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain weekly referral and enrolment counts per municipality. Late rows count in their event week."""
    municipalities = kindergartens.selectExpr("unit_id", "mo_id AS moID")
    counts = (
        _deduplicate_status_events(
            statuses.filter("status IN ('referred', 'enrolled')")
        )
        .join(municipalities, "unit_id", "left")
        .groupBy(week_start(col("status_date")).alias("week_start"), "moID")
        .agg(
            count_if(col("status") == "referred").alias("referral_cnt"),
            count_if(col("status") == "enrolled").alias("enrolment_cnt"),
        )
    )
    return start_upsert_stream(
        counts, ["week_start", "moID"], warehouse, WEEKLY_REFERRALS, every
    )


def start_referral_notices_stream(
    applications: DataFrame,
    statuses: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append one notice per referral as soon as both it and its application have arrived, in either order.

    Headers and unmatched referrals are buffered in tables rather than in streaming state. A referral is
    therefore retained only until it is matched, and each micro-batch runs a batch join, which can split
    skewed keys. A micro-batch reads only the pages of those tables that cover its application IDs.
    """
    headers = clean_application_headers(applications).select(
        "application_id", "child_id", "create_date"
    )
    referrals = statuses.filter("status = 'referred'").select(
        "application_id", "seq", "unit_id", "status_date"
    )
    events = union_by_name(
        [
            headers.withColumn("is_header", lit(True)),
            referrals.withColumn("is_header", lit(False)),
        ]
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df.distinct())
        new_headers = batch_df.filter("is_header")
        new_referrals = batch_df.filter("NOT is_header")
        _match_referrals(
            new_headers.select(*headers.columns),
            new_referrals.select(*referrals.columns),
            warehouse,
        )

    return start_foreach_batch(
        events, process_batch, warehouse, REFERRAL_NOTICES, every
    )


def read_referral_notices(warehouse: Warehouse) -> DataFrame:
    """Read the notices written by all completed micro-batches."""
    return warehouse.table(REFERRAL_NOTICES).read()


def _match_referrals(
    new_headers: DataFrame, new_referrals: DataFrame, warehouse: Warehouse
) -> None:
    """Join referrals to application headers, upsert a notice for each match and buffer the rest.

    A referral leaves the unmatched table only after its notice is stored, so every step is safe to retry.
    """
    headers, unmatched, notices = map(
        warehouse.table, (NOTICE_HEADERS, UNMATCHED_REFERRALS, REFERRAL_NOTICES)
    )
    event_keys = ["application_id", "seq"]
    application_ids = union_by_name([new_headers, new_referrals]).select(
        "application_id"
    )
    headers.upsert(new_headers, ["application_id"])
    pending = (
        materialize(unmatched.look_up(application_ids))
        if unmatched.exists()
        else new_referrals.limit(0)
    )
    referrals = new_referrals.unionByName(pending).distinct()
    matched_headers = headers.look_up(referrals.select("application_id")).withColumn(
        "matched", lit(True)
    )
    if notices.exists():
        referrals = referrals.join(
            notices.look_up(referrals.select(*event_keys)), event_keys, "left_anti"
        )
    joined = materialize(
        join_null_safe(referrals, matched_headers, ["application_id"], "left")
    )
    date_exprs = [
        "status_date AS referral_date",
        "datediff(status_date, create_date) AS waited_days",
    ]
    notices.upsert(
        joined.filter("matched").selectExpr(
            *event_keys, "child_id", "unit_id", *date_exprs
        ),
        event_keys,
    )
    unmatched.apply(
        compute_changes(
            pending, joined.filter("matched IS NULL").select(*new_referrals.columns)
        ),
        event_keys,
    )


def _deduplicate_status_events(statuses: DataFrame) -> DataFrame:
    return statuses.drop("recorded_at", "remark").dropDuplicates(
        ["application_id", "seq"]
    )
