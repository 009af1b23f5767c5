"""Test that streaming queries produce the same tables regardless of batching, duplicates or restarts."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from cubbyhouse.definitions import build_definition_sql
from cubbyhouse.sources.feeds import read_feed, stream_feed
from cubbyhouse.streaming import applications, placements
from tests.odd_register import generate_edge_case_feeds
from tests.support import (
    assert_matches_sql,
    to_multiset,
    day,
    stopped_before_commit,
    write_feed,
)

FEEDS = generate_edge_case_feeds(seed=1)
# Add referrals whose application never arrives, so every micro-batch has unmatched rows to buffer.
FEEDS["application_statuses"] += [
    FEEDS["application_statuses"][0]
    | dict(application_id=999, seq=seq, status="referred", status_date=day(seq))
    for seq in range(20)
]
STATUS_EVENTS = list(
    {
        (row["application_id"], row["seq"]): row
        for row in FEEDS["application_statuses"]
    }.values()
)


class FeedSimulator:
    """Deliver a feed as three files with out-of-order rows, some duplicated across files."""

    def __init__(self, spark, base_dir, name):
        self.folder, self.name = base_dir / name, name
        rows = Random(2).sample(FEEDS[name], len(FEEDS[name]))
        self.pending = [rows[0::3], rows[1::3] + rows[:20], rows[2::3] + rows[:20]]
        self.deliver()
        self.stream = stream_feed(spark, str(self.folder), name, files_per_batch=1)

    def deliver(self):
        write_feed(
            self.folder / f"{len(self.pending)}.parquet", self.name, self.pending.pop()
        )


def run_with_restart(feed, start_query, table):
    start_query().awaitTermination()
    feed.deliver()
    with stopped_before_commit(table):
        start_query().awaitTermination()
    feed.deliver()
    start_query().awaitTermination()


def test_group_headcounts(spark, tmp_path, warehouse, odd_source):
    def build_headcounts_sql(as_of):
        attending_sql = build_definition_sql("attending_days")
        return f"SELECT group_id, count(*) AS attending FROM ({attending_sql}) WHERE date = '{as_of}' GROUP BY ALL"

    feed = FeedSimulator(spark, tmp_path, "placements")
    table = placements.GROUP_HEADCOUNTS
    run_with_restart(
        feed,
        lambda: placements.start_group_headcounts_stream(
            feed.stream, warehouse, day(1)
        ),
        table,
    )
    assert_matches_sql(
        warehouse.table(table).read(), odd_source, build_headcounts_sql(day(1))
    )
    placements.update_group_headcounts(warehouse, day(390))
    assert_matches_sql(
        warehouse.table(table).read(), odd_source, build_headcounts_sql(day(390))
    )


def test_application_states(spark, tmp_path, warehouse):
    feed = FeedSimulator(spark, tmp_path, "application_statuses")
    table = applications.APPLICATION_STATES
    run_with_restart(
        feed,
        lambda: applications.start_application_states_stream(feed.stream, warehouse),
        table,
    )

    events_by_application = defaultdict(list)
    for event in STATUS_EVENTS:
        events_by_application[event["application_id"]].append(
            (event["status_date"], event["seq"], event["status"])
        )
    expected = Counter()
    for application_id, events in events_by_application.items():
        last_date, seq, status = max(events)
        is_open = status in ("registered", "queued", "referred")
        referral_count = sum(e[2] == "referred" for e in events)
        expected[
            application_id,
            status,
            last_date,
            seq,
            is_open,
            min(events)[0],
            len(events),
            referral_count,
        ] += 1
    assert to_multiset(warehouse.table(table).read()) == expected


def test_weekly_referrals(spark, tmp_path, warehouse, odd_source):
    feed = FeedSimulator(spark, tmp_path, "application_statuses")
    table = applications.WEEKLY_REFERRALS
    units = read_feed(spark, odd_source, "kindergartens")
    run_with_restart(
        feed,
        lambda: applications.start_weekly_referrals_stream(
            feed.stream, units, warehouse
        ),
        table,
    )

    municipality_by_unit = {
        row["unit_id"]: row["mo_id"] for row in FEEDS["kindergartens"]
    }
    weekly_counts = defaultdict(Counter)
    for event in STATUS_EVENTS:
        if event["status"] in ("referred", "enrolled"):
            week_start = event["status_date"] - timedelta(
                days=event["status_date"].weekday()
            )
            weekly_counts[week_start, municipality_by_unit.get(event["unit_id"])][
                event["status"]
            ] += 1
    expected = Counter(
        (*key, counts["referred"], counts["enrolled"])
        for key, counts in weekly_counts.items()
    )
    assert to_multiset(warehouse.table(table).read()) == expected


@pytest.mark.parametrize(
    ("first", "stopped_at"),
    [
        ("applications", applications.UNMATCHED_REFERRALS),
        ("application_statuses", applications.REFERRAL_NOTICES),
    ],
)
def test_referral_notices(spark, tmp_path, warehouse, first, stopped_at):
    application_feed, status_feed = (
        FeedSimulator(spark, tmp_path, name)
        for name in ("applications", "application_statuses")
    )
    for feed in sorted(
        [application_feed, status_feed], key=lambda feed: feed.name != first
    ):
        feed.deliver()
        feed.deliver()
        with stopped_before_commit(stopped_at):
            applications.start_referral_notices_stream(
                application_feed.stream, status_feed.stream, warehouse
            ).awaitTermination()
        applications.start_referral_notices_stream(
            application_feed.stream, status_feed.stream, warehouse
        ).awaitTermination()

    applications_by_id = {row["application_id"]: row for row in FEEDS["applications"]}
    expected = Counter()
    for event in STATUS_EVENTS:
        application = applications_by_id.get(event["application_id"])
        if application and event["status"] == "referred":
            referral_date = event["status_date"]
            wait_days = (event["status_date"] - application["created_at"].date()).days
            expected[
                event["application_id"],
                event["seq"],
                application["child_id"],
                event["unit_id"],
                referral_date,
                wait_days,
            ] += 1
    assert to_multiset(applications.read_referral_notices(warehouse)) == expected


@pytest.mark.parametrize(
    ("status", "error"),
    [("1 AS other", "status is missing"), ("1 AS status", "TYPE_MISMATCH")],
)
def test_schema_mismatch_fails_running_stream(
    spark, tmp_path, warehouse, odd_source, status, error
):
    feed = FeedSimulator(spark, tmp_path, "application_statuses")
    units = read_feed(spark, odd_source, "kindergartens")
    query = applications.start_weekly_referrals_stream(
        feed.stream, units, warehouse, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        last_good_commit = warehouse.table(applications.WEEKLY_REFERRALS).commit()
        invalid_df = (
            read_feed(spark, odd_source, feed.name)
            .drop("status")
            .selectExpr("*", status)
        )
        invalid_df.write.parquet(str(feed.folder), "append")
        with pytest.raises(Exception, match=error):
            query.awaitTermination(120)
    finally:
        query.stop()
    assert warehouse.table(applications.WEEKLY_REFERRALS).commit() == last_good_commit
