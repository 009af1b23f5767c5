"""Test planning, data quality and revision queries on the village dataset against hand-computed results."""

from collections import Counter

from cubbyhouse.analysis.attendance import attendance_flow_balance
from cubbyhouse.analysis.planning import group_change_demand, intake_outlook
from cubbyhouse.analysis.referrals import referral_chances
from cubbyhouse.analysis.revisions import queue_as_reported
from cubbyhouse.analysis.upkeep import (
    enrolment_placement_audit,
    stale_applications,
    status_entry_lag,
)
from cubbyhouse.models.wait_time import wait_time_model
from cubbyhouse.plans.register import Register
from cubbyhouse.settings import ReportDates
from tests.support import to_multiset
from tests.village import on, make_sample_feeds


def test_second_referral_is_not_stale(spark, village_source):
    assert to_multiset(
        stale_applications(spark, village_source).select(
            "child_id", "status_since", "reason"
        )
    ) == Counter(
        [
            (1, on("01-01"), "has_first_choice"),
            (3, on("04-01"), "too_old"),
            (5, on("05-01"), "unanswered_referral"),
        ]
    )


def test_group_with_unknown_capacity_is_not_reported_as_full(spark, village_source):
    assert to_multiset(group_change_demand(spark, village_source)) == Counter(
        [
            *[(on(day), 10, 0, 1, 0, 0) for day in ("07-31", "08-01")],
            *[(on(day), 11, 1, 0, 2, 1) for day in ("07-31", "08-01")],
            (on("08-01"), 20, 0, 1, None, None),
            (on("08-01"), 21, 1, 0, None, None),
        ]
    )


def test_shortfall_excludes_children_in_groups_with_unknown_capacity(
    spark, village_source
):
    north, south = (
        row.asDict()
        for row in intake_outlook(spark, village_source).sort("moID").collect()
    )
    defaults = dict(
        intake_date=on("09-01"),
        places=0,
        staying=0,
        leaving=0,
        unsized_groups=0,
        staying_unsized=0,
    )
    assert north == defaults | dict(moID=1, places=3, leaving=1, due=2, shortfall=0)
    assert south == defaults | dict(
        moID=2, staying=1, due=1, unsized_groups=2, staying_unsized=1, shortfall=1
    )


def test_referral_probability_includes_censored_waits(spark, village_source):
    assert to_multiset(referral_chances(spark, village_source)) == Counter(
        [(1, 0, 10, 4, 1, 0.25), (1, 0, 30, 3, 1, 0.5)]
    )


def test_late_status_entry_is_reported_in_its_entry_month(spark, village_source):
    lags_df = status_entry_lag(spark, village_source).selectExpr(
        "month(entry_month)", "status_cnt", "median_days"
    )
    assert to_multiset(lags_df) == Counter(
        [(1, 1, 0), (3, 2, 0), (4, 4, 0), (5, 1, 10), (6, 1, 0), (7, 2, 0)]
    )


def test_late_arriving_placement_revises_queue(spark, village_source):
    assert to_multiset(
        queue_as_reported(spark, village_source).filter("revision != 0")
    ) == Counter([(on("02-01"), 1, 1, 0, -1)])


def test_audit_flags_placement_without_enrolment(spark, village_source):
    audit_df = enrolment_placement_audit(spark, village_source).select(
        "child_id", "unit_id", "lag_days", "finding"
    )
    assert to_multiset(audit_df) == Counter(
        [(1, 1, None, "no_enrolment"), (2, 2, 1, "matched")]
    )


def test_flow_balance_distinguishes_transfers_from_admissions_and_group_changes(
    spark, make_source
):
    feeds = make_sample_feeds()
    first_placement = feeds["placements"][0]
    feeds["placements"] += [
        first_placement | dict(placement_id=3, group_id=11, start_date=on("02-15")),
        first_placement
        | dict(
            placement_id=4, group_id=20, start_date=on("04-10"), end_date=on("06-01")
        ),
    ]
    balance_df = attendance_flow_balance(spark, make_source(**feeds))
    assert balance_df.columns[2:] == [
        "opening",
        "admitted",
        "moved_in",
        "moved_out",
        "departed",
        "closing",
    ]
    assert to_multiset(balance_df) == Counter(
        [
            (on("01-01"), 1, 0, 1, 0, 0, 0, 1),
            *[(on(month), 1, 1, 0, 0, 0, 0, 1) for month in ("02-01", "03-01")],
            (on("04-01"), 1, 1, 0, 0, 1, 0, 0),
            (on("03-01"), 2, 0, 1, 0, 0, 0, 1),
            (on("04-01"), 2, 1, 0, 1, 0, 0, 2),
            (on("05-01"), 2, 2, 0, 0, 0, 1, 1),
            *[(on(month), 2, 1, 0, 0, 0, 0, 1) for month in ("06-01", "07-01")],
        ]
    )


def test_wait_time_model_trains_on_single_referral(spark, village_source):
    predictions_df = wait_time_model(
        spark, village_source, ReportDates(cutoff=on("04-20"))
    )
    assert to_multiset(predictions_df.select("predicted_days")) == Counter({(10,): 5})


def test_overriding_register_table_recomputes_downstream_tables(spark, village_source):
    register = Register(spark, village_source).sharing("attending")
    assert register.group_changes.count() == 2
    overridden = register.using(placements=register.placements.limit(0))
    assert (
        overridden.attending.count(),
        overridden.group_changes.count(),
        register.attending.count(),
    ) == (0, 0, 2)
