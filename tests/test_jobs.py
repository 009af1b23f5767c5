"""Test the warehouse jobs with reruns, failures and late-arriving data."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from cubbyhouse.jobs.export import localized_export
from cubbyhouse.jobs.reconciliation import report_reconciliation
from cubbyhouse.jobs.restate import restate_attendance
from cubbyhouse.jobs.validation import QUARANTINE, feed_validation
from cubbyhouse.plans.register import Register
from cubbyhouse.settings import DEFAULT_DATES
from cubbyhouse.sources.feeds import FEED_SCHEMAS
from cubbyhouse.sources.schemas import SchemaError
from tests.support import to_multiset, day, write_feed


def make_placement(placement_id, hour, **overrides):
    row = dict(
        placement_id=placement_id,
        child_id=placement_id,
        group_id=1,
        start_date=day(1),
        end_date=None,
    )
    return {
        **row,
        "updated_at": datetime(2020, 3, 8, hour, 30),
        "extracted_on": day(1),
        **overrides,
    }


def feed(spark, *rows):
    return spark.createDataFrame(list(rows), FEED_SCHEMAS["placements"])


@pytest.mark.parametrize("job", [feed_validation])
def test_missing_column_in_later_file_fails_job_before_write(
    spark, tmp_path, warehouse, job
):
    for name in FEED_SCHEMAS.keys() - {"placements"}:
        write_feed(tmp_path / f"{name}.parquet", name, [])
    write_feed(
        tmp_path / "placements.parquet" / "0.parquet",
        "placements",
        [make_placement(1, 1)],
    )
    feed(spark, make_placement(2, 1)).drop("end_date").write.parquet(
        f"{tmp_path}/placements.parquet", "append"
    )
    with pytest.raises(SchemaError, match="end_date is missing"):
        job(spark, str(tmp_path), warehouse.path)
    assert not Path(warehouse.path).exists()


def test_restatement_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, make_source, warehouse
):
    register = Register(spark, make_source())
    table = warehouse.dated("attendance_by_age")
    restate_attendance(
        feed(spark, make_placement(1, 1, end_date=date(2020, 10, 1))),
        register,
        warehouse,
    )
    july, august, _ = table.commit().parts

    diff_df = restate_attendance(
        feed(spark, make_placement(1, 2, end_date=date(2020, 8, 31))),
        register,
        warehouse,
    )
    assert to_multiset(diff_df.select("old_cnt", "new_cnt")) == Counter({(1, 0): 31})
    unchanged, rewritten = table.commit().parts
    assert unchanged == july
    assert rewritten != august and rewritten.endswith("2020-08-01")


def test_restatement_adds_no_dates_after_last_complete_day(
    spark, make_source, warehouse
):
    source = make_source()
    earlier_register = Register(spark, source, replace(DEFAULT_DATES, load_date=day(2)))
    restate_attendance(feed(spark, make_placement(1, 1)), earlier_register, warehouse)
    diff_df = restate_attendance(
        feed(spark, make_placement(2, 1)), Register(spark, source), warehouse
    )
    assert to_multiset(diff_df.select("date", "old_cnt", "new_cnt")) == Counter(
        [(day(1), 1, 2), (day(2), 1, 2)]
    )


def test_invalid_rows_are_quarantined(spark, make_source, warehouse):
    privilege = dict(application_id=9, privilege_id=1)
    feed_validation(
        spark, make_source(application_privileges=[privilege] * 3), warehouse.path
    )
    quarantined = sorted(warehouse.table(QUARANTINE).read().collect())
    assert [
        (row.feed, row.rule, json.loads(row.record), row.occurrences)
        for row in quarantined
    ] == [
        ("application_privileges", "no_application", privilege, 3),
        ("application_privileges", "repeat", privilege, 2),
    ]


def test_export_writes_utf8_csv_with_header(spark, make_source, tmp_path):
    localized_export(
        spark,
        make_source(placements=[make_placement(1, 2, end_date=day(1097))]),
        f"{tmp_path}/text",
    )
    (file,) = Path(tmp_path, "text").glob("*.csv")
    assert file.read_text(encoding="utf-8").splitlines() == [
        "placement_id;start_text;weekday;updated_text;time_text;days_text;fee_text",
        "1;2020-07-01;Ср;08.03.2020 2:30:00;2:30:00;1 096;95 735,60р.",
    ]
