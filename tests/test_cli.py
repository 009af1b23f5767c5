"""Tests that the CLI dispatches to jobs with the correct arguments."""

from datetime import date

import pytest

from cubbyhouse.catalog import QUERIES
from cubbyhouse.cli import main
from cubbyhouse.definitions import build_definition_sql
from tests.odd_register import generate_edge_case_feeds
from tests.support import assert_matches_sql, write_feed


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_unknown_query_is_rejected():
    with pytest.raises(SystemExit):
        main(["run", "nothing", "--source", "anywhere"])


@pytest.mark.parametrize(("name", "option"), [("localized_export", "--target")])
def test_job_requires_output_location(capsys, name, option):
    with pytest.raises(SystemExit):
        main(["run", name, "--source", "anywhere"])
    assert f"{name} needs {option}" in capsys.readouterr().err


def test_missing_feed_or_warehouse_is_reported(spark, tmp_path):
    with pytest.raises(SystemExit, match="has no feed placements"):
        main(["run", "placement_intervals", "--source", str(tmp_path)], spark)
    with pytest.raises(SystemExit, match="has not been loaded"):
        main(["report", "--warehouse", str(tmp_path)], spark)


def test_run_passes_dates_and_warehouse(spark, odd_source, warehouse, tmp_path, capsys):
    common_args = [
        "--source",
        odd_source,
        "--warehouse",
        warehouse.path,
        "--first-day",
        "2021-07-01",
    ]
    main(
        [
            "run",
            "unit_capacity",
            *common_args,
            "--load-date",
            "2021-07-02",
            "--output",
            f"{tmp_path}/out",
        ],
        spark,
    )
    assert {row.date for row in spark.read.parquet(f"{tmp_path}/out").collect()} == {
        date(2021, 7, 1),
        date(2021, 7, 2),
    }
    main(
        ["catch-up", "unit_capacity", *common_args, "--load-date", "2021-08-01"], spark
    )
    assert capsys.readouterr().out == "added 30 days to unit_capacity\n"


def test_merge_populates_empty_warehouse(spark, odd_source, warehouse):
    main(["merge", "--source", odd_source, "--warehouse", warehouse.path], spark)
    assert_matches_sql(
        warehouse.table("placements").read(),
        odd_source,
        build_definition_sql("current_placements"),
    )


def test_follow_ingests_feed_directory(spark, odd_source, warehouse, tmp_path):
    write_feed(
        tmp_path / "placements.parquet" / "night.parquet",
        "placements",
        generate_edge_case_feeds(seed=1)["placements"],
    )
    main(
        [
            "follow",
            "placements",
            "--source",
            str(tmp_path),
            "--warehouse",
            warehouse.path,
        ],
        spark,
    )
    assert_matches_sql(
        warehouse.table("placements").read(),
        odd_source,
        build_definition_sql("current_placements"),
    )
