"""Validate estimates and models against exact counts, a sequential reference run or held-out data."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from cubbyhouse.analysis.queue import approx_waiting_children, place_allocation
from cubbyhouse.definitions import build_definition_sql
from cubbyhouse.models.acceptance import referral_acceptance_model
from cubbyhouse.models.queue_forecast import queue_forecast
from cubbyhouse.models.wait_time import wait_time_model
from cubbyhouse.sources.feeds import FEED_SCHEMAS
from tests.support import assert_matches_sql, to_multiset, run_sql

CUTOFF = "DATE '2019-12-31'"


def make_source_with_status_cutoff(source, make_source, cutoff_date):
    feeds = {
        name: pq.read_table(f"{source}/{name}.parquet").to_pylist()
        for name in FEED_SCHEMAS
    }
    statuses_before_cutoff = [
        row for row in feeds["application_statuses"] if row["status_date"] < cutoff_date
    ]
    return make_source(**{**feeds, "application_statuses": statuses_before_cutoff})


def test_distinct_children_are_estimated_within_five_percent(spark, larger_source):
    exact_counts = {
        row[:3]: row[3]
        for row in to_multiset(
            run_sql(larger_source, build_definition_sql("distinct_waiting_children"))
        )
    }
    approx_counts = {
        row[:3]: row[3]
        for row in approx_waiting_children(spark, larger_source).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_wait_time_model_halves_mae_of_median_baseline(spark, larger_source):
    waits_sql = build_definition_sql("first_referrals")
    predictions_df = wait_time_model(spark, larger_source)
    holdout_filter = f"coalesce(first_referral >= {CUTOFF}, true)"
    expected_sql = f"SELECT application_id, wait_days AS actual_days FROM ({waits_sql}) WHERE {holdout_filter}"
    assert_matches_sql(
        predictions_df.drop("predicted_days"), larger_source, expected_sql
    )

    median = run_sql(
        larger_source,
        f"SELECT median(wait_days) FROM ({waits_sql}) WHERE NOT {holdout_filter}",
    )[0][0].as_py()
    labeled_pdf = predictions_df.toPandas().dropna(subset="actual_days")
    assert (labeled_pdf.actual_days - labeled_pdf.predicted_days).abs().mean() <= (
        labeled_pdf.actual_days - median
    ).abs().mean() / 2


def test_future_statuses_do_not_leak_into_wait_predictions(
    spark, sample_source, make_source
):
    truncated_source = make_source_with_status_cutoff(
        sample_source, make_source, date(2019, 12, 31)
    )
    truncated_predictions, full_predictions = (
        dict(wait_time_model(spark, s).drop("actual_days").collect())
        for s in (truncated_source, sample_source)
    )
    assert full_predictions == pytest.approx(truncated_predictions)


def test_acceptance_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, larger_source
):
    scored_df = referral_acceptance_model(spark, larger_source)
    outcomes_sql = build_definition_sql("referral_outcomes")
    expected_sql = f"SELECT application_id, seq, accepted FROM ({outcomes_sql}) WHERE referral_date >= {CUTOFF}"
    assert_matches_sql(scored_df.drop("p_accept"), larger_source, expected_sql)

    labeled_pdf = scored_df.toPandas().dropna(subset="accepted")
    accepted = labeled_pdf.accepted.astype(bool)
    mann_whitney_u = (
        labeled_pdf.p_accept.rank()[accepted].sum()
        - accepted.sum() * (accepted.sum() + 1) / 2
    )
    assert mann_whitney_u / (accepted.sum() * (~accepted).sum()) >= 0.70
    assert labeled_pdf.p_accept.mean() == pytest.approx(accepted.mean(), abs=0.08)


def test_forecast_beats_naive_and_seasonal_naive_baselines(spark, larger_source):
    counts_sql = f"SELECT unit_id, date, count(*) FROM ({build_definition_sql('waiting_days')}) WHERE is_month_start GROUP BY ALL"
    series = Counter(
        {
            row[:2]: row[2]
            for row in to_multiset(run_sql(larger_source, counts_sql))
            if row[0] is not None
        }
    )
    forecast_origin = date(2020, 7, 1)
    rows = queue_forecast(spark, larger_source).collect()
    assert Counter(row.unit_id for row in rows) == {
        unit_id: 12 for unit_id, month in series if month <= forecast_origin
    }
    assert all(row.actual == series[row.unit_id, row.date] for row in rows)

    def sum_absolute_errors(predict):
        return sum(abs(row.actual - predict(row)) for row in rows)

    model_error = sum_absolute_errors(lambda row: row.forecast)
    assert model_error < sum_absolute_errors(
        lambda row: series[row.unit_id, row.date.replace(year=row.date.year - 1)]
    )
    assert model_error < sum_absolute_errors(
        lambda row: series[row.unit_id, forecast_origin]
    )


def test_future_values_do_not_leak_into_forecast(spark, sample_source, make_source):
    truncated_source = make_source_with_status_cutoff(
        sample_source, make_source, date(2020, 7, 2)
    )
    truncated_forecast, full_forecast = (
        {row[:2]: row[3] for row in to_multiset(queue_forecast(spark, s))}
        for s in (truncated_source, sample_source)
    )
    assert full_forecast == pytest.approx(truncated_forecast)


@pytest.mark.parametrize(
    ("model", "valid"),
    [
        (wait_time_model, "predicted_days BETWEEN 0 AND 1e9"),
        (referral_acceptance_model, "p_accept BETWEEN 0 AND 1"),
        (queue_forecast, "forecast BETWEEN 0 AND 1e9"),
    ],
)
def test_models_handle_edge_cases_and_empty_input(
    spark, odd_source, make_source, model, valid
):
    predictions_df = model(spark, odd_source)
    assert 0 < predictions_df.where(valid).count() == predictions_df.count()
    assert model(spark, make_source()).isEmpty()
