"""Test that models beat their baselines on a time-based holdout set without data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from funnelmill import Warehouse
from funnelmill.learning import deals, queries
from funnelmill.learning.forecast import COMPONENTS, forecast_bookings
from funnelmill.learning.store import StoredModel
from funnelmill.plans.plain_sql import render_sql
from funnelmill.sources.schemas import (
    CONTACTS,
    LIFECYCLE,
    OPPORTUNITIES,
    STAGE_HISTORY,
    TOUCHES,
)
from tests.comparing import assert_same_rows, connect_duckdb
from tests.deliveries import at, contact, deal


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


def join_with_sql_reference(
    result_df, source: str, join_key: str, query_name: str
) -> pd.DataFrame:
    """Join a result to a reference SQL query, asserting that their keys and splits match."""
    with connect_duckdb(source) as connection:
        expected = connection.sql(render_sql(query_name)).df()
    actual = result_df.toPandas()
    assert sorted(actual[join_key]) == sorted(expected[join_key])
    joined = actual.merge(expected, on=join_key)
    assert (joined.split == joined.wanted_split).all()
    return joined


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def test_conversion_model_beats_lead_score_auc_and_is_calibrated(
    spark, sample, tmp_path
):
    leads = join_with_sql_reference(
        queries.lead_conversion_model(spark, sample, str(tmp_path)),
        sample,
        "lead_id",
        "lead_splits",
    )
    assert (leads.converted == leads.outcome).all()
    test = leads[leads.split == "test"]
    assert area_under_roc(test.probability, test.outcome) > area_under_roc(
        test.peak, test.outcome
    )
    assert test.probability.mean() == pytest.approx(test.outcome.mean(), abs=0.04)
    assert StoredModel(spark, str(tmp_path)).notes()["mql_score"] == 50


def test_conversion_model_uses_all_event_types_and_ignores_anonymous_or_late_touches(
    spark, deliver
):
    created_at, leads = at("2025-06-01"), range(400)

    def touch(
        event_id: str, lead_id: str | None, event_type: str, event_time: str
    ) -> dict:
        row = {"event_id": event_id, "hs_contact_id": lead_id, "event_type": event_type}
        return row | {"event_at_utc": at(event_time)}

    def predict_probabilities(touches: list[dict]) -> list[float]:
        contacts = [contact(str(n), created_at=created_at) for n in leads]
        converted = {"lifecycle_stage": "Opportunity", "entered_at": created_at}
        lifecycle_rows = [{"hs_contact_id": str(n)} | converted for n in leads[::2]]
        source = deliver(
            {CONTACTS: contacts, LIFECYCLE: lifecycle_rows, TOUCHES: touches}
        ).source
        scored = queries.lead_conversion_model(spark, source).collect()
        return [
            row.probability for row in sorted(scored, key=lambda row: int(row.lead_id))
        ]

    first_week = [
        touch(f"own {n}", str(n), f"type {n % 40}", "2025-06-08") for n in leads
    ]
    anonymous = [
        touch(f"none {n}", None, f"other {n % 16}", "2025-06-02") for n in leads
    ]
    late = [
        touch(f"late {n}", str(n), f"type {n % 2}", "2025-06-08 00:00:01")
        for n in leads
    ]
    baseline = predict_probabilities(first_week)
    assert min(baseline[::2]) > 0.55 > 0.45 > max(baseline[1::2])
    assert predict_probabilities(first_week + anonymous + late) == pytest.approx(
        baseline, abs=1e-9
    )


def test_win_model_beats_base_rate(spark, large):
    scored = join_with_sql_reference(
        queries.deal_win_model(spark, large), large, "opp_id", "deal_outcome_splits"
    )
    train, test = (scored[scored.split == split] for split in ("train", "test"))

    def log_loss(probability):
        return -np.log(np.where(test.is_won, probability, 1 - probability)).mean()

    assert log_loss(test.win_probability) < 0.95 * log_loss(train.is_won.mean())


def test_amount_model_beats_segment_median_and_matches_after_reload(
    spark, sample, tmp_path
):
    result_df = queries.deal_amount_imputation(spark, sample, str(tmp_path))
    scored = join_with_sql_reference(result_df, sample, "opp_id", "deal_amount_splits")
    train, test = (scored[scored.split == split] for split in ("train", "test"))
    baseline = test.segment.map(train.groupby("segment").opp_amount.median())
    model_error, baseline_error = (
        np.abs(np.log(predictions / test.opp_amount)).mean()
        for predictions in (test.predicted_amount, baseline)
    )
    assert model_error < 0.9 * baseline_error

    warehouse = Warehouse(spark, sample)
    examples_df = deals.build_amount_examples(
        warehouse.stg_opportunities, warehouse.dim_accounts, warehouse.settings.anchor
    )
    assert_same_rows(
        deals.score_amounts(StoredModel(spark, str(tmp_path)), examples_df), result_df
    )


@pytest.mark.parametrize(
    "model",
    [
        queries.lead_conversion_model,
        queries.deal_win_model,
        queries.deal_amount_imputation,
    ],
)
def test_models_handle_dirty_and_empty_input(spark, hostile, empty, model):
    scores = [row[-1] for row in model(spark, hostile).collect()]
    assert scores and all(0 < score < float("inf") for score in scores)
    assert model(spark, empty).count() == 0


def test_last_quarter_bookings_fall_within_forecast_interval(spark, large):
    segments = {
        row.segment: row for row in queries.bookings_backtest(spark, large).collect()
    }
    for name in ("All", "SMB", "Mid-Market", "Enterprise"):
        assert segments[name].is_in_range
        assert abs(segments[name].relative_error) < 0.1


def test_forecast_totals_reconcile_without_data_leakage(spark, sample):
    start, end = date(2026, 1, 1), date(2026, 4, 1)
    warehouse = Warehouse(spark, sample).pinned("segmented_deals", "lead_stages")
    deals_df = warehouse.segmented_deals
    history_df = warehouse[STAGE_HISTORY]
    leads_df = warehouse.lead_stages
    forecast = forecast_bookings(deals_df, history_df, leads_df, start, end).collect()

    def is_before_start(column: str):
        return F.col(column).cast("date") < start

    was_closed = F.coalesce(is_before_start("close_date"), F.lit(True))
    deals_asof = deals_df.filter(is_before_start("created_date")).withColumns(
        {flag: F.col(flag) & was_closed for flag in ("is_won", "is_closed")}
    )
    leads_asof = leads_df.filter(is_before_start("created_at")).withColumns(
        {
            time_col: F.when(is_before_start(time_col), F.col(time_col))
            for time_col in ("mql_at", "sal_at", "sql_at", "opp_at")
        }
    )
    history_asof = history_df.filter(is_before_start("changed_at"))
    assert_same_rows(
        forecast_bookings(deals_asof, history_asof, leads_asof, start, end), forecast
    )

    for row in forecast:
        assert row.low_amount <= row.forecast_amount <= row.high_amount
        assert sum(row[f"from_{name}"] for name in COMPONENTS) == pytest.approx(
            row.forecast_amount
        )
    amounts = {row.segment: row.forecast_amount for row in forecast}
    assert amounts.pop("All") == pytest.approx(sum(amounts.values()))


def test_forecast_is_zero_for_empty_input(spark, empty):
    forecast_df = queries.bookings_forecast(spark, empty)
    assert_same_rows(
        forecast_df["segment", "period_end", "forecast_amount"],
        [("All", date(2026, 6, 30), 0.0)],
    )


def test_open_deals_without_comparable_wins_are_reported_as_unpriced(spark, deliver):
    source = deliver({OPPORTUNITIES: [deal("D1"), deal("D2")]}).source
    forecast_df = queries.bookings_forecast(spark, source)
    columns = "segment", "forecast_amount", "unpriced_open_amount", "unpriced_count"
    assert_same_rows(forecast_df[columns], [("All", 0.0, 2000.0, 2)])
