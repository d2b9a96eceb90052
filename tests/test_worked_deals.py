"""Test opportunity queries on small synthetic datasets against hand-calculated results."""

from datetime import date
from decimal import Decimal

from funnelmill.analysis import queries as analysis
from funnelmill.attribution import queries as attribution
from funnelmill.metrics import queries as metrics
from funnelmill.sources import schemas
from funnelmill.sources.schemas import (
    CONTACTS,
    OPPORTUNITIES,
    SCORES,
    STAGE_HISTORY,
    TOUCHES,
)
from tests.comparing import assert_same_rows
from tests.deliveries import at, change, contact, deal, score, touch


def closed(opp_id: str, close_date: str | None, **overrides) -> dict:
    return deal(
        opp_id,
        is_closed=True,
        close_date=close_date and date.fromisoformat(close_date),
        **overrides,
    )


def filter_overall_segment(df):
    return df.filter("segment = 'All'").drop("segment")


def test_weighted_attribution_applies_position_weights_and_weekly_half_life_for_any_gap(
    result_of,
):
    touches = [
        touch("four", "a", "2019-01-17"),
        *[touch("four", None, "2019-01-24")] * 2,
        touch("four", "b", "2019-01-31"),
        touch("two", "ancient", "1800-01-01"),
        touch("two", "c", "2026-01-01"),
        touch("one", "d", "2026-01-31 23:59:59"),
        touch("one", "too late", "2026-02-01"),
    ]
    contact_ids = "four", "two", "one"
    deals = [
        deal(contact_id, source_hs_contact_id=contact_id, opp_amount=Decimal(900))
        for contact_id in contact_ids
    ]
    expected_credits = {
        "position_based": {
            "a": 360,
            None: 180,
            "b": 360,
            "ancient": 450,
            "c": 450,
            "d": 900,
        },
        "time_decay": {"a": 100, None: 400, "b": 400, "ancient": 0, "c": 900, "d": 900},
    }
    assert_same_rows(
        result_of(
            attribution.attribution_weighted, {OPPORTUNITIES: deals, TOUCHES: touches}
        ),
        [
            (model, name, float(credit))
            for model in expected_credits
            for name, credit in expected_credits[model].items()
        ],
    )


def test_attribution_coverage_reports_first_matching_exclusion_reason(result_of):
    deals = [
        deal("1", source_hs_contact_id="C", created_date=date(2026, 2, 2)),
        deal("2", source_hs_contact_id="", created_date=None),
        deal("3", source_hs_contact_id="untouched", created_date=None),
        deal("4", source_hs_contact_id="untouched"),
        deal("5", source_hs_contact_id="C"),
        deal("6", opp_type="Renewal"),
    ]
    tables = {OPPORTUNITIES: deals, TOUCHES: [touch("C", "ads", "2026-02-01")]}
    statuses = (
        "attributed no_contact no_created_date no_touches only_later_touches".split()
    )
    assert_same_rows(
        result_of(attribution.attribution_coverage, tables),
        [
            (segment, status, 1, 1000.0, 0.2)
            for segment in (None, "All")
            for status in statuses
        ],
    )


def test_metrics_truncate_dates_to_catalog_grain_and_omit_empty_periods(result_of):
    tables = {
        OPPORTUNITIES: [
            closed("sunday", "2026-03-31", is_won=True),
            closed("monday", "2026-04-01", created_date=date(2026, 2, 2)),
            deal("undated", created_date=None),
        ],
        CONTACTS: [contact("A")],
        SCORES: [score("A", 50, "2020-05-31 23:59:59")],
    }
    assert_same_rows(
        filter_overall_segment(result_of(metrics.metrics_at_catalog_grain, tables)),
        [
            ("pipeline_created", "week", date(2026, 1, 26), 1000.0),
            ("pipeline_created", "week", date(2026, 2, 2), 1000.0),
            ("win_rate", "quarter", date(2026, 1, 1), 1.0),
            ("win_rate", "quarter", date(2026, 4, 1), 0.0),
            ("avg_sales_cycle_days", "quarter", date(2026, 1, 1), 58.0),
            ("mql_volume", "day", date(2020, 5, 31), 1.0),
            ("mql_to_sal_rate", "month", date(2020, 5, 1), 0.0),
        ],
    )


def test_reconciliation_bridge_assigns_each_deal_to_first_matching_exclusion_step(
    result_of,
):
    deals = [
        deal("1", created_date=date(2026, 3, 31)),
        deal("2", created_date=date(2026, 3, 31), opp_name="1", opp_type="Renewal"),
        deal("3", opp_type=None, is_partner_sourced=True),
        deal("4", is_partner_sourced=True, opp_amount=None),
        deal("5", opp_amount=Decimal(-5), currency="EUR"),
        deal("6", currency=None, opp_stage_num=0, created_date=date(2025, 9, 1)),
        deal("7", is_test=True),
        deal("8", created_date=date(2026, 4, 1)),
    ]
    assert_same_rows(
        result_of(metrics.reconciliation_bridge, {OPPORTUNITIES: deals}),
        [
            (1, "duplicate", 1, 1000.0, 3995.0),
            (2, "not_new_business", 1, 1000.0, 2995.0),
            (3, "partner_sourced", 1, 0.0, 1995.0),
            (4, "no_positive_amount", 1, -5.0, 1995.0),
            (5, "non_usd", 1, 1000.0, 2000.0),
            (6, "before_stage_1", 0, 0.0, 1000.0),
            (7, "canonical", 1, 1000.0, 1000.0),
        ],
    )


def test_reconciliation_drilldown_lists_variant_only_and_canonical_only_deals(
    result_of,
):
    tables = {
        OPPORTUNITIES: [
            closed(
                "agreed", "2026-03-31", source_hs_contact_id="C", lead_source="Paid"
            ),
            closed("unsourced", "2026-04-01"),
            deal("zero", opp_amount=Decimal(0)),
            deal("unknown", opp_amount=None),
        ],
        CONTACTS: [contact("C", hs_lead_score=40)],
        schemas.CROSSWALK: [{"hs_contact_id": "C", "sf_lead_id": "L"}],
    }
    teams = "marketing", "finance", "data_team"
    assert_same_rows(
        result_of(metrics.reconciliation_drilldown, tables),
        [("sales", "zero", "only_variant", 0.0)]
        + [(team, "unsourced", "only_canonical", -1000.0) for team in teams],
    )


def test_stage_history_coverage_breaks_ties_by_id_and_uses_null_safe_equality(
    result_of,
):
    history = [
        change("complete", 2, "2026-02-01", history_id="b", from_stage_num=1),
        *[change("complete", 1, "2026-02-01", history_id="a")] * 2,
        change("broken", 1, "2026-02-01"),
        change("broken", 3, "2026-02-02"),
        change("out_of_date", None, "2026-02-01"),
        change("out_of_date", None, "2026-02-02"),
    ]
    expected_by_status = {
        "complete": (2, 0, 2),
        "broken": (2, 1, 3),
        "out_of_date": (2, 0, None),
    }
    expected_by_status["missing"] = (0, 0, None)
    tables = {
        OPPORTUNITIES: list(map(deal, expected_by_status)),
        STAGE_HISTORY: history,
    }
    assert_same_rows(
        result_of(analysis.stage_history_coverage, tables),
        [(status, *stats, status) for status, stats in expected_by_status.items()],
    )


def test_open_deals_daily_includes_interval_start_and_excludes_end_at_midnight(
    result_of,
):
    entered_at_by_stage = {
        1: "2025-08-01",
        2: "2025-09-02",
        3: "2025-09-03 00:00:01",
        5: "2025-09-03 23:00",
    }
    tables = {
        OPPORTUNITIES: [deal("new"), deal("renewal", opp_type="Renewal")],
        STAGE_HISTORY: [
            change(opp_id, *transition)
            for opp_id in ("new", "renewal")
            for transition in entered_at_by_stage.items()
        ],
    }
    assert_same_rows(
        result_of(analysis.open_deals_daily, tables),
        [
            (date(2025, 9, day), None, stage, 1, 1000.0)
            for day, stage in ((1, 1), (2, 2), (3, 2))
        ],
    )


def test_deal_is_stalled_only_when_days_in_stage_exceed_threshold(result_of):
    history = [change(str(n), 2, "2026-03-22") for n in range(10)]
    history.append(change("10", 2, "2026-03-21 23:59"))
    tables = {OPPORTUNITIES: [deal(str(n)) for n in range(12)], STAGE_HISTORY: history}
    assert_same_rows(
        result_of(analysis.stalled_opportunities, tables),
        [("10", None, None, 2, 1000.0, at("2026-03-21 23:59"), 11, 10.0)],
    )


def test_survival_curve_counts_open_deal_at_risk_through_its_current_age(result_of):
    deals = [
        closed("2 days", "2026-02-03"),
        deal("open for 2 days", created_date=date(2026, 3, 30)),
        closed("5 days", "2026-02-06"),
        closed("9 days", "2026-02-10"),
        closed("negative", "2026-01-01"),
        closed("unknown", None),
    ]
    assert_same_rows(
        filter_overall_segment(
            result_of(analysis.deal_survival_curve, {OPPORTUNITIES: deals})
        ),
        [(2, 4, 1, 0.75), (5, 2, 1, 0.375), (9, 1, 1, 0.0)],
    )


def test_rep_scorecard_allows_tied_ranks_and_groups_null_roles_together(result_of):
    response_times = {"A": "10:05", "B": "10:06"}
    base_activity = {"owner_id": "busy"}
    tables = {
        schemas.USERS: [
            {"user_id": user_id, "timezone": "UTC"}
            for user_id in ("busy", "idle", "new")
        ],
        CONTACTS: list(map(contact, response_times)),
        SCORES: [
            score(contact_id, 50, "2026-01-05 10:00") for contact_id in response_times
        ],
        schemas.CROSSWALK: [
            {"hs_contact_id": contact_id, "sf_lead_id": contact_id}
            for contact_id in response_times
        ],
        schemas.ACTIVITIES: [
            base_activity
            | {
                "activity_id": lead_id,
                "lead_id": lead_id,
                "activity_at": at(f"2026-01-05 {time}"),
            }
            for lead_id, time in response_times.items()
        ],
        OPPORTUNITIES: [
            deal("1", owner_id="busy"),
            deal("2", owner_id="busy", opp_type="Renewal", is_won=True),
            deal("3", owner_id="unknown"),
        ],
    }
    assert_same_rows(
        result_of(analysis.rep_scorecard, tables).drop("role", "is_active"),
        [("busy", 2, 0.5, 5.5, 2, 1, 1000.0, 1)]
        + [(user_id, 0, None, None, 0, 0, 0.0, 2) for user_id in ("idle", "new")],
    )


def test_waterfall_carries_balance_through_inactive_months_and_ends_before_anchor_date(
    result_of,
):
    december = date(2025, 12, 31)
    deals = [
        closed("won", "2026-03-31", created_date=december, is_won=True),
        closed("lost on the anchor", "2026-04-01", created_date=december),
        closed("lost before it came", "2025-01-01"),
        deal("too new", created_date=date(2026, 4, 1)),
    ]
    assert_same_rows(
        filter_overall_segment(
            result_of(analysis.open_amount_waterfall, {OPPORTUNITIES: deals})
        ),
        [
            (date(2025, 12, 1), 0.0, 2000.0, 0.0, 0.0, 2000.0),
            (date(2026, 1, 1), 2000.0, 0.0, 0.0, 0.0, 2000.0),
            (date(2026, 2, 1), 2000.0, 1000.0, 0.0, 1000.0, 2000.0),
            (date(2026, 3, 1), 2000.0, 0.0, 1000.0, 0.0, 1000.0),
        ],
    )
