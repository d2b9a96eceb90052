"""Business rule tests with hand-calculated expected values, independent of the reference SQL."""

from datetime import date
from decimal import Decimal

from funnelmill import Settings, Warehouse
from funnelmill.marts.stages import compute_stage_velocity
from funnelmill.monitoring.loads import classify_freshness
from funnelmill.operators.frames import create_local_df
from funnelmill.sources import schemas
from tests.comparing import assert_same_rows
from tests.deliveries import at, change, contact, deal, score


def test_segment_uses_exact_label_and_falls_back_to_employee_count(deliver):
    cases = [
        (" MM ", 1, "Mid-Market"),
        ("mm", 199, "SMB"),
        ("", 200, "Mid-Market"),
        (None, 2000, "Enterprise"),
        (None, None, "Enterprise"),
    ]
    accounts = [
        {"account_id": str(i), "segment_raw": label, "employee_count": employee_count}
        for i, (label, employee_count, _) in enumerate(cases)
    ]
    segment_map = [{"segment_raw": "MM", "segment_canonical": "Mid-Market"}]
    actual_df = deliver(
        {schemas.ACCOUNTS: accounts, schemas.SEGMENT_MAP: segment_map}
    ).dim_accounts
    segments = [row.segment for row in actual_df.orderBy("account_id").collect()]
    assert segments == [segment for _, _, segment in cases]


def test_deduplication_runs_before_test_record_filter(deliver):
    deals = [
        deal("D1", is_test=True),
        deal("D1x", opp_name="D1"),
        deal("D2"),
        deal("D2x", opp_name="D2"),
    ]
    assert_same_rows(
        deliver({schemas.OPPORTUNITIES: deals}).fct_opportunities.select("opp_id"),
        [("D2",)],
    )


def test_unknown_is_net_new_is_null_when_enriched_and_false_in_fact_table(deliver):
    deals = [
        deal("lost", opp_stage_num=6),
        deal("renewal", opp_type="Renewal"),
        deal("open", currency=None),
    ]
    warehouse = deliver({schemas.OPPORTUNITIES: deals})
    known = [("lost", True), ("renewal", False)]
    assert_same_rows(
        warehouse.opportunities_enriched["opp_id", "is_net_new"],
        [*known, ("open", None)],
    )
    assert_same_rows(
        warehouse.fct_opportunities["opp_id", "is_net_new"], [*known, ("open", False)]
    )


def test_sla_counts_minute_boundaries_from_first_threshold_crossing_in_utc(deliver):
    leads = ("late", "early", "unqualified", "unworked")
    activity_times = {
        "late": "2026-01-05 05:06",
        "early": "2026-01-05 04:00",
        "unqualified": "2026-01-05 05:01",
    }
    score_history = [(45, "09:00"), (50, "10:00:59"), (30, "10:02"), (70, "10:05")]
    tables = {
        schemas.USERS: [{"user_id": "U", "timezone": "America/New_York"}],
        schemas.CONTACTS: [contact(lead) for lead in leads],
        schemas.CROSSWALK: [
            {"hs_contact_id": lead, "sf_lead_id": f"L {lead}"} for lead in leads
        ],
        schemas.SCORES: [
            score(lead, value, f"2026-01-05 {time}")
            for lead in ("late", "early", "unworked")
            for value, time in score_history
        ],
        schemas.ACTIVITIES: [
            {
                "activity_id": lead,
                "lead_id": f"L {lead}",
                "owner_id": "U",
                "activity_at": at(time),
            }
            for lead, time in activity_times.items()
        ],
    }
    assert_same_rows(
        deliver(tables).fct_leads["lead_id", "response_minutes", "met_sla"],
        [
            ("late", 6, False),
            ("early", -60, True),
            ("unqualified", None, False),
            ("unworked", None, None),
        ],
    )


def test_contact_with_lost_and_won_deals_yields_one_won_lead(deliver):
    closed_fields = {"source_hs_contact_id": "C", "is_closed": True}
    deals = [deal("D1", **closed_fields), deal("D2", is_won=True, **closed_fields)]
    leads_df = deliver(
        {schemas.CONTACTS: [contact("C")], schemas.OPPORTUNITIES: deals}
    ).fct_leads
    assert_same_rows(leads_df["opp_id", "lifecycle_stage"], [("D2", "Closed Won")])


def test_stage_intervals_count_day_boundaries_and_end_at_close_or_anchor_date(deliver):
    tables = {
        schemas.OPPORTUNITIES: [
            deal("open"),
            deal("closed", close_date=date(2026, 2, 5)),
        ],
        schemas.STAGE_HISTORY: [
            change("open", 1, "2026-03-01 23:00"),
            change("open", 2, "2026-03-02 01:00"),
            change("closed", 4, "2026-02-09 10:00"),
        ],
    }
    assert_same_rows(
        deliver(tables).fct_opportunity_stage["stage_name", "days_in_stage"],
        [("Discovery", 1), ("Demo", 30), ("Negotiation", 0)],
    )


def test_stage_velocity_interpolates_percentiles_and_separates_null_segment_from_total(
    spark,
):
    schema = "segment string, stage_num int, stage_name string, days_in_stage bigint"
    stages_df = create_local_df(
        spark, [(None, 2, "Demo", days) for days in (1, 2, 4, 10)], schema
    )
    expected = [(segment, 2, "Demo", 4, 3.0, 4.3, 8.2) for segment in (None, "All")]
    assert_same_rows(compute_stage_velocity(stages_df), expected)


def test_cohort_includes_only_months_started_by_anchor_date(deliver):
    entry = {
        "hs_contact_id": "C",
        "lifecycle_stage": "Opportunity",
        "entered_at": at("2026-02-01"),
    }
    tables = {
        schemas.CONTACTS: [contact("C")],
        schemas.SCORES: [score("C", 50, "2026-01-31 23:00")],
        schemas.LIFECYCLE: [entry],
    }
    default = deliver(tables)
    earlier = Warehouse(
        default.spark, default.source, Settings(anchor=date(2026, 2, 28))
    )
    for warehouse, expected in ((default, [0, 1, 1, 1]), (earlier, [0, 1])):
        overall_df = warehouse.fct_cohort_progression.filter("segment = 'All'")
        assert_same_rows(
            overall_df["months_since", "reached_opportunity"], enumerate(expected)
        )


def test_attribution_credits_only_touches_before_deal_creation_date(deliver):
    touches = [
        ("X", "2026-01-01"),
        ("X", "2026-01-15"),
        ("Y", "2026-01-31 23:59"),
        ("Z", "2026-02-01"),
    ]
    tables = {
        schemas.OPPORTUNITIES: [
            deal("D", opp_amount=Decimal(100), source_hs_contact_id="C")
        ],
        schemas.TOUCHES: [
            {
                "event_id": time,
                "hs_contact_id": "C",
                "campaign": campaign,
                "event_at_utc": at(time),
            }
            for campaign, time in touches
        ],
    }
    credits = {
        "first_touch": (100.0, 0.0),
        "last_touch": (0.0, 100.0),
        "linear": (66.67, 33.33),
    }
    assert_same_rows(
        deliver(tables).result("fct_attribution").drop("opp_id", "segment"),
        [
            (model, *campaign_credit)
            for model, amounts in credits.items()
            for campaign_credit in zip("XY", amounts, strict=True)
        ],
    )


def test_win_rate_excludes_small_and_short_cycle_deals(deliver):
    def make_closed_deal(opp_id, amount, days, is_won):
        close_date = date(2026, 2, 1 + days)
        return deal(
            opp_id,
            opp_amount=Decimal(amount),
            close_date=close_date,
            is_closed=True,
            is_won=is_won,
        )

    deals = [
        make_closed_deal("small", "999.99", 20, False),
        make_closed_deal("quick", 1000, 6, False),
        make_closed_deal("D", 1000, 7, True),
    ]
    assert_same_rows(
        deliver({schemas.OPPORTUNITIES: deals}).overall_metrics(["win_rate"]),
        [("win_rate", 1.0)],
    )


def test_reconciliation_gap_is_signed_and_percentage_is_null_for_zero_baseline(deliver):
    deals = [
        deal("D1", opp_amount=Decimal(80), close_date=date(2026, 3, 1)),
        deal("D2", opp_amount=Decimal(20)),
    ]
    warehouse = deliver(
        {
            schemas.OPPORTUNITIES: deals,
            schemas.CONTACTS: [contact("C", hs_lead_score=40)],
        }
    )
    gaps = {
        row.variant_key: row[7:9]
        for row in warehouse.result("metric_reconciliation").collect()
    }
    assert (gaps["finance"], gaps["hubspot_40"], gaps["marketing"]) == (
        (-20, -0.2),
        (1, None),
        (None, None),
    )


def test_freshness_status_changes_only_above_each_threshold(spark):
    sync_times = [
        "2026-04-01 00:59",
        "2026-03-31 23:59",
        "2026-03-31 12:00",
        "2026-03-31 11:59",
    ]
    syncs_df = create_local_df(
        spark,
        [*((at(time),) for time in sync_times), (None,)],
        "last_synced_at timestamp_ntz",
    )
    assert_same_rows(
        classify_freshness(syncs_df, Settings())["age_hours", "freshness_status"],
        [(12, "Fresh"), (13, "Warn"), (24, "Warn"), (25, "Stale"), (None, "Fresh")],
    )
