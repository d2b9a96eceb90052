"""Test lead and ingestion queries on small synthetic datasets against hand-calculated results."""

from datetime import date
from decimal import Decimal

from funnelmill.analysis import queries as analysis
from funnelmill.identity.queries import crosswalk_repair
from funnelmill.metrics.queries import metric_sla_report
from funnelmill.monitoring import queries as monitoring
from funnelmill.sources import schemas
from funnelmill.sources.schemas import (
    CONTACTS,
    LIFECYCLE,
    OPPORTUNITIES,
    SCORES,
    TOUCHES,
)
from tests.comparing import assert_same_rows
from tests.deliveries import at, change, contact, deal, entry, score, touch


def make_contact_lead_link(contact_id: str, lead_id: str | None) -> dict:
    return {"hs_contact_id": contact_id, "sf_lead_id": lead_id}


def test_lead_timeline_breaks_ties_by_event_type_and_drops_duplicates_and_blanks(
    result_of,
):
    noon = "2026-01-05 12:00"
    call_activity = {"activity_id": "V", "lead_id": "L", "activity_type": "call"}
    tables = {
        TOUCHES: [*[touch("C", "ads", noon, event_id="T")] * 2, touch("", "ads", noon)],
        SCORES: [score("C", 7, noon, score_event_id="S")],
        LIFECYCLE: [entry("C", "New", noon), entry("C", "SAL", None)],
        schemas.USERS: [{"user_id": "U", "timezone": "Europe/Berlin"}],
        schemas.ACTIVITIES: [
            call_activity | {"owner_id": "U", "activity_at": at("2026-01-05 13:00")}
        ],
        schemas.CROSSWALK: [
            make_contact_lead_link("C", "L"),
            make_contact_lead_link("D", "L"),
        ],
    }
    assert_same_rows(
        result_of(analysis.lead_timeline, tables),
        [
            ("C", 1, "activity", "V", at(noon), "call"),
            ("C", 2, "lifecycle", "New", at(noon), None),
            ("C", 3, "score", "S", at(noon), "7"),
            ("C", 4, "touch", "T", at(noon), "ads"),
            ("D", 1, "activity", "V", at(noon), "call"),
        ],
    )


def test_touch_score_as_of_uses_latest_score_and_flags_mql_from_running_max(result_of):
    days = [f"2026-01-0{day}" for day in (1, 2, 3)]
    touches = [touch("C", None, day, event_id=day) for day in [*days, days[2]]]
    same_time_scores = [
        score("C", 50, days[1], score_event_id="a"),
        score("C", 9, days[1], score_event_id="b"),
    ]
    tables = {
        TOUCHES: [*touches, touch(None, None, days[2], event_id="anonymous")],
        SCORES: [*same_time_scores, score("C", None, days[2])],
    }
    assert_same_rows(
        result_of(analysis.touch_score_as_of, tables)[
            "event_id", "score_at_touch", "was_mql"
        ],
        [
            (days[0], None, False),
            *((day, 9, True) for day in days[1:]),
            ("anonymous", None, False),
        ],
    )


def test_mql_threshold_sweep_uses_inclusive_thresholds_and_ignores_null_scores(
    result_of,
):
    peak_scores = {"A": 50, "B": 35, "C": None, "D": 34}
    tables = {
        CONTACTS: list(map(contact, peak_scores)),
        SCORES: [
            score(contact_id, peak_score, "2026-01-01")
            for contact_id, peak_score in peak_scores.items()
        ]
        * 2,
        LIFECYCLE: [entry("B", "Opportunity", None)],
        OPPORTUNITIES: [deal("W", source_hs_contact_id="A", is_won=True)],
    }
    assert_same_rows(
        result_of(analysis.mql_threshold_sweep, tables)
        .filter("segment = 'All'")
        .drop("segment"),
        [(30, 3, 1, 1, 2.0), (35, 2, 1, 1, 1.0)]
        + [(threshold, 1, 0, 1, 0.0) for threshold in (40, 45, 50)]
        + [(threshold, 0, 0, 0, -1.0) for threshold in (55, 60, 65, 70)],
    )


def test_mql_restatement_defers_row_synced_at_cutoff_and_backdates_lead_in_next_report(
    result_of,
):
    scores = [
        score("A", 60, "2026-02-10", _synced_at=at("2026-03-01 11:59:59")),
        score("A", 50, "2026-01-31", _synced_at=at("2026-03-01 12:00")),
    ]
    assert_same_rows(
        result_of(analysis.mql_restatement, {CONTACTS: [contact("A")], SCORES: scores}),
        [
            (date(2026, 3, 1), date(2026, 2, 1), 1, 0, -1),
            (date(2026, 4, 1), date(2026, 1, 1), 1, 1, 0),
        ],
    )


def test_funnel_cube_totals_every_dimension_and_counts_stage_flags_independently(
    result_of,
):
    tables = {
        CONTACTS: list(map(contact, "ABC")),
        SCORES: [score("A", 50, "2026-01-31 23:59:59"), score("B", 50, "2026-02-01")],
        LIFECYCLE: [entry("A", "SQL", None), entry("C", "SAL", "2026-01-01")],
    }
    expected_by_cohort = {
        "2026-01": (1, 0, 1, 0, 0),
        "2026-02": (1, 0, 0, 0, 0),
        "All": (2, 0, 1, 0, 0),
    }
    assert_same_rows(
        result_of(analysis.funnel_cube, tables),
        [
            (segment, source, cohort, *counts)
            for segment in ("SMB", "All")
            for source in ("Inbound", "All")
            for cohort, counts in expected_by_cohort.items()
        ],
    )


def test_ordered_funnel_allows_timestamp_ties_and_reentries_but_not_skipped_stages(
    result_of,
):
    tables = {
        CONTACTS: list(map(contact, "AB")),
        SCORES: [score(contact_id, 50, "2026-01-02") for contact_id in "AB"],
        LIFECYCLE: [
            entry("A", "SAL", "2026-01-02"),
            entry("A", "SQL", None),
            entry("A", "Opportunity", "2026-01-09"),
            entry("B", "SAL", "2026-01-01"),
            entry("B", "SAL", "2026-01-02 01:30"),
            entry("B", "SQL", "2026-01-02 03:30"),
        ],
    }
    assert_same_rows(
        result_of(analysis.ordered_funnel, tables)
        .filter("segment = 'All'")
        .drop("segment"),
        [
            ("MQL", 1, 2, None),
            ("SAL", 2, 2, 0.75),
            ("SQL", 3, 1, 2.0),
            ("Opportunity", 4, 0, None),
        ],
    )


def test_crosswalk_repair_prefers_deal_match_over_email_and_ignores_ambiguous_matches(
    result_of,
):
    emails = {
        "linked": "a",
        "by email": " A ",
        "by deal": "a",
        "split": None,
        "no email": None,
    }
    deal_source_ids = [
        ("by deal", "L2"),
        ("by deal", ""),
        ("split", "L3"),
        ("split", "L4"),
    ]
    tables = {
        CONTACTS: [
            contact(contact_id, email=email) for contact_id, email in emails.items()
        ],
        schemas.CROSSWALK: [
            make_contact_lead_link("linked", "L1"),
            make_contact_lead_link("by email", ""),
            make_contact_lead_link("no email", "L5"),
        ],
        OPPORTUNITIES: [
            deal(str(n), source_hs_contact_id=contact_id, source_sf_lead_id=lead_id)
            for n, (contact_id, lead_id) in enumerate(deal_source_ids)
        ],
    }
    assert_same_rows(
        result_of(crosswalk_repair, tables),
        [("by email", "L1", "email"), ("by deal", "L2", "deal"), ("split", None, None)],
    )


def test_source_volume_at_exactly_half_or_twice_baseline_is_normal(result_of):
    # Four days of the week each load 1, 3, 5 and 40 rows in weeks 1-4, then these counts in week 5.
    final_week_counts = {1: 1, 2: 2, 3: 8, 4: 9}
    counts_by_date = {
        f"2026-03-{day:02}": count for day, count in final_week_counts.items()
    }
    for week, count in enumerate((1, 3, 5, 40)):
        counts_by_date |= {
            f"2026-02-{day + 7 * week:02}": count for day in final_week_counts
        }
    touches = [
        touch("C", None, day, _synced_at=at(day))
        for day in counts_by_date
        for _ in range(counts_by_date[day])
    ]
    result_df = result_of(
        monitoring.source_volume_anomalies, {TOUCHES: touches}
    ).filter(
        f"source_name = '{TOUCHES}' AND load_date BETWEEN '2026-03-01' AND '2026-03-05'"
    )
    assert [row[2:] for row in sorted(result_df.collect())] == [
        (1, 0, 4.0, "low"),
        (2, 1, 4.0, "normal"),
        (8, 7, 4.0, "normal"),
        (9, 8, 4.0, "high"),
        (0, 0, 0.0, "normal"),
    ]


def test_raw_funnel_profile_counts_all_rows_and_excludes_nulls_from_conditional_counts(
    result_of,
):
    tables = {
        CONTACTS: [
            contact(str(n), email="a", hs_lead_score=n) for n in (None, 39, 40, 49, 50)
        ],
        OPPORTUNITIES: [
            deal("1", is_won=True, source_hs_contact_id="", opp_type="renewal"),
            deal("2", is_won=True, is_closed=True, is_test=True, opp_type="Expansion"),
            deal("3", is_closed=True, source_hs_contact_id="40", opp_type=None),
        ],
    }
    contact_metrics = {CONTACTS: 5, "score_50": 1, "score_40": 3, "score_uplift": 2}
    deal_metrics = {
        "funnel_opps": 1,
        "renewal_opps": 1,
        "closed_opps": 2,
        "won_opps": 1,
        "win_rate": 0.5,
    }
    expected = (
        dict.fromkeys(schemas.WAREHOUSE_TABLES, 0)
        | contact_metrics
        | deal_metrics
        | {OPPORTUNITIES: 3}
    )
    assert dict(result_of(monitoring.raw_funnel_profile, tables).collect()) == expected


def test_defect_ledger_counts_row_under_every_matching_defect(result_of):
    peak_scores = {"A": 39, "B": 40, "C": 49, "D": 50}
    tables = {
        OPPORTUNITIES: [
            deal(
                "1",
                owner_id="gone",
                is_closed=True,
                opp_amount=Decimal(0),
                currency="usd",
            ),
            deal(
                "2",
                opp_name="1",
                owner_id="",
                is_closed=True,
                opp_amount=None,
                currency=None,
            ),
            deal("3", owner_id="unknown", is_test=True),
        ],
        schemas.USERS: [{"user_id": "gone"}],
        schemas.STAGE_HISTORY: [
            change("1", 1, f"2026-04-01 05:3{minute}") for minute in "011"
        ],
        CONTACTS: [
            contact(contact_id, email=None, is_internal=contact_id == "A")
            for contact_id in peak_scores
        ],
        SCORES: [
            score(contact_id, peak_score, "2026-01-01")
            for contact_id, peak_score in peak_scores.items()
        ],
        schemas.ACCOUNTS: [
            {"account_id": label, "segment_raw": label} for label in (" S ", "s")
        ],
        schemas.SEGMENT_MAP: [{"segment_raw": "S", "segment_canonical": "SMB"}],
        schemas.CROSSWALK: [
            make_contact_lead_link("A", ""),
            make_contact_lead_link("B", None),
            make_contact_lead_link("C", " "),
        ],
    }
    deal_defects = "duplicate_opportunity blank_owner inactive_owner null_amount zero_amount non_usd"
    assert_same_rows(
        result_of(monitoring.defect_ledger, tables),
        [
            (defect, 3, 1)
            for defect in [*deal_defects.split(), "test_opportunity", "missing_history"]
        ]
        + [
            ("duplicate_contact", 4, 3),
            ("internal_contact", 4, 1),
            ("threshold_drift", 4, 2),
        ]
        + [("unresolved_segment", 2, 1), ("late_history", 3, 2), ("no_utc_time", 0, 0)]
        + [("broken_crosswalk", 3, 2)],
    )


def test_sla_report_includes_both_window_bounds_and_ignores_loads_after_deadline(
    result_of,
):
    deadline = at("2026-04-01 10:30")
    window_start = at("2026-03-31 10:30")
    after_deadline = at("2026-04-01 10:30:01")
    tables = {
        CONTACTS: [contact("A", _synced_at=deadline)],
        SCORES: [score("A", 1, "2026-01-01", _synced_at=window_start)],
        TOUCHES: [
            touch("A", None, str(synced_at), _synced_at=synced_at)
            for synced_at in (window_start, after_deadline)
        ],
    }
    report = {
        row.metric_name: row for row in result_of(metric_sla_report, tables).collect()
    }
    assert report["mql_volume"][3:] == (
        "Daily by 6:30am ET",
        deadline,
        window_start,
        0,
        True,
    )
    assert report["mql_to_sal_rate"][3:] == (
        "Daily",
        at("2026-04-01 12:00"),
        None,
        6,
        False,
    )
    assert "Amount of at least 1000" in report["win_rate"].filters
