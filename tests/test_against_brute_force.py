"""Tests for queries with no SQL equivalent, using brute-force references or error bounds."""

import itertools
import math
import re
from collections import Counter, defaultdict

import pytest

from funnelmill.analysis.queries import (
    approx_response_percentiles,
    stage_win_probability,
)
from funnelmill.attribution import queries as attribution
from funnelmill.attribution.reach import estimate_campaign_reach
from funnelmill.identity.queries import lead_account_match
from funnelmill.plans.plain_sql import render_sql
from funnelmill.sources.raw import read_raw
from funnelmill.sources.schemas import ACCOUNTS, CONTACTS
from funnelmill.storage.tables import Table
from tests.brute_force import edit_distance_up_to_one, reach_probability
from tests.comparing import assert_same_rows, connect_duckdb


def fetch_sql_rows(source: str, statement_name: str) -> list[tuple]:
    with connect_duckdb(source) as connection:
        return connection.sql(render_sql(statement_name)).fetchall()


@pytest.fixture(params=["sample", "hostile", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_markov_attribution_matches_brute_force_removal_effects(slicing_spark, source):
    counts, campaigns = Counter(), set()
    for path, converted in fetch_sql_rows(source, "contact_journeys"):
        counts.update(itertools.pairwise([0, *path, 1 if converted else 2]))
        campaigns.update(path)
    base = reach_probability(counts, 0, 1) if counts else None
    removal_probs = {
        campaign: reach_probability(counts, 0, 1, campaign) for campaign in campaigns
    }
    total = sum(base - prob for prob in removal_probs.values())
    assert_same_rows(
        attribution.attribution_markov(slicing_spark, source),
        [
            (campaign, base, prob, (base - prob) / total)
            for campaign, prob in removal_probs.items()
        ],
    )


def test_shapley_attribution_matches_average_over_all_coalitions(spark, hostile):
    journeys = [
        (set(path), converted)
        for path, converted in fetch_sql_rows(hostile, "contact_journeys")
    ]
    campaigns = set().union(*(touches for touches, _ in journeys))
    conversion_rate = sum(converted for _, converted in journeys) / len(journeys)

    def shapley_value(campaign, baseline):
        def payoff(coalition):
            return sum(
                converted - baseline
                for touches, converted in journeys
                if touches <= coalition
            )

        others = campaigns - {campaign}
        return sum(
            (payoff({*members, campaign}) - payoff(set(members)))
            / math.comb(len(others), size)
            for size in range(len(campaigns))
            for members in itertools.combinations(others, size)
        ) / len(campaigns)

    credits = attribution.attribution_shapley(spark, hostile).collect()
    assert {row.campaign for row in credits} == campaigns
    assert sum(row.credit_share for row in credits) == pytest.approx(1)
    for row in credits:
        assert row.shapley_value == pytest.approx(shapley_value(row.campaign, 0))
        assert row.excess_conversions == pytest.approx(
            shapley_value(row.campaign, conversion_rate)
        )


def test_stage_win_probability_matches_iterated_markov_chain(spark, source):
    chains = defaultdict(dict)
    for segment, start, end, count in fetch_sql_rows(source, "stage_move_counts"):
        chains[segment][start, end] = count
    amounts = {row[:2]: row[2] for row in fetch_sql_rows(source, "open_usd_amounts")}
    expected = []
    for segment, counts in chains.items():
        for stage in {start for start, _ in counts}:
            num_transitions = sum(
                count for (start, _), count in counts.items() if start == stage
            )
            prob = reach_probability(counts, stage, 5)
            amount = amounts.get((segment, stage), 0.0)
            expected.append(
                (segment, stage, num_transitions, prob, amount, prob * amount)
            )
    assert_same_rows(stage_win_probability(spark, source), expected)


def test_lead_account_match_equals_all_pairs_comparison(spark, source):
    def normalize(name):
        words = re.findall(r"[^\W_]+", (name or "").lower())
        return "".join(
            words[:-1]
            if words and words[-1] in "ltd inc llc gmbh co".split()
            else words
        )

    accounts_by_length = defaultdict(list)
    for account, name in read_raw(spark, source, ACCOUNTS)[
        "account_id", "account_name"
    ].collect():
        accounts_by_length[len(normalize(name))].append((normalize(name), account))
    contacts = read_raw(spark, source, CONTACTS)[
        "hs_contact_id", "account_name_freetext"
    ].collect()
    best_matches = {}
    for key in {normalize(name) for _, name in contacts if len(normalize(name)) >= 5}:
        lengths = range(max(len(key) - 1, 5), len(key) + 2)
        candidates = (
            entry for length in lengths for entry in accounts_by_length[length]
        )
        distances = (
            (edit_distance_up_to_one(key, name), account)
            for name, account in candidates
        )
        distance, account = min(distances, default=(2, None))
        if distance <= 1:
            best_matches[key] = (account, distance)
    assert_same_rows(
        lead_account_match(spark, source),
        [
            (contact, *best_matches.get(normalize(name), (None, None)))
            for contact, name in contacts
        ],
    )


def test_campaign_reach_is_within_five_percent_and_reproducible_from_sketches(
    spark, source, tmp_path
):
    exact = fetch_sql_rows(source, "exact_campaign_reach")
    reach = attribution.approx_campaign_reach(spark, source, str(tmp_path)).collect()
    estimates = {row[:2]: row for row in reach}
    assert len(reach) == len(exact)
    for campaign, period, num_rows, num_contacts in exact:
        assert estimates[campaign, period].touch_rows == num_rows
        assert estimates[campaign, period].contacts_reached == pytest.approx(
            num_contacts, rel=0.05, abs=2
        )
    assert_same_rows(estimate_campaign_reach(Table(spark, str(tmp_path)).read()), reach)


def test_response_percentiles_are_within_rank_error_bound(spark, source):
    cohorts = fetch_sql_rows(source, "response_minutes_by_cohort")
    estimates = {
        row[:2]: row for row in approx_response_percentiles(spark, source).collect()
    }
    assert len(estimates) == len(cohorts)
    for month, segment, values in cohorts:
        row = estimates[month, segment]
        assert row.leads == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)
