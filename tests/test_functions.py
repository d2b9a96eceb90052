"""Tests for column expressions, covering edge cases where Spark built-ins behave differently."""

from datetime import date
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from funnelmill import Settings
from funnelmill.functions import dates
from funnelmill.functions.numbers import rounded_ratio
from funnelmill.functions.text import normalize_company_name
from funnelmill.operators.frames import create_local_df
from tests.deliveries import at


def evaluate_columns(spark, schema, rows, *columns):
    return [
        tuple(row)
        for row in create_local_df(spark, rows, schema).select(*columns).collect()
    ]


def test_time_differences_count_boundaries_even_in_session_dst_gap(spark):
    intervals = [
        (at("2026-01-31 10:00:59"), at("2026-01-31 10:01:00")),
        (at("2026-01-31 23:30"), at("2026-02-01 06:00")),
        (at("2026-03-08 01:59"), at("2026-03-08 02:30")),
        (at("1970-01-01 00:00"), at("1969-12-31 23:59:59.5")),
    ]
    diff_funcs = (
        dates.minutes_crossed,
        dates.hours_crossed,
        dates.months_crossed,
        dates.micros_between,
    )
    columns = (func(F.col("a"), F.col("b")) for func in diff_funcs)
    assert evaluate_columns(
        spark, "a timestamp_ntz, b timestamp_ntz", intervals, *columns
    ) == [
        (1, 0, 0, 10**6),
        (390, 7, 1, 390 * 60 * 10**6),
        (31, 1, 0, 31 * 60 * 10**6),
        (-1, -1, -1, -500_000),
    ]


def test_to_utc_matches_zoneinfo_around_dst_transitions(spark):
    fall_back = [
        (at("2025-11-02 01:30"), "America/New_York"),
        (at("2025-11-02 00:59"), "America/New_York"),
        (at("2025-11-01 01:30"), "America/New_York"),
        (at("2025-10-26 02:00"), "Europe/Berlin"),
        (at("2026-04-05 01:45"), "Australia/Lord_Howe"),
    ]
    spring_forward = [
        (at("2026-03-08 02:30"), "America/New_York"),
        (at("2025-10-05 02:10"), "Australia/Sydney"),
    ]
    expected = [
        (local_time - ZoneInfo(zone).utcoffset(local_time.replace(fold=fold)),)
        for cases, fold in ((fall_back, 1), (spring_forward, 0))
        for local_time, zone in cases
    ]
    utc_col = dates.to_utc(F.col("local"), F.col("zone"))
    actual = evaluate_columns(
        spark, "local timestamp_ntz, zone string", fall_back + spring_forward, utc_col
    )
    assert actual == expected


def test_valid_zone_accepts_only_iana_names(spark):
    zones = [
        (zone,)
        for zone in ("Etc/UTC", "IST", "+02:00", "europe/berlin", "Factory", "", None)
    ]
    actual = evaluate_columns(
        spark, "zone string", zones, dates.valid_zone(F.col("zone"))
    )
    assert actual == [("Etc/UTC",)] + [(None,)] * 6


def test_ratios_round_once_with_ties_away_from_zero(spark):
    pairs = [
        (1, 20_000),
        (-1, 20_000),
        (1, -20_000),
        (10**17 - 1, 2 * 10**17),
        (2, 3),
        (0, 5),
    ]

    def compute_expected(numerator, denominator):
        scaled = int(abs(Fraction(numerator, denominator)) * 10**4 + Fraction(1, 2))
        return ((scaled if numerator * denominator > 0 else -scaled) / 10**4,)

    ratio_col = rounded_ratio(F.col("a"), F.col("b"))
    actual = evaluate_columns(
        spark, "a bigint, b bigint", [*pairs, (1, 0), (None, 1)], ratio_col
    )
    assert actual == [*(compute_expected(*pair) for pair in pairs), (None,), (None,)]


def test_normalize_company_name_strips_punctuation_and_one_legal_suffix(spark):
    cases = {
        " Ämber-Foods, Inc. ": "ämberfoods",
        "Amber Co Ltd": "amberco",
        "Co Amber 24": "coamber24",
        "Tobacco": "tobacco",
        "GmbH": "",
    }
    actual = evaluate_columns(
        spark,
        "name string",
        [(name,) for name in cases],
        normalize_company_name("name"),
    )
    assert actual == [(expected,) for expected in cases.values()]


def test_month_start_crosses_year_boundary_in_both_directions():
    assert dates.month_start(date(2026, 1, 31), -1) == date(2025, 12, 1)
    assert dates.month_start(date(2025, 11, 2), 2) == date(2026, 1, 1)


def test_settings_reject_period_end_before_start():
    with pytest.raises(ValueError, match="period_end"):
        Settings(period_end=date(2025, 1, 1))
