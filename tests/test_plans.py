"""Test the physical plan properties required to run at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill import Warehouse
from funnelmill.attribution.touches import journey_campaigns, journey_ends
from funnelmill.operators.hot_keys import HOT_GROUP_ROWS, salted_join
from funnelmill.operators.joins import skew_join
from funnelmill.plans.warehouse import MARTS
from funnelmill.quality.suite import NO_TEST_RECORDS
from funnelmill.reports.queries import report_cohort_triangle
from funnelmill.sources import schemas
from tests.measuring import get_physical_plan


def count_table_scans(df: DataFrame) -> Counter:
    return Counter(re.findall(r"Location: .*/(\w+)\.parquet", get_physical_plan(df)))


@pytest.fixture(scope="module")
def warehouse(spark, sample) -> Warehouse:
    """Return a warehouse with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Warehouse(session, sample)


@pytest.mark.parametrize("mart", MARTS)
def test_marts_avoid_python_udfs_cartesian_products_and_broadcasts(warehouse, mart):
    assert not re.search(
        "Python|Pandas|Cartesian|Broadcast", get_physical_plan(warehouse[mart])
    )


def test_kpis_scan_each_lead_event_log_once(warehouse):
    scans = count_table_scans(warehouse.fct_metric_values)
    assert (
        scans[schemas.SCORES]
        == scans[schemas.LIFECYCLE]
        == scans[schemas.ACTIVITIES]
        == 1
    )


def test_reconciliation_avoids_redundant_scans_and_shuffles(warehouse):
    single_scans = dict.fromkeys(
        [schemas.CONTACTS, schemas.CROSSWALK, schemas.SCORES], 1
    )
    scans = count_table_scans(warehouse.metric_reconciliation)
    assert scans.items() >= (single_scans | {schemas.OPPORTUNITIES: 2}).items()
    assert (
        get_physical_plan(warehouse.metric_reconciliation, "simple").count("Exchange")
        <= 7
    )


def test_cohort_triangle_does_not_scan_opportunities(spark, sample):
    assert schemas.OPPORTUNITIES not in count_table_scans(
        report_cohort_triangle(spark, sample)
    )


def test_lead_outcomes_shuffles_each_join_side_once(warehouse):
    materialized = warehouse.pinned("deals", "lead_stages")
    assert (
        get_physical_plan(materialized.lead_outcomes, "simple").count("Exchange") == 2
    )


def test_attribution_scans_accounts_once(warehouse):
    for mart in ("fct_attribution", "attribution_touches"):
        assert count_table_scans(warehouse[mart])[schemas.ACCOUNTS] == 1


def test_journey_counts_avoid_joining_touch_dates_to_deal_dates(warehouse):
    ranked_df = warehouse.pinned("segmented_deals").attribution_touches
    assert get_physical_plan(ranked_df, "simple").count("Join ") == 2


def test_checks_for_test_records_do_not_shuffle_fact_tables(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    raw = Warehouse(session, sample)
    facts = {
        "fct_opportunities": raw[schemas.OPPORTUNITIES],
        "fct_leads": raw[schemas.CONTACTS],
    }
    for check in NO_TEST_RECORDS:
        assert "hashpartitioning" not in get_physical_plan(
            check.checked_rows(raw.using(facts))
        )


def test_hot_key_detection_is_cached(warehouse):
    table_and_key = schemas.TOUCHES, "hs_contact_id"
    assert warehouse.using({}).hot_keys(*table_and_key) is warehouse.hot_keys(
        *table_and_key
    )


def test_filters_and_projections_are_pushed_down(warehouse):
    plan = get_physical_plan(warehouse.fct_funnel_conversion)
    assert "GreaterThanOrEqual(new_score,50)" in plan
    assert "struct<hs_contact_id:string,new_score:int>" in plan
    assert "raw_sf_activities" not in plan and "raw_sf_accounts" not in plan


def test_rows_are_partially_deduplicated_before_shuffle(warehouse):
    for relation in ("stg_contacts", "stg_opportunities", "first_activity"):
        assert re.search(
            r"WindowGroupLimit .*, 1, Partial",
            get_physical_plan(warehouse[relation], "simple"),
        )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = session.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    counts = df.groupBy("key").count()
    for joined, is_split in (
        (df.join(counts, "key"), False),
        (skew_join(df, counts, "key"), True),
    ):
        result_df = joined.groupBy("key").sum("id", "count").groupBy().max()
        result_df.collect()
        assert ("skew=true" in get_physical_plan(result_df, "simple")) == is_split


def test_null_join_keys_are_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(4000).selectExpr("id", "if(id = 7, id, NULL) AS key")
    joined = skew_join(df, df.toDF("found", "key"), "key", "left", spread_nulls_by="id")
    stats = (
        joined.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("found"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in stats) < 1200
    assert sum(match_count for _, _, match_count in stats) == 1


def test_salted_join_distributes_duplicate_rows_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(HOT_GROUP_ROWS, "1000")
    df = session.range(0, 30_000, numPartitions=40).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = session.range(30_000).selectExpr("id AS key", "id + 1 AS value")
    joined = salted_join(df, lookup_df, "key")
    stats = (
        joined.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("value"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in stats) < 30_000 / 5
    assert sum(total for _, _, total in stats) == 30_000 + sum(range(1, 30_000, 2))


def test_hot_contact_journeys_are_partitioned_by_campaign(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    day_expr = "date_add(DATE '2025-01-01', int(id % 300))"
    deals_df = session.range(300).selectExpr(
        "'all' AS source_hs_contact_id",
        "true AS is_net_new",
        f"{day_expr} + 1 AS created_date",
    )
    touches_df = session.range(300 * 50).selectExpr(
        "'all' AS hs_contact_id",
        "string(id) AS event_id",
        "string(id div 300) AS campaign",
        f"{day_expr} AS day",
        f"cast({day_expr} AS timestamp_ntz) AS event_at_utc",
    )
    totals = journey_campaigns(journey_ends(deals_df), touches_df, half_life_days=7)
    stats = (
        totals.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("touches"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in stats) <= 300 * 50 / 5
    assert sum(total for _, _, total in stats) == 50 * sum(range(301))
    assert not re.search(
        r"hashpartitioning\(hs_contact_id#\d+, 16\), REP", get_physical_plan(totals)
    )
