"""Profile raw source data and count the rows affected by each known data quality defect."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.text import is_non_empty
from funnelmill.operators.frames import union_by_name
from funnelmill.operators.joins import skew_join
from funnelmill.plans.warehouse import Warehouse
from funnelmill.sources import schemas
from funnelmill.staging.common import with_segment
from funnelmill.staging.crm import DEAL_DEDUPE_KEY, clean_opportunities

# Deal types for existing customers.
_FOLLOW_ON_TYPES = ("Renewal", "Expansion")


def _aggregate_measures(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    aggregated = df.agg(
        *(agg_expr.cast("double").alias(name) for name, agg_expr in measures.items())
    )
    return aggregated.unpivot([], list(measures), "measure", "value")


def profile_raw_data(warehouse: Warehouse) -> DataFrame:
    """Compute row counts and basic funnel metrics on raw data, including duplicates and test rows."""
    settings = warehouse.settings
    score = F.col("hs_lead_score")
    governed_mql_count = F.count_if(score >= settings.mql_score)
    naive_mql_count = F.count_if(score >= settings.naive_mql_score)
    closed_count = F.count_if("is_closed")
    won_count = F.count_if(F.col("is_closed") & F.col("is_won"))
    measures_by_table = {
        schemas.CONTACTS: {
            f"score_{settings.mql_score}": governed_mql_count,
            f"score_{settings.naive_mql_score}": naive_mql_count,
            "score_uplift": F.try_divide(naive_mql_count, governed_mql_count) - 1,
        },
        schemas.OPPORTUNITIES: {
            "funnel_opps": F.count_if(is_non_empty("source_hs_contact_id")),
            "renewal_opps": F.count_if(F.col("opp_type").isin(*_FOLLOW_ON_TYPES)),
            "closed_opps": closed_count,
            "won_opps": won_count,
            "win_rate": F.coalesce(F.try_divide(won_count, closed_count), F.lit(0.0)),
        },
    }
    return union_by_name(
        _aggregate_measures(
            warehouse[table], {table: F.count("*"), **measures_by_table.get(table, {})}
        )
        for table in schemas.WAREHOUSE_TABLES
    )


def _count_flagged_rows(df: DataFrame, **defects: Column) -> DataFrame:
    counts = df.agg(
        F.count("*").alias("rows_checked"),
        *(F.count_if(condition).alias(defect) for defect, condition in defects.items()),
    )
    return counts.unpivot("rows_checked", list(defects), "defect", "rows_affected")


def _count_duplicates(
    df: DataFrame, defect: str, *dedupe_keys: Column | str
) -> DataFrame:
    return df.agg(
        F.lit(defect).alias("defect"),
        F.count("*").alias("rows_checked"),
        (F.count("*") - F.count_distinct(F.struct(*dedupe_keys))).alias(
            "rows_affected"
        ),
    )


def _count_deal_defects(warehouse: Warehouse) -> DataFrame:
    owners = warehouse.dim_users.selectExpr("user_id AS owner_id", "is_active")
    history_counts = (
        warehouse[schemas.STAGE_HISTORY]
        .groupBy("opp_id")
        .agg(F.count("*").alias("changes"))
    )
    deals = clean_opportunities(warehouse[schemas.OPPORTUNITIES])
    return _count_flagged_rows(
        skew_join(deals, owners, "owner_id", "left").join(
            history_counts, "opp_id", "left"
        ),
        blank_owner=F.col("is_orphaned"),
        inactive_owner=~F.col("is_active"),
        null_amount=F.col("has_null_amount"),
        zero_amount=F.col("opp_amount") == 0,
        non_usd=F.col("is_non_usd"),
        test_opportunity=F.col("is_test"),
        missing_history=F.col("is_closed") & F.col("changes").isNull(),
    )


def _count_contact_defects(warehouse: Warehouse) -> DataFrame:
    settings = warehouse.settings
    peak_score = F.col("peak_score")
    return _count_flagged_rows(
        warehouse[schemas.CONTACTS].join(
            warehouse.peak_scores, "hs_contact_id", "left"
        ),
        internal_contact=F.col("is_internal"),
        threshold_drift=(peak_score >= settings.naive_mql_score)
        & (peak_score < settings.mql_score),
    )


def count_defects(warehouse: Warehouse) -> DataFrame:
    """Return one row per known defect type with the number of raw rows affected."""
    segmented_accounts = with_segment(
        warehouse[schemas.ACCOUNTS],
        "segment_raw",
        warehouse[schemas.SEGMENT_MAP],
        F.lit(None),
    )
    return union_by_name(
        [
            _count_duplicates(
                warehouse[schemas.OPPORTUNITIES],
                "duplicate_opportunity",
                *DEAL_DEDUPE_KEY,
            ),
            _count_deal_defects(warehouse),
            _count_duplicates(
                warehouse[schemas.CONTACTS], "duplicate_contact", F.lower("email")
            ),
            _count_contact_defects(warehouse),
            _count_flagged_rows(
                segmented_accounts, unresolved_segment=F.col("segment").isNull()
            ),
            _count_flagged_rows(
                warehouse.stg_stage_history, late_history=F.col("is_late_arriving")
            ),
            _count_flagged_rows(
                warehouse.activities_utc, no_utc_time=F.col("activity_at_utc").isNull()
            ),
            _count_flagged_rows(
                warehouse.stg_crosswalk, broken_crosswalk=F.col("is_unmatched")
            ),
        ]
    )
