"""Marketing touches attributed to each net-new deal.

A deal's journey is all of its contact's touches before the deal's creation date. Each journey is
therefore a prefix of the contact's timeline, shared by deals with the same contact and date. The
jobs here use this to sort and count each contact's touches once, regardless of its number of deals.
Throughout the module, `end_dates` is the output of `journey_ends`, `eligible_touches` is the output
of `journey_touches`, and `hot_keys` holds the skewed contact ids in the touch log.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.functions.dates import day_of, micros_between
from funnelmill.operators.frames import union_by_name
from funnelmill.operators.hot_keys import HotKeys
from funnelmill.operators.joins import skew_join
from funnelmill.operators.ordered import OrderedGroups, position

CONTACT = "hs_contact_id"
JOURNEY_KEY = [CONTACT, "created_date"]

_CAMPAIGN_KEY = (CONTACT, "campaign")
_TOUCH_COLUMNS = ("event_id", "campaign", "event_at_utc")
_RANKS_PER_BLOCK = 16_384
_ERA_HALF_LIVES = 512
_MICROS_PER_DAY = 86_400 * 10**6


def attributable_deals(deals: DataFrame) -> DataFrame:
    """Return net-new deals that have a creation date and a contact, renamed to `hs_contact_id`."""
    net_new = deals.filter("is_net_new").withColumnRenamed(
        "source_hs_contact_id", CONTACT
    )
    return net_new.filter(
        F.col(CONTACT).isNotNull() & F.col("created_date").isNotNull()
    )


def journey_ends(deals: DataFrame) -> DataFrame:
    """Collect each contact's journey end dates as `deal_days`, bounded at one entry per day."""
    deal_days = F.collect_set("created_date").alias("deal_days")
    return attributable_deals(deals).groupBy(CONTACT).agg(deal_days)


def journey_touches(
    end_dates: DataFrame, touches: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the raw touches that belong to at least one journey, adding a `day` column."""
    cutoffs = end_dates.select(
        CONTACT, F.array_max("deal_days").cast("timestamp_ntz").alias("_cutoff")
    )
    return (
        hot_keys.join(touches.select(CONTACT, *_TOUCH_COLUMNS), cutoffs)
        .filter("event_at_utc < _cutoff")
        .drop("_cutoff")
        .withColumn("day", day_of("event_at_utc"))
    )


def _block_index(rank_column: str) -> Column:
    return F.expr(f"({rank_column} - 1) div {_RANKS_PER_BLOCK}")


def _journey_lengths(end_dates: DataFrame, eligible_touches: DataFrame) -> DataFrame:
    """Compute each non-empty journey's `touch_count` as a daily running total per contact."""
    daily_counts = eligible_touches.groupBy(CONTACT, "day").count()
    deal_days = end_dates.select(CONTACT, F.explode("deal_days").alias("day"))
    running_window = Window.partitionBy(CONTACT).orderBy(
        "day", F.asc_nulls_first("count")
    )
    return (
        union_by_name([daily_counts, deal_days])
        .withColumn("touch_count", F.sum("count").over(running_window))
        .filter("count IS NULL AND touch_count > 0")
        .selectExpr(CONTACT, "day AS created_date", "touch_count")
    )


def rank_touches(
    deals: DataFrame,
    end_dates: DataFrame,
    eligible_touches: DataFrame,
    hot_keys: HotKeys,
) -> DataFrame:
    """Return one row per net-new deal and journey touch, with `touch_rank` and `touch_count`.

    There is no lookback limit, and source touches are not deduplicated. The join key is
    (contact, rank block), which spreads a skewed contact's rows across many tasks.
    """
    ranked = (
        OrderedGroups(eligible_touches, CONTACT, hot_keys)
        .scan(
            eligible_touches.drop("day"),
            ["event_at_utc", "event_id"],
            {"touch_rank": position()},
        )
        .withColumn("_block", _block_index("touch_rank"))
    )
    lengths = _journey_lengths(end_dates, eligible_touches)
    deal_blocks = skew_join(attributable_deals(deals), lengths, JOURNEY_KEY).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), _block_index("touch_count")))
    )
    return (
        skew_join(ranked, deal_blocks, [CONTACT, "_block"])
        .filter("touch_rank <= touch_count")
        .select(
            "opp_id",
            "segment",
            "opp_amount",
            *_TOUCH_COLUMNS,
            "touch_rank",
            "touch_count",
        )
    )


def _build_campaign_timelines(
    end_dates: DataFrame, eligible_touches: DataFrame, half_life_days: float
) -> DataFrame:
    """Return one row per touch day and per subsequent deal day, for each contact and campaign."""
    sort_key = F.struct("event_at_utc", "event_id")
    midnight = F.col("day").cast("timestamp_ntz")
    day_fraction = micros_between(midnight, F.col("event_at_utc")) / _MICROS_PER_DAY
    daily_stats = F.struct(
        F.count("*").alias("touches"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.sum(F.pow(2, day_fraction / half_life_days)).alias("weight"),
    )
    # Spark uses sort-based aggregation for the min of a struct; a leading hash speeds up the sort.
    # Each collected list is bounded at one entry per calendar day.
    touch_days = (
        eligible_touches.groupBy(F.hash(*_CAMPAIGN_KEY, "day"), *_CAMPAIGN_KEY, "day")
        .agg(daily_stats.alias("daily"))
        .groupBy(*_CAMPAIGN_KEY)
        .agg(
            F.collect_list(F.struct("day", "daily")).alias("days"),
            F.min("day").alias("since"),
        )
    )
    deal_markers = F.transform(
        F.filter("deal_days", lambda day: day > F.col("since")),
        lambda day: F.struct(day.alias("day"), F.lit(None).alias("daily")),
    )
    return (
        skew_join(touch_days, end_dates, CONTACT)
        .repartition(*_CAMPAIGN_KEY)
        .select(*_CAMPAIGN_KEY, F.inline(F.concat("days", deal_markers)))
    )


def journey_campaigns(
    end_dates: DataFrame, eligible_touches: DataFrame, half_life_days: float
) -> DataFrame:
    """Compute the touch count, first and last touch, and decayed weight per journey and campaign.

    These are running aggregates per contact and campaign, evaluated on each deal date. The cost is
    linear in input and output size, and a skewed contact's rows are partitioned by campaign.
    """
    # Weights double every half-life. To avoid overflow, each is relative to the start of its era,
    # a fixed period of `_ERA_HALF_LIVES` half-lives.
    half_lives = F.unix_date("day") / half_life_days
    era = F.floor(half_lives / _ERA_HALF_LIVES)
    weight = F.col("daily.weight") * F.pow(2, half_lives - era * _ERA_HALF_LIVES)
    timelines = _build_campaign_timelines(end_dates, eligible_touches, half_life_days)
    timelines = timelines.withColumns(
        {"era": era, "weight": weight, "is_touch": F.isnotnull("daily")}
    )

    campaign_window = Window.partitionBy(*_CAMPAIGN_KEY)
    running_window = campaign_window.orderBy("era", "day", "is_touch")
    era_window = Window.partitionBy(*_CAMPAIGN_KEY, "era").orderBy("day", "is_touch")
    prev_era_weight = F.sum("weight").over(
        campaign_window.orderBy("era").rangeBetween(-1, -1)
    )
    total = (
        F.sum("weight").over(era_window)
        + F.coalesce(prev_era_weight, F.lit(0.0)) * 0.5**_ERA_HALF_LIVES
    )
    decayed = F.when(F.col("is_touch"), F.struct("era", total.alias("weight")))
    return (
        timelines.withColumn("decayed", decayed)
        .select(
            *_CAMPAIGN_KEY,
            F.col("day").alias("created_date"),
            "is_touch",
            F.sum("daily.touches").over(running_window).alias("touches"),
            F.min("daily.first").over(running_window).alias("first"),
            F.max("daily.last").over(running_window).alias("last"),
            F.max("decayed").over(running_window).alias("decayed"),
        )
        .filter("NOT is_touch")
        .drop("is_touch")
    )


def deal_campaigns(
    deals: DataFrame,
    end_dates: DataFrame,
    eligible_touches: DataFrame,
    half_life_days: float = 7,
) -> DataFrame:
    """Build the attribution model inputs, with one row per net-new deal and journey campaign.

    Returns:
        The deal's columns plus `campaign`; `touches`, the campaign's portion of the journey's
        `touch_count`; `is_first` and `is_last`, whether it has the first or last touch; and
        `decay_share`, its share of the time-decay weight with a half-life of `half_life_days`.
    """
    journey_window = Window.partitionBy(*JOURNEY_KEY)
    era_offset = F.max("decayed.era").over(journey_window) - F.col("decayed.era")
    campaign_stats = (
        journey_campaigns(end_dates, eligible_touches, half_life_days)
        .withColumn(
            "weight", F.col("decayed.weight") * F.pow(0.5, era_offset * _ERA_HALF_LIVES)
        )
        .select(
            *JOURNEY_KEY,
            "campaign",
            "touches",
            F.sum("touches").over(journey_window).alias("touch_count"),
            (F.col("first") == F.min("first").over(journey_window)).alias("is_first"),
            (F.col("last") == F.max("last").over(journey_window)).alias("is_last"),
            (F.col("weight") / F.sum("weight").over(journey_window)).alias(
                "decay_share"
            ),
        )
    )
    return skew_join(attributable_deals(deals), campaign_stats, JOURNEY_KEY)
