"""Lead-to-opportunity conversion model, using only features from each lead's first week."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.dates import timestamp_literal, month_start
from funnelmill.functions.text import null_to_false
from funnelmill.learning.store import ModelSpec, StoredModel
from funnelmill.operators.hot_keys import salted_join
from funnelmill.settings import Settings
from funnelmill.storage.scratch import pin

OBSERVED_DAYS = 7
OUTCOME_DAYS = 60
_TEST_MONTHS = 4

_TOP_SCORE = 100
_POINTS_PER_TOKEN = 4
_POINTS_PER_BAND = 10


def _training_end(anchor: date) -> Column:
    return timestamp_literal(month_start(anchor, -_TEST_MONTHS))


def _steps(max_step: Column, *suffix: Column | str) -> Column:
    """Return one distinct token for each step from 0 through `max_step` (thermometer encoding)."""
    return F.transform(
        F.sequence(F.lit(0), max_step), lambda step: F.concat_ws(" ", step, *suffix)
    )


def _log2_count_tokens(count: Column, *suffix: Column | str) -> Column:
    """Encode a positive count as floor(log2(count)) + 1 distinct tokens."""
    return _steps(F.length(F.bin(count)) - 1, *suffix)


def build_first_week_examples(
    leads: DataFrame, touches: DataFrame, scores: DataFrame, settings: Settings
) -> DataFrame:
    """Return each lead's first-week feature `tokens`, `converted` label and `split`.

    Leads are split by creation time: 'train' until four months before the anchor date, then 'test'
    if their outcome window has closed, otherwise 'recent'. Events are deduplicated. A lead's tokens
    never depend on other leads' events, and each touch type has its own tokens.
    """
    created = F.col("created_at")
    anchor = settings.anchor
    split = (
        F.when(created < _training_end(anchor), "train")
        .when(
            created < timestamp_literal(anchor - timedelta(days=OUTCOME_DAYS)), "test"
        )
        .otherwise("recent")
    )
    outcome_end = created + F.expr(f"INTERVAL {OUTCOME_DAYS} DAYS")
    labelled = pin(
        leads.filter(created.isNotNull()).select(
            "hs_contact_id",
            "segment",
            "lead_source",
            split.alias("split"),
            null_to_false(F.col("opp_at") <= outcome_end).alias("converted"),
            (created + F.expr(f"INTERVAL {OBSERVED_DAYS} DAYS")).alias("cutoff"),
        )
    )

    def get_first_week_events(events: DataFrame, ts_col: str, *cols: str) -> DataFrame:
        cutoffs = labelled.select("hs_contact_id", "cutoff")
        joined = salted_join(
            events.select("hs_contact_id", ts_col, *cols), cutoffs, "hs_contact_id"
        )
        observed = joined.filter(F.col(ts_col) <= F.col("cutoff")).select(
            "hs_contact_id", *cols
        )
        return observed.distinct()

    type_tokens = _log2_count_tokens(F.col("count"), F.lit("of type"), "event_type")
    touch_tokens = _log2_count_tokens(F.sum("count"), F.lit("touches")), F.flatten(
        F.collect_list(type_tokens)
    )
    engagement = (
        get_first_week_events(touches, "event_at_utc", "event_id", "event_type")
        .groupBy("hs_contact_id", "event_type")
        .count()
        .groupBy("hs_contact_id")
        .agg(F.concat(*touch_tokens).alias("engagement"))
    )
    peak_score = F.least(F.greatest(F.max("new_score"), F.lit(0)), F.lit(_TOP_SCORE))
    score_tokens = F.concat(
        _log2_count_tokens(F.count("*"), F.lit("score changes")),
        _steps((peak_score / _POINTS_PER_BAND).cast("int"), F.lit("band")),
        F.array_repeat(F.lit("points"), (peak_score / _POINTS_PER_TOKEN).cast("int")),
        F.array_repeat(
            F.lit("qualified"), (peak_score >= settings.mql_score).cast("int")
        ),
    )
    score_changes = get_first_week_events(
        scores, "changed_at", "score_event_id", "new_score"
    )
    scoring = score_changes.groupBy("hs_contact_id").agg(score_tokens.alias("scoring"))

    profile_tokens = (
        F.concat_ws(" ", F.lit(name), name) for name in ("segment", "lead_source")
    )
    activity_tokens = (
        F.coalesce(name, F.array()) for name in ("engagement", "scoring")
    )
    return (
        labelled.join(engagement, "hs_contact_id", "left")
        .join(scoring, "hs_contact_id", "left")
        .withColumn("tokens", F.concat(F.array(*profile_tokens), *activity_tokens))
        .selectExpr("hs_contact_id AS lead_id", "split", "converted", "tokens")
    )


def train_conversion_model(
    model: StoredModel, examples: DataFrame, settings: Settings
) -> None:
    """Fit a logistic regression on the 'train' split of the first-week examples and save it.

    The model's metadata records the `mql_score` that must be used to build examples for scoring.
    """
    labelled = examples.withColumn("label", F.col("converted").cast("double"))
    spec = ModelSpec(("tokens",), is_classifier=True, has_tokens=True)
    model.train(
        labelled.filter("split = 'train'"), spec, {"mql_score": settings.mql_score}
    )


def score_conversion(model: StoredModel, examples: DataFrame) -> DataFrame:
    """Predict each lead's conversion `probability` with the stored model."""
    return model.score(examples).selectExpr(
        "lead_id", "split", "converted", "score AS probability"
    )
