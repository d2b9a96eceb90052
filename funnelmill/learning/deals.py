"""Models for deal win probability and for imputing missing deal amounts.

Both models hold out the last quarter before the anchor date as the test set, since a model always
scores deals that are newer than its training data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.dates import month_start
from funnelmill.learning.store import ModelSpec, StoredModel
from funnelmill.marts.opportunities import with_account_columns
from funnelmill.vocabulary import REPORTING_CURRENCY

_TEST_MONTHS = 3

# Size features are the log of their ratio to a typical value, which keeps them near zero.
_TYPICAL_AMOUNT, _TYPICAL_EMPLOYEES = 10_000, 200

_FIRMOGRAPHICS = ("industry", "country", "employee_count")
_KNOWN_AT_CREATION = (
    "segment",
    "opp_type",
    "lead_source",
    "is_partner_sourced",
    "industry",
    "country",
    "company_size",
)

AMOUNT_MODEL = ModelSpec(_KNOWN_AT_CREATION, is_classifier=False)
WIN_MODEL = ModelSpec(
    (
        *_KNOWN_AT_CREATION,
        "currency",
        "owner_id",
        "owner_role",
        "deal_size",
        "has_value",
    ),
    is_classifier=True,
)


def _log_size(column: str, typical_size: int) -> Column:
    """Return log(size / typical_size), or null if the size is null or not positive."""
    return F.log(F.col(column).cast("double") / typical_size)


def build_win_examples(
    deals: DataFrame, accounts: DataFrame, anchor: date
) -> DataFrame:
    """Return every governed deal with its features and `split`: 'train', 'test' or 'unlabelled'."""
    split = (
        F.when(~F.col("is_closed") | F.col("close_date").isNull(), "unlabelled")
        .when(F.col("close_date") < month_start(anchor, -_TEST_MONTHS), "train")
        .otherwise("test")
    )
    examples = with_account_columns(deals, accounts, *_FIRMOGRAPHICS).withColumns(
        {
            "split": split,
            "label": F.col("is_won").cast("double"),
            "company_size": _log_size("employee_count", _TYPICAL_EMPLOYEES),
            "deal_size": _log_size("opp_amount", _TYPICAL_AMOUNT),
            "has_value": F.col("opp_amount") > 0,
        }
    )
    return examples.select("opp_id", "split", "is_won", "label", *WIN_MODEL.features)


def score_wins(model: StoredModel, examples: DataFrame) -> DataFrame:
    """Predict each deal's `win_probability` with the stored model."""
    return model.score(examples).selectExpr(
        "opp_id", "split", "is_won", "score AS win_probability"
    )


def build_amount_examples(
    staged_deals: DataFrame, accounts: DataFrame, anchor: date
) -> DataFrame:
    """Build examples from non-test USD deals whose amount is positive or null.

    `split` is 'train', 'test' or 'missing'.
    """
    amount = F.col("opp_amount")
    eligible = staged_deals.filter(
        ~F.col("is_test")
        & (F.col("currency") == REPORTING_CURRENCY)
        & (amount.isNull() | (amount > 0))
    )
    split = (
        F.when(amount.isNull(), "missing")
        .when(F.col("created_date") >= month_start(anchor, -_TEST_MONTHS), "test")
        .otherwise("train")
    )
    examples = with_account_columns(
        eligible, accounts, "segment", *_FIRMOGRAPHICS
    ).withColumns(
        {
            "split": split,
            "label": _log_size("opp_amount", _TYPICAL_AMOUNT),
            "company_size": _log_size("employee_count", _TYPICAL_EMPLOYEES),
        }
    )
    return examples.select(
        "opp_id", "split", "opp_amount", "label", *AMOUNT_MODEL.features
    )


def score_amounts(model: StoredModel, examples: DataFrame) -> DataFrame:
    """Return each deal's `predicted_amount`, a geometric (not arithmetic) mean of similar deals."""
    return model.score(examples).select(
        "opp_id",
        "split",
        F.col("opp_amount").cast("double").alias("opp_amount"),
        (F.exp("score") * _TYPICAL_AMOUNT).alias("predicted_amount"),
    )
