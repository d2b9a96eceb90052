"""Business parameters for a pipeline run."""

import json
from dataclasses import asdict, dataclass, fields
from datetime import date, datetime, time


@dataclass(frozen=True)
class Settings:
    """All inputs that affect results, apart from the raw tables. No job reads the system clock.

    Attributes:
        anchor: Reference date used in place of the current date.
        period_start: First day of the reporting period.
        period_end: Last day of the reporting period, inclusive.
        mql_score: Governed score threshold at which a contact is marketing-qualified.
        naive_mql_score: Lower score threshold used by the marketing platform.
        sla_minutes: Maximum time for a rep to respond to a new MQL, per segment.
        mid_market_employees: Minimum employee count for an unlabelled account to be Mid-Market.
        enterprise_employees: Minimum employee count for an unlabelled account to be Enterprise.
        win_rate_min_amount: Deals below this amount are excluded from the win rate.
        win_rate_min_days: Deals closed in fewer days are excluded from the win rate.
        cohort_months: Number of months to track each MQL cohort.
        freshness_warn_hours: A source older than this triggers a warning.
        freshness_error_hours: A source older than this is stale.
        calendar_start: First day of the date dimension.
        calendar_end: Last day of the date dimension, inclusive.
    """

    anchor: date = date(2026, 4, 1)
    period_start: date = date(2025, 9, 1)
    period_end: date = date(2026, 3, 31)
    mql_score: int = 50
    naive_mql_score: int = 40
    sla_minutes: tuple[tuple[str, int], ...] = (
        ("SMB", 5),
        ("Mid-Market", 15),
        ("Enterprise", 60),
    )
    mid_market_employees: int = 200
    enterprise_employees: int = 2000
    win_rate_min_amount: int = 1000
    win_rate_min_days: int = 7
    cohort_months: int = 6
    freshness_warn_hours: int = 12
    freshness_error_hours: int = 24
    calendar_start: date = date(2025, 1, 1)
    calendar_end: date = date(2026, 12, 31)

    def __post_init__(self) -> None:
        if self.period_end < self.period_start:
            raise ValueError("period_end lies before period_start")
        if self.calendar_end < self.calendar_start:
            raise ValueError("calendar_end lies before calendar_start")
        if self.cohort_months < 0:
            raise ValueError("cohort_months must not be negative")

    def as_record(self) -> dict:
        """Serialize the settings to a JSON-compatible dict."""
        return json.loads(json.dumps(asdict(self), default=str))

    @classmethod
    def from_record(cls, record: dict) -> "Settings":
        """Deserialize settings from a dict produced by `as_record`."""
        date_fields = (field.name for field in fields(cls) if field.type is date)
        parsed = {name: date.fromisoformat(record[name]) for name in date_fields}
        return cls(
            **record
            | parsed
            | {"sla_minutes": tuple(map(tuple, record["sla_minutes"]))}
        )

    @property
    def as_of(self) -> datetime:
        """Noon on the anchor date, the reference time for freshness checks on the morning loads."""
        return datetime.combine(self.anchor, time(12))


DEFAULTS = Settings()
