"""Builders for small test source directories. All names, emails and bad records are synthetic."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from funnelmill.sources import schemas

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

LOADED_AT = datetime(2026, 4, 1, 5, 30)

EDGE_CASE_STRINGS = (
    " padded ",
    "\ttabbed",
    'quote " and, comma',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    "#hash",
    "nul\x00 and\u2028separator",
    '""',
    "Grüße 🙂",
    "～",
    "x" * 6000,
)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_table(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write a raw table to one Parquet file. Missing columns are null, except `_synced_at`."""
    types = schemas.column_types(table)
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in types.items()])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [{"_synced_at": LOADED_AT, **row} for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_delivery(source_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all raw tables to a source directory and return its path. Omitted tables are empty."""
    for table in schemas.SCHEMAS:
        write_table(source_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(source_dir)


def deal(opp_id: str, **changes) -> dict:
    """Build a raw opportunity record that is net-new unless overridden by `changes`."""
    return {
        "opp_id": opp_id,
        "opp_name": opp_id,
        "opp_stage_num": 2,
        "opp_amount": Decimal(1000),
        "currency": "USD",
        "opp_type": "New Business",
        "created_date": date(2026, 2, 1),
        "_synced_at": LOADED_AT,
        **changes,
    }


def contact(contact_id: str, **changes) -> dict:
    """Build a raw contact record with an email derived from its ID."""
    return {"hs_contact_id": contact_id, "email": f"{contact_id}@x.test", **changes}


def score(contact_id: str, value: int | None, timestamp: str, **changes) -> dict:
    """Build a raw score change event for a contact."""
    event_id = f"{contact_id} {timestamp}"
    return {
        "score_event_id": event_id,
        "hs_contact_id": contact_id,
        "new_score": value,
        "changed_at": at(timestamp),
        **changes,
    }


def change(opp_id: str, stage: int | None, timestamp: str, **changes) -> dict:
    """Build a raw stage change event for an opportunity."""
    return {
        "history_id": f"{opp_id} {timestamp}",
        "opp_id": opp_id,
        "to_stage_num": stage,
        "changed_at": at(timestamp),
        **changes,
    }


def touch(
    contact_id: str | None, campaign: str | None, timestamp: str, **changes
) -> dict:
    """Build a raw marketing touch event."""
    row = {
        "hs_contact_id": contact_id,
        "campaign": campaign,
        "event_at_utc": at(timestamp),
    }
    return {"event_id": f"{contact_id} {timestamp}", **row, **changes}


def entry(contact_id: str, stage: str, timestamp: str | None) -> dict:
    """Build a raw event for a contact entering a lifecycle stage."""
    return {
        "hs_contact_id": contact_id,
        "lifecycle_stage": stage,
        "entered_at": timestamp and at(timestamp),
    }


def extract_line(row: Mapping) -> str:
    """Serialize a raw opportunity as a CSV line of a daily extract."""
    values = (row.get(name) for name in schemas.column_types(schemas.OPPORTUNITIES))
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        str(v).lower() if isinstance(v, bool) else v for v in values
    )
    return buffer.getvalue().removesuffix("\r\n")


class _DirtyDataGenerator(random.Random):
    """Random data generator that uses low-cardinality values to force frequent collisions."""

    def one_of(self, *values):
        return self.choice(values)

    def mostly(self, value, *edge_cases):
        return self.choice((None, *edge_cases)) if self.random() < 0.15 else value

    def key(self, prefix: str, cardinality: int) -> str:
        """Return a skewed ID below `cardinality`; a third of the draws return one hot key."""
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"

    def day(self) -> date:
        return date(2025, 7, 20) + timedelta(days=self.randrange(0, 270, 3))

    def time(self) -> datetime:
        if self.random() < 0.15:
            edge_cases = (
                "2025-11-02 01:30",
                "2026-03-08 02:30",
                "2025-09-01",
                "2026-03-01 12:00",
            )
            return at(self.choice(edge_cases))
        minutes = self.one_of(0, 0, 5, 6, 30, 60, 91, 1439)
        micros = self.one_of(0, 0, 0, 1, 59_999_999)
        return at(str(self.day())) + timedelta(minutes=minutes, microseconds=micros)

    def label(self) -> str | None:
        return self.mostly(self.one_of("S", " M ", "L"), "", "  ", "m", "\tL")

    def logged(self, rows: list[dict], event_time_col: str | None) -> list[dict]:
        """Simulate an event log with early and late arrivals and duplicates, many of one row."""
        for row in rows if event_time_col else ():
            delay = timedelta(hours=self.one_of(-5, 1, 24, 25, 900))
            row["_synced_at"] = (row[event_time_col] or LOADED_AT) + delay
        events = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 60
        self.shuffle(events)
        return events

    def deal(self, opp_id: str) -> dict:
        amount = Decimal(self.one_of(99_999, 100_000, 1, self.randrange(10**7))) / 100
        return {
            "opp_id": opp_id,
            "account_id": self.mostly(self.key("A", 32), ""),
            "owner_id": self.mostly(self.key("U", 14), ""),
            "opp_name": self.mostly(self.one_of("Pilot", "pilot"), *EDGE_CASE_STRINGS),
            "opp_stage": self.mostly("Demo"),
            "opp_stage_num": self.mostly(self.randrange(7), 9, -1),
            "opp_amount": self.mostly(amount, Decimal(0), Decimal(-5)),
            "currency": self.mostly("USD", "usd", "EUR", ""),
            "opp_type": self.mostly("New Business", "Renewal", "Expansion", ""),
            "lead_source": self.mostly(
                self.one_of("Inbound", "Paid", "Outbound"), "", "paid"
            ),
            "is_partner_sourced": self.mostly(False, True),
            "created_date": self.mostly(self.day(), date(2026, 3, 31)),
            "close_date": self.mostly(self.day()),
            "is_won": self.one_of(True, False, None),
            "is_closed": self.one_of(True, True, False, None),
            "is_test": self.mostly(False, True),
            "source_hs_contact_id": self.mostly(self.key("C", 130), ""),
            "source_sf_lead_id": self.mostly("L1", ""),
            "_synced_at": LOADED_AT + timedelta(days=self.one_of(-1, 0, 0, 1, 2, 3)),
        }

    def extract_line(self) -> str:
        line = extract_line(self.deal(self.key("D", 220)))
        header = ",".join(schemas.column_types(schemas.OPPORTUNITIES))
        bad_lines = (
            "",
            header,
            line + ",",
            line[line.index(",") :],
            line.replace("-0", "-", 1),
        )
        return self.choice(bad_lines) if self.random() < 0.2 else line


def _generate_crm_tables(gen: _DirtyDataGenerator) -> dict[str, list[dict]]:
    timezones = (
        "America/New_York",
        "Australia/Lord_Howe",
        "Asia/Kolkata",
        "IST",
        "+02:00",
        "",
        None,
    )
    companies = (
        "Amber Foods",
        "Amber Goods, Inc.",
        "Ämber Foods",
        "Abc Ltd",
        "Amber Food Co",
    )
    stage_changes = [
        {
            "history_id": f"H{n}",
            "opp_id": gen.key("D", 210),
            "from_stage_num": gen.mostly(gen.randrange(6)),
            "to_stage_num": gen.mostly(gen.randrange(7), 9),
            "changed_at": gen.time(),
            "changed_by": gen.mostly("U1", ""),
        }
        for n in range(600)
    ]
    activities = [
        {
            "activity_id": f"V{n}",
            "lead_id": gen.mostly(gen.key("L", 150), ""),
            "owner_id": gen.mostly(gen.key("U", 14), ""),
            "activity_type": gen.mostly("call", ""),
            "activity_at": gen.mostly(gen.time()),
        }
        for n in range(400)
    ]
    return {
        schemas.ACCOUNTS: [
            {
                "account_id": f"A{n}",
                "account_name": (*EDGE_CASE_STRINGS, None, *companies * 4)[n],
                "segment_raw": gen.label(),
                "industry": gen.mostly("Retail", ""),
                "employee_count": gen.mostly(gen.one_of(199, 200, 1999, 2000), 0, -1),
                "is_test": gen.mostly(False, True),
            }
            for n in range(30)
        ],
        schemas.USERS: [
            {
                "user_id": f"U{n}",
                "role": gen.mostly(gen.one_of("AE", "SDR"), "", "ae"),
                "segment_raw": gen.label(),
                "timezone": timezones[n % len(timezones)],
                "is_active": gen.one_of(True, False, None),
                "_synced_at": at("2026-03-31 11:59"),
            }
            for n in range(12)
        ],
        schemas.OPPORTUNITIES: [
            deal("D0"),
            *(gen.deal(f"D{n}") for n in range(1, 200)),
        ],
        schemas.OPPORTUNITY_EXTRACTS: [
            {
                "line_id": n,
                "file_name": f"deals_{n % 3}.csv",
                "landed_at": at("2026-04-02 06:00") + timedelta(days=n % 3 * 6),
                "csv_line": gen.extract_line(),
            }
            for n in range(250)
        ],
        schemas.STAGE_HISTORY: gen.logged(stage_changes, "changed_at"),
        schemas.ACTIVITIES: gen.logged(activities, "activity_at"),
    }


def _generate_marketing_tables(gen: _DirtyDataGenerator) -> dict[str, list[dict]]:
    companies = (
        "amber foods llc",
        "Amber Hoods",
        "Ambr-Goods",
        "Amber Foodss",
        "abc",
        "x" * 5999,
    )
    stages = ("New", "MQL", "SAL", "SQL", "Opportunity", "sal", "")
    touches = [
        {
            "event_id": f"T{n}",
            "hs_contact_id": gen.mostly(gen.key("C", 125), "") if n else "C0",
            "event_type": gen.mostly("page_view", "trial_request"),
            "event_at_utc": gen.time(),
            "campaign": gen.mostly(
                gen.one_of("ads", "fair", "mail"), "", " ads", "start", "loss"
            ),
        }
        for n in range(900)
    ]
    scores = [
        {
            "score_event_id": f"S{n}",
            "hs_contact_id": gen.mostly(gen.key("C", 125)) or "",
            "new_score": gen.mostly(gen.one_of(10, 39, 40, 49, 50, 70)),
            "changed_at": gen.time(),
        }
        for n in range(700)
    ]
    lifecycle_events = [
        {
            "hs_contact_id": gen.key("C", 125),
            "lifecycle_stage": gen.choice(stages),
            "entered_at": gen.mostly(gen.time()),
        }
        for _ in range(1200)
    ]
    return {
        schemas.CONTACTS: [
            {
                "hs_contact_id": f"C{n}",
                "email": gen.mostly(
                    f"{gen.one_of('p', 'P', ' p')}{gen.randrange(150)}@x.test", ""
                ),
                "account_name_freetext": gen.mostly(
                    gen.choice(companies), *EDGE_CASE_STRINGS
                ),
                "hs_lead_score": gen.mostly(gen.one_of(39, 40, 50)),
                "lead_source_hs": gen.mostly(
                    gen.one_of(" PPC ", "Trade Show", "podcast"), "\tppc"
                ),
                "segment_raw_hs": gen.label(),
                "created_at": gen.mostly(gen.time()),
                "is_internal": gen.mostly(False, True),
            }
            for n in range(120)
        ],
        schemas.TOUCHES: gen.logged(touches, "event_at_utc"),
        schemas.SCORES: gen.logged(scores, "changed_at"),
        schemas.LIFECYCLE: gen.logged(lifecycle_events, None),
        schemas.CROSSWALK: [
            {"hs_contact_id": f"C{n}", "sf_lead_id": gen.mostly(gen.key("L", 150), "")}
            for n in range(125)
            if n % 17 != 3
        ],
        schemas.SEGMENT_MAP: [
            {"segment_raw": label, "segment_canonical": segment}
            for label, segment in (
                ("S", "SMB"),
                ("M", "Mid-Market"),
                ("L", "Enterprise"),
                ("", "SMB"),
            )
        ],
    }


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate dirty rows for every raw table. Only the key constraints are guaranteed to hold."""
    gen = _DirtyDataGenerator(seed)
    return _generate_crm_tables(gen) | _generate_marketing_tables(gen)
