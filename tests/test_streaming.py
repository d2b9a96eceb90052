"""Test that streaming jobs match batch results despite out-of-order data and job failures."""

import shutil
from collections import defaultdict
from datetime import timedelta

import pytest

from funnelmill import Warehouse
from funnelmill.cli import STREAMS
from funnelmill.session import STATE_CONF
from funnelmill.sources import schemas
from funnelmill.storage.scratch import pin
from funnelmill.storage.tables import Batch
from funnelmill.streaming.deals import CurrentStage
from funnelmill.streaming.feeds import DeduplicatedEventTable
from funnelmill.streaming.freshness import FeedFreshness
from funnelmill.streaming.leads import MqlDetection, SpeedToLead
from funnelmill.streaming.touches import CampaignDaily, TouchIngest, TouchSessions
from tests.comparing import assert_same_rows, run_checks_concurrently
from tests.deliveries import at, generate_dirty_tables, write_table
from tests.measuring import measured, work_of
from tests.stopping import dies_at_commit

TABLES = generate_dirty_tables(seed=1)


def group_events(table: str, time_col: str, key_fn) -> dict[object, list[dict]]:
    """Deduplicate an event log and group it by `key_fn`, sorting each group by time and ID."""
    id_col = schemas.EVENT_LOGS[table]
    rows_by_id = {row[id_col]: row for row in TABLES[table]}
    groups = defaultdict(list)
    for row in sorted(
        rows_by_id.values(), key=lambda row: (row[time_col], row[id_col])
    ):
        groups[key_fn(row)].append(row)
    return groups


@pytest.fixture
def run_with_a_stop(tmp_path):
    """Run a job on three batches, with a failure and restart at the second batch's last commit."""

    def run(make_job, commits_per_batch: int):
        landing_dir = tmp_path / "landing"
        output_dir = str(tmp_path / "job")
        job = make_job(output_dir)

        def write_batch(index: int) -> None:
            for feed in job.feeds:
                write_table(
                    landing_dir / feed / f"{index}.parquet",
                    feed,
                    TABLES[feed][index::3],
                )

        write_batch(0)
        write_batch(1)
        with dies_at_commit(2 * commits_per_batch):
            job.catch_up(str(landing_dir), files_per_batch=1)
        write_batch(2)
        return make_job(output_dir).catch_up(str(landing_dir), files_per_batch=1)

    return run


def test_touches_are_ingested_exactly_once(spark, run_with_a_stop):
    ingested_df = run_with_a_stop(
        lambda path: TouchIngest(spark, path), commits_per_batch=2
    )
    expected = {
        (
            row["event_id"],
            "table" if row["hs_contact_id"] else "quarantine",
            row["_synced_at"],
        )
        for row in TABLES[schemas.TOUCHES]
    }
    assert_same_rows(ingested_df["event_id", "destination", "synced_at"], expected)


def test_deduplicating_late_events_does_not_shuffle_stored_events(
    slicing_spark, tmp_path
):
    def make_events(*range_args: int):
        time_expr = (
            "TIMESTAMP_NTZ '2026-01-01' + make_dt_interval(int(id % 60)) AS time"
        )
        return slicing_spark.range(*range_args).selectExpr(
            "string(id) AS event_id", time_expr
        )

    event_table = DeduplicatedEventTable(
        slicing_spark, str(tmp_path), "event_id", "time"
    )
    event_table.record(make_events(100_000), Batch("feed"))
    unseen_df = event_table.unseen(make_events(99_950, 100_050))
    assert sorted(int(row.event_id) for row in unseen_df.collect()) == list(
        range(100_000, 100_050)
    )
    assert measured(unseen_df, "Exchange", "shuffleRecordsWritten") < 500


def test_daily_counts_include_late_touches_once(spark, run_with_a_stop):
    daily_events = group_events(
        schemas.TOUCHES,
        "event_at_utc",
        lambda row: (row["event_at_utc"].date(), row["campaign"]),
    )
    expected = [
        (
            *key,
            len(rows),
            sum(not row["hs_contact_id"] for row in rows),
            sum(
                row["_synced_at"] - row["event_at_utc"] > timedelta(hours=24)
                for row in rows
            ),
            rows[-1]["event_at_utc"],
        )
        for key, rows in daily_events.items()
    ]
    assert_same_rows(
        run_with_a_stop(lambda path: CampaignDaily(spark, path), 2), expected
    )


def test_sessions_match_batch_sessionization(spark, run_with_a_stop):
    expected = []
    contact_events = group_events(
        schemas.TOUCHES, "event_at_utc", lambda row: row["hs_contact_id"]
    )
    for contact_id, rows in contact_events.items():
        session = None
        for row in rows if contact_id else ():
            event_time = row["event_at_utc"]
            if session is None or event_time - session[2] > timedelta(minutes=30):
                session = [contact_id, event_time, event_time, 0, row["campaign"]]
                expected.append(session)
            session[2:4] = event_time, session[3] + 1
    assert_same_rows(
        run_with_a_stop(lambda path: TouchSessions(spark, path), 1), expected
    )


def test_late_touch_at_gap_boundary_merges_adjacent_sessions(spark, tmp_path):
    job = TouchSessions(spark, str(tmp_path / "job"))

    def ingest_touches(*times: str):
        rows = [
            {
                "event_id": t,
                "hs_contact_id": "C",
                "campaign": t,
                "event_at_utc": at(f"2026-01-05 {t}"),
            }
            for t in times
        ]
        write_table(
            tmp_path / schemas.TOUCHES / f"{len(times)}.parquet", schemas.TOUCHES, rows
        )
        return job.catch_up(str(tmp_path))["entry_campaign", "touches"]

    assert_same_rows(
        ingest_touches("10:00", "11:00", "11:30:01"),
        [("10:00", 1), ("11:00", 1), ("11:30:01", 1)],
    )
    assert_same_rows(ingest_touches("10:30", "09:45"), [("09:45", 4), ("11:30:01", 1)])


def test_state_store_defaults_to_rocksdb(spark, tmp_path):
    session = spark.newSession()
    for key in STATE_CONF:
        session.conf.unset(key)
    write_table(
        tmp_path / schemas.TOUCHES / "0.parquet",
        schemas.TOUCHES,
        TABLES[schemas.TOUCHES],
    )
    query = TouchSessions(session, str(tmp_path / "job")).start(str(tmp_path))
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert not any(session.conf.get(key, None) for key in STATE_CONF)


def test_on_time_touches_shuffle_once_without_shuffling_stored_sessions(
    spark, tmp_path
):
    def make_batch(day: int):
        time_expr = f"TIMESTAMP_NTZ '2026-01-0{day}'"
        partial_sessions_df = spark.range(20_000).selectExpr(
            "string(id) AS hs_contact_id",
            f"{time_expr} AS session_start",
            f"{time_expr} AS session_end",
            "1L AS touches",
            f"struct({time_expr} AS event_at_utc, string(id) AS event_id, 'mail' AS campaign) AS entry",
        )
        return pin(partial_sessions_df)

    job = TouchSessions(spark, str(tmp_path))
    job.apply(make_batch(1), Batch("feed", 1))
    job.apply(make_batch(2), Batch("feed", 2))
    with work_of(spark) as metrics:
        job.apply(make_batch(3), Batch("feed", 3))
    assert job.result().count() == 60_000 and metrics.shuffled_rows < 60_000


def test_hot_key_splitting_does_not_change_sessions(spark, slicing_spark, tmp_path):
    for index in range(2):
        rows = TABLES[schemas.TOUCHES][index::2]
        write_table(
            tmp_path / schemas.TOUCHES / f"{index}.parquet", schemas.TOUCHES, rows
        )
    actual = TouchSessions(slicing_spark, str(tmp_path / "spread")).catch_up(
        str(tmp_path), 1
    )
    assert_same_rows(
        actual, TouchSessions(spark, str(tmp_path / "plain")).catch_up(str(tmp_path))
    )


@pytest.fixture(scope="module")
def lost_progress(spark, hostile, tmp_path_factory):
    """Check that each job produces the same result when restarted without its checkpoint."""

    def check_recovery(name: str) -> None:
        base_dir = tmp_path_factory.mktemp(name)
        baseline_job = STREAMS[name](Warehouse(spark, hostile), str(base_dir / "kept"))
        for index in range(2):
            for feed in baseline_job.feeds:
                write_table(
                    base_dir / feed / f"{index}.parquet", feed, TABLES[feed][index::2]
                )
            if index:
                ignore_checkpoint = shutil.ignore_patterns("progress")
                shutil.copytree(
                    base_dir / "kept", base_dir / "lost", ignore=ignore_checkpoint
                )
            expected = baseline_job.catch_up(str(base_dir))
        restarted_job = STREAMS[name](Warehouse(spark, hostile), str(base_dir / "lost"))
        assert_same_rows(restarted_job.catch_up(str(base_dir)), expected)

    return run_checks_concurrently(check_recovery, STREAMS)


@pytest.mark.parametrize("name", STREAMS)
def test_reprocessing_after_checkpoint_loss_is_idempotent(lost_progress, name):
    lost_progress[name].result()


@pytest.mark.parametrize(
    "kind", [TouchSessions, MqlDetection, SpeedToLead, CurrentStage]
)
def test_state_is_preserved_when_committed_batch_is_replayed(
    spark, hostile, tmp_path, kind
):
    source = Warehouse(spark, hostile) if kind is SpeedToLead else spark
    job = kind(source, str(tmp_path / "job"))

    def write_batch(index: int) -> None:
        for feed in job.feeds:
            write_table(
                tmp_path / feed / f"{index}.parquet", feed, TABLES[feed][index::2]
            )

    def apply_then_fail(df, batch: Batch) -> None:
        kind.apply(job, df, batch)
        raise RuntimeError("power cut")

    write_batch(0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(job, "apply", apply_then_fail)
        job.catch_up(str(tmp_path))
    write_batch(1)
    expected = kind(source, str(tmp_path / "unbroken")).catch_up(str(tmp_path))
    assert_same_rows(job.catch_up(str(tmp_path)), expected)
    assert (
        spark.read.format("statestore").load(str(tmp_path / "job" / "progress")).count()
    )


def test_mql_detection_finds_earliest_threshold_crossing_in_unordered_data(
    spark, run_with_a_stop
):
    expected = []
    contact_events = group_events(
        schemas.SCORES, "changed_at", lambda row: row["hs_contact_id"]
    )
    for contact_id, rows in contact_events.items():
        if first := next((row for row in rows if (row["new_score"] or 0) >= 50), None):
            expected.append(
                (
                    contact_id,
                    first["changed_at"],
                    first["score_event_id"],
                    first["new_score"],
                )
            )
    assert_same_rows(
        run_with_a_stop(lambda path: MqlDetection(spark, path), 1), expected
    )


def test_streaming_response_times_match_lead_fact_table(
    spark, hostile, run_with_a_stop
):
    warehouse = Warehouse(spark, hostile)
    statuses_df = run_with_a_stop(lambda path: SpeedToLead(warehouse, path), 1)
    status_by_met_sla = {None: "waiting", True: "met", False: "missed"}
    expected = [
        (
            *(lead[column] for column in statuses_df.columns[:-1]),
            status_by_met_sla[lead.met_sla] if lead.sf_lead_id else "unmatched",
        )
        for lead in warehouse.fct_leads.filter("is_mql").collect()
    ]
    assert_same_rows(statuses_df, expected)


def test_late_stage_change_is_counted_without_overwriting_current_stage(
    spark, run_with_a_stop
):
    expected = []
    deal_events = group_events(
        schemas.STAGE_HISTORY, "changed_at", lambda row: row["opp_id"]
    )
    for opp_id, rows in deal_events.items():
        if changes := [row for row in rows if row["to_stage_num"] is not None]:
            stage = changes[-1]["to_stage_num"]
            entered_at = changes[-1]["changed_at"]
            expected.append(
                (opp_id, stage, entered_at, changes[0]["changed_at"], len(changes))
            )
    assert_same_rows(
        run_with_a_stop(lambda path: CurrentStage(spark, path), 1), expected
    )


def test_streaming_freshness_matches_full_scan(spark, hostile, run_with_a_stop):
    expected = [
        (
            row.source_name,
            len(TABLES[row.source_name]),
            row.last_synced_at,
            row.age_hours,
            row.freshness_status,
        )
        for row in Warehouse(spark, hostile).source_freshness.collect()
        if row.source_name in schemas.EVENT_LOGS
    ]
    assert_same_rows(
        run_with_a_stop(lambda path: FeedFreshness(spark, path), 1), expected
    )
