"""Tests for streaming jobs across restarts and failure recovery. All log lines are synthetic."""

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loglode.operators.clustering.dbscan import DbscanSettings, dbscan
from loglode.operators.logs.syslog import LogCalendar
from loglode.operators.logs.terms import StopList
from loglode.sources.tables import SCHEMAS
from loglode.streaming.feeds import read_feed
from loglode.streaming.logs import KindCounts, LogIngest, NewKindMonitor, TopicSeries
from loglode.streaming.probes import ProbePredictions
from tests.support import (
    arrow_table,
    lines_table,
    points_table,
    collect_sorted_rows,
    table,
)

CALENDAR = LogCalendar(1970)


def at(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, UTC)


def line(timestamp, host, message):
    return f"{timestamp} {host} {message} {'0' * 40}"


FIRST_BATCH = [
    (5, at(100.9), line("Jan  1 00:01:00", "a", "disk full")),
    (6, None, line("Jan  3 00:00:00", "a", "fan slow")),
    (7, at(1), None),
]
# Includes a redelivered record, a line that arrives two days late with a smaller id, and two malformed lines.
SECOND_BATCH = [
    FIRST_BATCH[0],
    (1, at(0), line("Jan  1 00:02:00", "b", "disk full")),
    (2, at(200), line("Jan  1 00:03:00", "a", "disk full")),
    (8, at(1), "short"),
    (9, at(1), line("Jan 32 00:00:00", "a", "door open")),
]


def run_with_failure_and_resume(job, batches, schema=SCHEMAS["syslog_feed"]):
    """Run the job once per input batch. On the last batch, inject a failure after the write, then resume."""
    input_dir = Path(job.path, "inbox")
    input_dir.mkdir(parents=True)
    stream = read_feed(job.spark, str(input_dir), schema, files_per_batch=1)
    original_store = job._store

    def store_and_fail(batch, batch_id):
        original_store(batch, batch_id)
        raise ConnectionError

    for batch_number, rows in enumerate(batches, 1):
        pq.write_table(arrow_table(rows, schema), input_dir / f"{batch_number}.parquet")
        if batch_number == len(batches):
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                patch.setattr(job, "_store", store_and_fail)
                job.catch_up(stream, state_partitions=2)
        job.catch_up(stream, state_partitions=2)
    return job


def test_ingest_partitions_by_day_and_quarantines_invalid_lines(spark, tmp_path):
    job = run_with_failure_and_resume(
        LogIngest(spark, str(tmp_path), CALENDAR), [FIRST_BATCH, SECOND_BATCH]
    )
    jan_1, jan_3 = date(1970, 1, 1), date(1970, 1, 3)
    expected = [(1, -120, jan_1), (2, 20, jan_1), (5, 40, jan_1), (6, None, jan_3)]
    assert collect_sorted_rows(job.lines(), "feed_id", "delay_s", "day") == expected
    assert collect_sorted_rows(job.quarantine(), "feed_id", "status") == [
        (7, "missing"),
        (8, "short"),
        (9, "bad_header"),
    ]
    assert {path.name for path in tmp_path.glob("lines/*/day=*")} == {
        "day=1970-01-01",
        "day=1970-01-03",
    }


def test_late_lines_are_counted_in_their_event_time_window(spark, tmp_path):
    job = run_with_failure_and_resume(
        KindCounts(spark, str(tmp_path), CALENDAR), [FIRST_BATCH, SECOND_BATCH]
    )
    assert collect_sorted_rows(job.counts()) == [
        (0, "disk_full", 3, 2),
        (172_800, "fan_slow", 1, 1),
    ]


def test_backfill_is_idempotent_and_deduplicates_redelivered_lines(spark, tmp_path):
    job = KindCounts(spark, str(tmp_path), CALENDAR)
    for _ in range(2):
        job.backfill(
            table(
                spark,
                FIRST_BATCH + SECOND_BATCH + [FIRST_BATCH[0]] * 1000,
                SCHEMAS["syslog_feed"],
            ),
            batches=2,
        )
    assert len(list(tmp_path.glob("counts/version=*"))) == 4
    assert {Path(file).parent.name for file in job.counts().inputFiles()} == {
        "version=3"
    }
    assert len(list(tmp_path.glob("checkpoint/state/*"))) == 1
    assert collect_sorted_rows(job.counts()) == [
        (0, "disk_full", 3, 2),
        (172_800, "fan_slow", 1, 1),
    ]


def test_each_new_message_kind_triggers_one_alert(spark, tmp_path):
    archive = lines_table(spark, [line("Jan  1 00:00:00", "z", "Fan slow")])
    job = run_with_failure_and_resume(
        NewKindMonitor(spark, str(tmp_path), archive), [FIRST_BATCH, SECOND_BATCH]
    )
    assert collect_sorted_rows(job.alerts(), "version", "kind") == [
        (0, "disk_full"),
        (1, "door_open"),
    ]
    assert collect_sorted_rows(job.kinds()) == [
        ("disk_full", 3, 1, SECOND_BATCH[1][2]),
        ("door_open", 1, 9, SECOND_BATCH[4][2]),
    ]


def test_topic_records_are_appended_exactly_once(spark, tmp_path):
    topics = table(
        spark, [(3, "fan", 1.0), (4, "disk", 1.0)], SCHEMAS["imported_topics"]
    )
    job = run_with_failure_and_resume(
        TopicSeries(spark, str(tmp_path), CALENDAR, topics, StopList()),
        [FIRST_BATCH, SECOND_BATCH],
    )
    assert collect_sorted_rows(job.series(), "feed_id", "topic_id") == [
        (1, 4),
        (2, 4),
        (5, 4),
        (6, 3),
    ]
    assert (
        job.series().where("feed_id = 1").first().record
        == "log.clustering 120 1 clusterId=4 ip=b uniqueId=1"
    )


def test_probes_are_classified_and_counted_exactly_once(spark, tmp_path):
    model = dbscan(
        points_table(spark, [[0], [1], [2]]), DbscanSettings(eps=2, min_pts=3)
    )
    first_batch = [(1, at(50), [1.0]), (2, None, [99.0]), (3, at(1), None)]
    second_batch = [*first_batch, (4, at(7.5), [2.0])]
    job = run_with_failure_and_resume(
        ProbePredictions(spark, str(tmp_path), model, 1),
        [first_batch, second_batch],
        SCHEMAS["probe_points"],
    )
    assert collect_sorted_rows(job.verdicts(), "probe_id", "cluster_id") == [
        (1, 1),
        (2, 0),
        (4, 1),
    ]
    assert collect_sorted_rows(job.quarantine(), "probe_id") == [(3,)]
    assert collect_sorted_rows(job.tally()) == [(0, 1, None, None), (1, 2, 7, 50)]
