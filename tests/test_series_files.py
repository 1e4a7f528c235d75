"""Tests for the output files of a large time series. All log lines are synthetic."""

import gzip

from loglode.plans.mining import build_events, build_series_writes
from loglode.session import run_concurrently, session_conf
from loglode.sources.tables import CALENDAR
from tests.support import lines_table, read_output_lines


def test_large_series_is_gzipped_and_preserves_records_and_order(spark, tmp_path):
    lines = lines_table(
        spark,
        [
            f"Mar  1 10:00:{7 * i % 60:02} web disk error on volume {i}"
            for i in range(50)
        ],
    )
    events = build_events(
        lines.selectExpr("line_id", "line_id % 3 AS cluster_id", "'disk' AS label"),
        lines,
        CALENDAR,
    )
    for subdir, max_plain_lines in (("plain", 50), ("packed", 49)):
        with session_conf(spark, {"spark.loglode.plainSeriesLines": max_plain_lines}):
            run_concurrently(
                spark, *build_series_writes(events, f"{tmp_path}/{subdir}")
            )
    for output in ("origin", "TS", "TSPlusLog"):
        part_files = sorted((tmp_path / "packed" / output).glob("part-*"))
        records = (
            b"".join(gzip.decompress(path.read_bytes()) for path in part_files)
            .decode()
            .splitlines()
        )
        assert len(records) == 50 and records == read_output_lines(
            tmp_path / "plain" / output
        )
