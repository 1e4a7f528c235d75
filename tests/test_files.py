"""Tests for text file I/O and versioned folders."""

import gzip

import pytest

from loglode.session import session_conf
from loglode.sources.text_files import (
    parse_point_lines,
    read_numbered_lines,
    write_log_files,
)
from loglode.sources.versions import RunningSummary, VersionedFolder
from tests.support import collect_sorted_rows, table, read_output_lines


def test_lines_are_numbered_in_path_order_regardless_of_file_splits(
    spark, both_plans, tmp_path
):
    files = {
        "B/log": ["first", "", "  third "],
        "a b+c/deep/log": [f"line {n}" for n in range(500)],
        "b/log": ["é"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text("\n".join(lines), "utf-8")
    (tmp_path / "z.gz").write_bytes(gzip.compress(b"packed\r\nlast\n"))
    files["z.gz"] = ["packed", "last"]
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        actual = collect_sorted_rows(
            read_numbered_lines(
                spark, [str(tmp_path / name) for name in ("z.gz", "b", "a b+c", "B")]
            )
        )
    expected = [
        (f"file:{tmp_path}/{name}", *line)
        for name, lines in files.items()
        for line in enumerate(lines)
    ]
    assert actual == [(line_id, *line) for line_id, line in enumerate(expected)]


def test_each_source_is_written_to_one_file_in_id_order(spark, tmp_path):
    rows = [(9, "a", "late"), (2, "a", ""), (3, "A", "other"), (1, "a", "early")]
    invalid_rows = [(4, "a", None), (5, "a", "two\nlines")]
    lines = table(
        spark, rows + invalid_rows, "line_id long, source_path string, line string"
    )
    sources = write_log_files(lines, str(tmp_path / "logs"))
    lines_by_path = {
        path: read_output_lines(tmp_path / "logs" / f"source={source}")
        for path, source in sources.collect()
    }
    assert lines_by_path == {"A": ["other"], "a": ["early", "", "late"]}


def test_round_trip_preserves_leading_byte_order_mark(spark, tmp_path):
    lines = table(
        spark,
        [(1, "a", "\ufeffone"), (2, "a", "\ufefftwo")],
        "line_id long, source_path string, line string",
    )
    write_log_files(lines, str(tmp_path / "logs"))
    assert collect_sorted_rows(
        read_numbered_lines(spark, str(tmp_path / "logs")), "line"
    ) == collect_sorted_rows(lines, "line")


def test_warns_about_skipped_hidden_files(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    for name in "plain.log", "_gateway.log", "deep/.old.log", "_SUCCESS":
        (tmp_path / name).write_text("a line")
    with pytest.warns(
        UserWarning, match=r"skips: \S+/_gateway.log, \S+/deep/.old.log$"
    ):
        assert read_numbered_lines(spark, str(tmp_path)).count() == 1


def test_running_summary_reads_few_versions(spark, tmp_path):
    summary = RunningSummary(
        VersionedFolder(spark, str(tmp_path)),
        "id long",
        lambda df: df.selectExpr("sum(id) AS id"),
    )
    for batch_id in range(13):
        summary.folder.publish(
            batch_id,
            summary.version_for(
                batch_id, spark.range(2**batch_id, 2**batch_id + 1)
            ).write.parquet,
        )
        assert summary.read().first().id == 2 ** (batch_id + 1) - 1
    assert (
        len(summary.read().inputFiles()) == 3
        and summary.read(before=6).first().id == 2**6 - 1
    )


def test_point_lines_are_parsed_or_rejected_with_reason(spark):
    malformed = [
        "x,y",
        "1e999,1,1",
        "NaN,1",
        "1,,2",
        '"1",2',
        ",",
        "1,2, ",
        "1d,2",
        ".,1",
    ]
    expected = [
        *((line, "bad_number", None) for line in malformed),
        *((line, "blank", None) for line in [None, "", " \t"]),
        (" +1.5 ,\t-2E1,,", "ok", [1.5, -20]),
        ("5.,.5", "ok", [5, 0.5]),
        *((line, "bad_width", None) for line in ["1", "1,2,3"]),
    ]
    parsed_df = parse_point_lines(
        table(
            spark, enumerate(row[0] for row in expected), "point_id long, line string"
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            parsed_df, "point_id", "line", "status", "coords"
        )
    ] == expected


def test_publish_is_atomic_and_idempotent(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "table"))
    assert folder.latest() is None and folder.read_all("id long").isEmpty()
    folder.publish(0, spark.range(2).write.parquet)
    folder.publish(0, spark.range(9).write.parquet)

    def write_then_interrupt(path):
        spark.range(5).write.parquet(path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        folder.publish(1, write_then_interrupt)
    assert folder.versions() == [0] and collect_sorted_rows(
        folder.read_all("id long")
    ) == [(0, 0), (1, 0)]
