"""Tests for field splitting, tokenization, feature hashing and syslog header parsing. All log lines are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from loglode.functions import text
from loglode.functions.hashing import bucket_counts
from loglode.operators.logs.syslog import LogCalendar, parse_records
from tests import brute_force
from tests.support import collect_column, lines_table

EDGE_CASE_TEXTS = st.lists(
    st.text("aBz09-_.'\" \t/=éİΣß́ –磁盘ひらカナ🚀𝐀²", max_size=12),
    min_size=200,
    max_size=200,
)
ASCII_TEXTS = st.lists(st.text("aB0-_.'\" :", max_size=10), min_size=200, max_size=200)


def evaluate(spark, column_fn, lines):
    return collect_column(
        lines_table(spark, lines).withColumn("value", column_fn(F.col("line"))),
        "value",
        "line_id",
    )


def test_tokenizer_drops_entire_identifiers(spark):
    expected = {
        "Jul  6 03:14:07 node1 sshd[42]: Failed password for root from 10.0.0.1": (
            "jul sshd failed password for root from"
        ),
        "eth0: link-up can't pam_unix(cron:session) /var/log/app.log a.b.com": "cron session var log",
        "Échec DÉJÀ vu. Next one! end.Start": "échec déjà vu next one",
        "user=bob uid=0 x86_64 db-00-west a--b": "user bob uid db west a b",
        "disk磁盘ひらがなサーバー café ΟΔΟΣ İz": "disk 磁盘 ひらがな サーバー οδος",
        "": "",
    }
    assert [
        " ".join(tokens) for tokens in evaluate(spark, text.words, expected)
    ] == list(expected.values())


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(EDGE_CASE_TEXTS | ASCII_TEXTS)
def test_tokenizer_matches_reference_implementation(spark, texts):
    assert evaluate(spark, text.words, texts) == [
        brute_force.words(line) for line in texts
    ]


def test_tokenizer_handles_very_long_lines(spark):
    lines = ["é-" * 50_000 + "é end", "a-" * 50_000 + "a end", "word " * 50_000]
    assert evaluate(spark, text.words, lines) == [["end"], ["end"], ["word"] * 50_000]


def test_length_is_counted_in_utf16_code_units(spark):
    lines = ["x" * 50, "x" * 51, "é" * 50, "🚀" * 25, "🚀" * 25 + "x", None]
    assert evaluate(spark, text.is_long, lines) == [
        False,
        True,
        False,
        False,
        True,
        None,
    ]


def test_message_fields_skip_first_four_fields(spark):
    lines = [
        "a b c d e\tf  ",
        " a b c d",
        "a b c d",
        "a b",
        "",
        "   ",
        "a b c d e f 12",
    ]
    assert evaluate(spark, text.message_fields, lines) == [
        ["e", "f"],
        ["d"],
        [],
        [],
        [],
        [],
        ["e f", "12"],
    ]


def test_variable_fields_are_dropped(spark):
    lines = ["a b c d 12 1.5 x1 ٣ é"]
    assert evaluate(
        spark, lambda c: text.without_numbers(text.message_fields(c)), lines
    ) == [["1.5", "x1", "٣", "é"]]
    assert evaluate(
        spark, lambda c: text.with_letters(text.message_fields(c)), lines
    ) == [["x1"]]


def test_message_kind_ignores_header_case_whitespace_and_numbers(spark):
    lines = ["Jul  6 03:14:07 one Disk 7 full", "x y z two disk   4711\tFULL "]
    assert evaluate(spark, text.message_kind, lines) == ["disk_full", "disk_full"]


def test_known_fields_hash_to_expected_buckets(spark):
    counts = evaluate(
        spark,
        lambda c: bucket_counts(c, 10),
        ["error", "disk", "password", "Accepted", "kernel:"],
    )
    assert [row.index(1) for row in counts] == [4, 7, 5, 5, 1]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(EDGE_CASE_TEXTS, st.integers(1, 40))
def test_bucket_counts_match_java_string_hash(spark, texts, num_buckets):
    texts = [*texts, None, "long" * 10_000 + " \x0b\x00"]
    fields = [brute_force.message_fields(f"a b c d {line or ''}") for line in texts]
    expected = [
        Counter(brute_force.java_hash(field) % num_buckets for field in line)
        for line in fields
    ]
    actual = evaluate(spark, lambda c: bucket_counts(c, num_buckets), texts)
    assert actual == [
        [counts[bucket] for bucket in range(num_buckets)] for counts in expected
    ]


def test_header_requires_valid_date_and_time(spark):
    valid_lines = [
        "Jul  6 03:14:07 n",
        "jUL 06\t03:14:07 n x",
        "Feb 28 23:59:59 n",
        "Dec 31 00:00:00 n",
    ]
    invalid_lines = [
        *[
            "Feb 29 00:00:00 n",
            "Apr 31 00:00:00 n",
            "Jul 0 03:14:07 n",
            "Jul 006 03:14:07 n",
            "July 6 03:14:07 n",
        ],
        *[
            "Jul 6 24:00:00 n",
            "Jul 6 03:14:60 n",
            "Jul 6 3:14:07 n",
            "Jul 6 03:14:07.5 n",
            "Jul ٦ 03:14:07 n",
        ],
        *[" Jul 6 03:14:07 n", "Jul 6 03:14:07 ", "", None],
    ]
    records = parse_records(
        lines_table(spark, valid_lines + invalid_lines), LogCalendar(2015)
    )
    assert collect_column(records, "valid", "line_id") == [True] * len(valid_lines) + [
        False
    ] * len(invalid_lines)
    assert collect_column(records, "epoch_s", "line_id")[:2] == [1436152447, 1436152447]
    assert collect_column(records, "message", "line_id") == ["", "x", "", ""] + [
        None
    ] * len(invalid_lines)


def test_year_and_time_zone_are_configurable(spark):
    lines = lines_table(spark, ["Feb 29 09:00:00 Host a  b"])
    [record] = parse_records(lines, LogCalendar(2024, "Asia/Tokyo")).collect()
    assert (record.epoch_s, record.host, record.message) == (1709164800, "Host", "a b")


def test_strict_parsing_error_includes_malformed_line(spark):
    with pytest.raises(SparkRuntimeException, match="Not a syslog header: oops"):
        parse_records(
            lines_table(spark, ["Jul 6 03:14:07 n", "oops"]),
            LogCalendar(2015),
            strict=True,
        ).collect()
