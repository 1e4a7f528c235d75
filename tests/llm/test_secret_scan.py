"""Secret scanner tests. All credentials in this module are fake."""

import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglode.llm.secret_scan import (
    CHARACTER_CLASSES,
    AllowList,
    SecretScanner,
    scan_secrets,
    window_entropies,
)
from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_documents

HIGH_ENTROPY_TOKEN = "q8Zr+T1vXw0LbN5sKe3/HyUo7GdM2pAf"
FRAGMENTS = [
    "token",
    "API_Key",
    "paſſword",
    "=",
    ": ",
    "'",
    " ",
    "AKIA",
    "ABCD1234",
    "deadbeef0123",
    "x.",
    "😀",
    "\n",
]


def scan(text, scanner=SecretScanner()):
    return scanner.scan(pa.array([text]))[0]


@given(st.text("abcdef", max_size=60), st.integers(1, 12))
def test_incremental_entropy_matches_brute_force(text, window_size):
    window_counts = (
        Counter(text[start : start + window_size])
        for start in range(len(text) - window_size + 1)
    )
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in counts.values())
        for counts in window_counts
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_known_pattern_findings_match_brute_force(text):
    assert [
        finding for finding in scan(text) if not finding.kind.startswith("entropy")
    ] == brute_force.find_known_secrets(text)


@pytest.mark.parametrize(
    "secret, kind",
    [
        (HIGH_ENTROPY_TOKEN, "entropy_base64"),
        ("9F3A7C01E5B2D8467A0C93FE", "entropy_hex"),
        ("JBSWY3DPEHPK2QXT7MZA5NRV", "entropy_base32"),
        ("k3x9k7qz3m1xw8q5z2mv", "entropy_base36"),
        ("K3x9K7qZ3m1xW8q5Z2tv", "entropy_base62"),
    ],
)
def test_entropy_detects_secrets_without_a_known_pattern(secret, kind):
    assert scan(f"😀 use {secret}, please") == [(kind, 6, 6 + len(secret))]


@pytest.mark.parametrize(
    "letters",
    [string.ascii_lowercase, string.ascii_letters],
    ids=["lower case", "mixed case"],
)
@pytest.mark.parametrize("length, least_share", [(20, 0.95), (32, 0.99)])
def test_detects_random_alphanumeric_keys_with_high_recall(
    letters, length, least_share
):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(letters + string.digits, k=length)) for _ in range(2000)
    ]
    assert sum(map(bool, SecretScanner().scan(pa.array(keys)))) >= least_share * len(
        keys
    )


@pytest.mark.parametrize(
    "name",
    ["GBTClassificationModel", "PandasOnSparkBoxPlot", "internationalization2024"],
)
def test_long_identifiers_are_not_flagged(name):
    assert not scan(name)


def test_reports_only_high_entropy_span_of_long_candidate():
    ((_, start, end),) = scan(f"{'z' * 200}{HIGH_ENTROPY_TOKEN}{'z' * 200}")
    assert 190 < start <= 200 and 232 <= end < 242


@pytest.mark.parametrize(
    "harmless",
    [
        "3f2a9c4e-7b1d-4e86-a05f-c98d2b67e413",
        f"sha384-{HIGH_ENTROPY_TOKEN}",
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "31415926535897932384626",
        "abcdefghijklmnopqrstuvwxyz0123456789",
    ],
)
def test_allow_list_suppresses_entropy_false_positives(harmless):
    assert scan(
        harmless, SecretScanner(allow_list=AllowList(patterns=()))
    ) and not scan(harmless)


def test_allowed_url_path_does_not_suppress_trailing_key():
    url = "https://host.org/examples/v1/"
    assert any(
        start <= len(url) and end == len(url + HIGH_ENTROPY_TOKEN)
        for _, start, end in scan(url + HIGH_ENTROPY_TOKEN)
    )
    assert not scan(f"{url}quick-start-guide")


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                HIGH_ENTROPY_TOKEN[:11],
                HIGH_ENTROPY_TOKEN[9:],
                "9f3a7c01e5b2",
                "JBSWY3DPEHPK",
                "zzzzzz",
                " ",
            ]
        )
    ).map("".join)
)
def test_entropy_spans_match_brute_force(text):
    expected, covered = [], set()
    for kind, charset, window_size, min_entropy, required_pattern in CHARACTER_CLASSES:
        flagged_positions = set()
        for run in (
            run
            for run in re.finditer(f"[{charset}]+", text)
            if re.search(required_pattern, run[0])
        ):
            for start in range(run.start(), run.end() - window_size + 1):
                probabilities = [
                    count / window_size
                    for count in Counter(text[start : start + window_size]).values()
                ]
                if -sum(p * math.log2(p) for p in probabilities) > min_entropy - 1e-9:
                    flagged_positions.update(range(start, start + window_size))
        expected += [
            (kind, *span)
            for span in brute_force.runs(flagged_positions)
            if not covered >= set(range(*span))
        ]
        covered |= flagged_positions
    assert sorted(
        scan(text, SecretScanner(shapes=(), allow_list=AllowList(patterns=())))
    ) == sorted(expected)


def test_allowed_values_do_not_suppress_known_patterns():
    scanner = SecretScanner(
        allow_list=AllowList(values=frozenset([HIGH_ENTROPY_TOKEN]))
    )
    assert not scan(HIGH_ENTROPY_TOKEN, scanner) and scan(
        f"token={HIGH_ENTROPY_TOKEN}", scanner
    ) == [("assign", 6, 38)]


def test_edge_case_rows_are_fully_scanned_and_redacted(spark):
    line = f'token = "{"0f9e8d7c6b5a" * 2}" or {HIGH_ENTROPY_TOKEN}'
    rows = edge_case_documents(line)
    actual = scan_secrets(documents(spark, rows)).collect()
    expected = (
        (doc_id, (text or "").replace(line, 'token = "[SECRET]" or [SECRET]'))
        for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.redacted) for row in actual) == Counter(expected)
    kinds = {tuple(finding.kind for finding in row.findings) for row in actual}
    assert kinds == {(), ("assign", "hex", "entropy_hex", "entropy_base64")}


def test_empty_table(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
