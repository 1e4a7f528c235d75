"""Tests that lookup results are joined back to their rows without shuffling hot keys. All log lines are synthetic."""

import pytest

from loglode.operators.core.joins import weighted_lookup
from loglode.operators.core.snapshots import snapshot
from loglode.operators.logs.principal_components import ReducedCorpus
from loglode.operators.logs.syslog import LogCalendar
from loglode.plans.mining import MiningSettings, mine_logs
from loglode.session import BROADCAST_BYTES, KEY_SLICE_ROWS, session_conf
from tests.support import lines_table, collect_sorted_rows, rows_shuffled, table

ENTRY_BYTES = 16
MINED_COLUMNS = ["line_id", "cluster_id", "line"]
COMMON_LINES, RARE_LINES = 900, 100


def make_lookup_inputs(spark, weights):
    keys = [key for key, weight in enumerate(weights) for _ in range(weight or 0)]
    rows_df = table(
        spark,
        [(key, f"row {i}") for i, key in enumerate([*keys, None, -1])],
        "key long, text string",
    )
    lookup_df = table(
        spark,
        [(key, -key, n) for key, n in enumerate(weights)],
        "key long, value long, weight long",
    )
    return (
        rows_df,
        snapshot(lookup_df),
        sorted((key, f"row {i}", -key) for i, key in enumerate(keys)),
    )


def make_skewed_log(spark):
    common = [
        "disk error on the first volume of the array",
        "login granted to the operator at the console",
    ]
    rare = [
        f"the kernel reports a strange state {'fan ' * (i % 10)}{'heat ' * (i // 10)}"
        for i in range(RARE_LINES)
    ]
    return lines_table(
        spark,
        [
            f"Mar  1 10:00:00 web {message}"
            for message in common * (COMMON_LINES // 2) + rare
        ],
    )


@pytest.mark.parametrize(
    ("weights", "room", "moved"),
    [
        pytest.param([600, 300] + [1] * 100, 2, 100, id="two heavy keys fit"),
        pytest.param([600, 300] + [1] * 100, 1, 400, id="a hot key is left over"),
        pytest.param([600, 300] + [1] * 100, 0, 1000, id="nothing fits"),
        pytest.param([10] * 50, 20, 500, id="equal weights stay together"),
        pytest.param([5] + [2] * 100, 1, 205, id="a light head isn't worth a scan"),
        pytest.param([50, 0, None, 1], 1, 1, id="keys without rows"),
        pytest.param([], -1, 0, id="empty table"),
    ],
)
def test_shuffles_only_rows_with_non_broadcast_keys(spark, weights, room, moved):
    rows_df, lookup, expected = make_lookup_inputs(spark, weights)
    with session_conf(
        spark, {BROADCAST_BYTES.key: room * ENTRY_BYTES, KEY_SLICE_ROWS.key: 100}
    ):
        joined_df = weighted_lookup(rows_df, lookup, "key")
        assert sorted(map(tuple, joined_df.collect())) == expected
    # Allow for one extra row whose key is missing from the lookup table.
    assert moved <= rows_shuffled(joined_df, carrying="text:string") <= moved + 1


def test_broadcasts_entire_lookup_table_when_smaller_than_its_size_bound(spark):
    rows_df, lookup, expected = make_lookup_inputs(spark, [3, 2, 1])
    with session_conf(spark, {BROADCAST_BYTES.key: 3 * ENTRY_BYTES}):
        joined_df = weighted_lookup(
            rows_df, lookup.derive(lookup.df, copies=100), "key"
        )
        assert sorted(map(tuple, joined_df.collect())) == expected
    assert rows_shuffled(joined_df) == 0


@pytest.mark.parametrize(
    ("choices", "most_moved"),
    [
        ({"method": "dbscan"}, RARE_LINES),
        ({"method": "leader"}, RARE_LINES),
        ({"method": "kmeans", "k": 5, "hash_buckets": 50, "components": 3}, 0),
        ({"method": "dbscan", "hash_buckets": 50, "components": 3}, RARE_LINES),
    ],
)
def test_assigns_clusters_to_common_lines_without_shuffling_them(
    spark, tmp_path, checkpoints, choices, most_moved
):
    lines = make_skewed_log(spark)
    settings = MiningSettings("tfidf", **choices)
    with session_conf(spark, {BROADCAST_BYTES.key: 1000}):
        mined_rows = collect_sorted_rows(
            mine_logs(spark, lines, str(tmp_path), "split", settings).lines,
            *MINED_COLUMNS,
        )
    assert (
        sum(rows_shuffled(df, carrying="line:string") for df in checkpoints)
        <= most_moved
    )
    assert len(mined_rows) == COMMON_LINES + RARE_LINES
    assert mined_rows == collect_sorted_rows(
        mine_logs(spark, lines, str(tmp_path), "broadcast", settings).lines,
        *MINED_COLUMNS,
    )


def test_pca_projection_is_independent_of_partitioning(spark):
    corpus = ReducedCorpus.fit(
        lines := make_skewed_log(spark), buckets=50, components=3
    )
    reprojected_df = corpus.weights.transform(lines.repartition(7))
    assert collect_sorted_rows(
        reprojected_df, "line_id", "coords"
    ) == collect_sorted_rows(corpus.lines, "line_id", "coords")


def test_keep_vectors_does_not_checkpoint_per_line_vectors(
    spark, tmp_path, checkpoints
):
    settings = MiningSettings(
        "word2vec", "leader", LogCalendar(2025, "UTC"), keep_vectors=True
    )
    mined_df = mine_logs(
        spark, make_skewed_log(spark), str(tmp_path), "job", settings
    ).lines
    vector_checkpoints = [
        df for df in checkpoints if "array<double>" in df.schema.simpleString()
    ]
    assert vector_checkpoints and not any(
        "line_id" in df.columns for df in vector_checkpoints
    )
    vectors = [
        tuple(vector)
        for _, vector in collect_sorted_rows(mined_df, "line_id", "vector")
    ]
    assert vectors[:COMMON_LINES] == vectors[:2] * (COMMON_LINES // 2)
    assert (
        len(vectors) == COMMON_LINES + RARE_LINES
        and len(set(vectors)) == 2 + RARE_LINES
    )
