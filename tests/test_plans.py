"""Tests for the physical plans of queries, including the plans of intermediate checkpoints."""

import pytest

from loglode.plans.mining import MiningSettings, mine_logs
from loglode.queries import clusters, density, logs, neighbors, terms, tfidf, topics
from loglode.session import BROADCAST_BYTES, session_conf
from loglode.sources.tables import CALENDAR
from tests.odd_tables import edge_case_rows, write_tables
from tests.support import collect_sorted_rows, shuffle_row_counts

EVENT_COLUMNS = [
    "line_id",
    "cluster_id",
    "label",
    "line",
    "epoch_s",
    "host",
    "unique_id",
]


@pytest.fixture
def plans_of(spark, tmp_path, monkeypatch, capsys):
    """Return a function that captures a query's physical plans: one per checkpoint, then the final result's."""
    data_dir = write_tables(tmp_path, edge_case_rows())
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )

    def capture_plans(query):
        query(spark, data_dir).explain()
        return capsys.readouterr().out.split("== Physical Plan ==")[1:]

    return capture_plans


@pytest.mark.parametrize(
    "query",
    [
        clusters.event_series,
        density.dbscan_predict,
        logs.log_quality_report,
        neighbors.nearest_neighbor_distance,
        terms.word_counts,
        tfidf.tfidf_close_counts,
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_row_udfs(plans_of, query):
    plan_text = "".join(plans_of(query))
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "BatchEvalPython",
    ):
        assert operator not in plan_text


@pytest.mark.parametrize(
    "query", [logs.parse_syslog, logs.message_kinds, terms.remove_stopwords]
)
def test_parsing_and_tokenizing_avoid_python_udfs_and_prune_columns(plans_of, query):
    [plan] = plans_of(query)
    assert (
        "Python" not in plan
        and "ReadSchema: struct<line_id:bigint,line:string>" in plan
    )


@pytest.mark.parametrize(
    "query",
    [terms.count_vectors, terms.line_vectors, tfidf.tfidf_vectors, topics.topic_scores],
)
def test_small_models_are_applied_without_shuffling_lines(plans_of, query):
    assert "ENSURE_REQUIREMENTS" not in plans_of(query)[-1]


def test_sample_limit_is_applied_before_shuffle(plans_of):
    assert "row_number(), 5, Partial" in "".join(plans_of(clusters.sample_per_cluster))


@pytest.mark.parametrize("query", [clusters.event_series])
def test_mining_checkpoints_line_text_once(spark, tmp_path, checkpoints, query):
    lines = [(i, "log", f"Mar  1 10:00:00 web {'disk error ' * 5}") for i in range(100)]
    query(spark, write_tables(tmp_path, {"syslog_lines": lines}))
    assert [df.count() for df in checkpoints if "line" in df.columns] == [100]


def test_label_join_and_time_sort_shuffle_line_text_once_without_broadcast(
    spark, tmp_path, checkpoints
):
    line_expr = "format_string('Mar  1 10:00:%02d web %s', 7 * id % 70, repeat('disk error ', int(5 + id % 2)))"
    lines = spark.range(500, numPartitions=4).selectExpr(
        "id AS line_id", f"{line_expr} AS line"
    )
    settings = MiningSettings("tfidf", "dbscan", CALENDAR, tfidf_series=True)
    with session_conf(spark, {BROADCAST_BYTES.key: 0}):
        events = collect_sorted_rows(
            mine_logs(spark, lines, str(tmp_path), "shuffled", settings).lines,
            *EVENT_COLUMNS,
        )
    assert (
        sum(
            row_count >= 500
            for df in checkpoints
            for row_count in shuffle_row_counts(df, carrying="line:string")
        )
        == 1
    )
    assert events == collect_sorted_rows(
        mine_logs(spark, lines, str(tmp_path), "broadcast", settings).lines,
        *EVENT_COLUMNS,
    )
