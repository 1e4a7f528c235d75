"""Data collected or broadcast by the mining jobs must not grow with log volume. All log lines are synthetic."""

import numpy as np
import pytest

from loglode.operators.logs.hub_terms import HubTerms
from loglode.operators.logs.terms import Bags
from loglode.plans.mining import MiningSettings, mine_logs
from loglode.queries.topics import lda_log_likelihood
from loglode.session import BROADCAST_BYTES, KEY_SLICE_ROWS, session_conf
from loglode.sources.tables import Tables
from tests.odd_tables import write_tables
from tests.support import shuffle_row_counts, table

LINES = [
    (i, "log", f"Mar  1 10:00:00 web {'disk error ' * (5 + i % 7)}") for i in range(40)
]


def get_bag_join_plans(checkpoints):
    return [
        df._jdf.queryExecution().executedPlan().toString()
        for df in checkpoints
        if "_bag" in df.columns
    ]


def test_hub_gradients_are_aggregated_before_collect(spark, monkeypatch):
    links_expr = (
        "transform(sequence(0, 399), hub -> (hub AS hub, 0.125D AS share)) AS links"
    )
    contexts = spark.range(8, numPartitions=8).selectExpr(
        links_expr, "array_repeat(1F, 100) AS vector"
    )
    collected, to_arrow = [], type(contexts).toArrow
    monkeypatch.setattr(
        type(contexts),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    assert np.array_equal(
        HubTerms(spark.range(400), 400, contexts).pull(np.zeros((400, 100))),
        np.full((400, 100), 0.5),
    )
    assert [sums.num_rows for sums in collected] == [1]


def test_bag_topics_are_not_broadcast_above_threshold(spark, tmp_path, checkpoints):
    lines = Tables(spark, write_tables(tmp_path, {"syslog_lines": LINES})).read(
        "syslog_lines"
    )
    settings = MiningSettings("lda_em", k=3, iterations=1, series=False)
    with session_conf(spark, {BROADCAST_BYTES.key: 0}):
        assert mine_logs(
            spark, lines, str(tmp_path), "job", settings
        ).lines.count() == len(LINES)
    [plan] = get_bag_join_plans(checkpoints)
    assert "Broadcast" not in plan


def test_bag_topic_mixtures_are_not_broadcast_above_threshold(
    spark, tmp_path, checkpoints
):
    with session_conf(spark, {BROADCAST_BYTES.key: 0}):
        assert lda_log_likelihood(
            spark, write_tables(tmp_path, {"syslog_lines": LINES})
        ).first().n_lines == len(LINES)
    [plan] = get_bag_join_plans(checkpoints)
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    ("slice_rows", "slices"), [(20, 5), (1000, 1)], ids=["salted", "plain"]
)
def test_skewed_bag_topic_mixtures_are_not_broadcast_above_threshold(
    spark, slice_rows, slices
):
    terms = (
        [["disk", "error"], ["error", "disk"]] * 50
        + [[f"user{i}"] for i in range(30)]
        + [[], []]
    )
    bags = Bags.of(table(spark, enumerate(terms), "line_id long, terms array<string>"))
    topic_mixtures = bags.table.df.selectExpr(
        "bag_id", "array_repeat(double(bag_id), 100) AS mix"
    )
    with session_conf(
        spark, {BROADCAST_BYTES.key: 5000, KEY_SLICE_ROWS.key: slice_rows}
    ):
        lines = bags.to_lines(topic_mixtures)
    bag_ids = [0] * 100 + [*range(100, 130), 130, 130]
    assert sorted(lines.collect()) == [
        (line_id, [bag_id] * 100) for line_id, bag_id in enumerate(bag_ids)
    ]
    assert list(shuffle_row_counts(lines, carrying="line_id")) == [len(terms)]
    assert list(shuffle_row_counts(lines, carrying="mix")) == [
        bags.table.rows + slices - 1
    ]
