"""Tests for distributed topic weights, used when the model is too large for one task. All log lines are synthetic."""

import numpy as np
import pytest

from loglode.operators.core.snapshots import snapshot
from loglode.operators.logs.topic_inference import Topics
from loglode.operators.logs.topic_weights import (
    BroadcastTopicWeights,
    InferenceSettings,
    DistributedTopicWeights,
    WeightUpdate,
)
from loglode.plans.mining import MiningSettings, mine_logs
from loglode.session import BROADCAST_BYTES, MODEL_VALUES, session_conf
from tests.support import (
    assert_same_rows,
    collect_column,
    lines_table,
    rows_shuffled,
    table,
)

TERMS, K = 2000, 3


@pytest.fixture
def held_and_stored(spark):
    return [
        cls.random(spark, TERMS, K, 1, InferenceSettings(0.1, variational=True))
        for cls in (BroadcastTopicWeights, DistributedTopicWeights)
    ]


def test_update_shuffles_only_terms_in_the_batch(spark, held_and_stored, checkpoints):
    schema = "bag_id long, weight long, term_ids array<int>, counts array<int>"
    vectors = table(spark, [(0, 2, [3, 1500], [1, 4]), (1, 1, [], [])], schema)
    with session_conf(spark, {BROADCAST_BYTES.key: -1}):
        broadcast, distributed = (
            model.updated(WeightUpdate(vectors, Topics.expected_counts, 0.5, 0.1))
            for model in held_and_stored
        )
    assert sum(rows_shuffled(df) for df in checkpoints) < TERMS / 10
    assert np.allclose(
        collect_column(distributed.table(), "weights", "term_id"),
        broadcast.weights,
        rtol=1e-6,
    )


def test_terms_are_ranked_with_one_sort(spark, held_and_stored, checkpoints):
    vocabulary = snapshot(
        spark.range(TERMS).selectExpr(
            "int(id) AS term_id", "'term' || id AS term", "id AS n"
        )
    )
    broadcast_df, distributed_df = (
        model.ranked_terms(vocabulary) for model in held_and_stored
    )
    ranked = distributed_df.collect()
    assert_same_rows(ranked, broadcast_df.collect())
    assert [(row.topic_id, row.rank) for row in ranked] == [
        (k, rank + 1) for k in range(K) for rank in range(TERMS)
    ]
    assert (
        sum(
            rows_shuffled(df, carrying="topic_id")
            for df in [*checkpoints, distributed_df]
        )
        == TERMS * K
    )


def test_distributed_topics_report_is_compressed_and_complete(spark, tmp_path):
    lines = lines_table(
        spark, ["Mar  1 10:00:00 web disk error on first volume of that array"] * 40
    )
    with session_conf(spark, {MODEL_VALUES.key: 1}):
        result = mine_logs(
            spark,
            lines,
            str(tmp_path),
            "job",
            MiningSettings(k=K, iterations=1, series=False),
        )
    report_dir = tmp_path / "job/clusters-lda/describeTopics"
    assert {path.suffix for path in report_dir.glob("part-*")} == {".gz"}
    assert (
        spark.read.text(str(report_dir)).count()
        == K * result.topics.corpus.vocabulary.rows
    )
