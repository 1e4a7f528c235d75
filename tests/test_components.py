from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from loglode.operators.core.components import connected_components
from loglode.session import session_conf
from tests import brute_force
from tests.support import collect_sorted_rows, table

LINKS_SCHEMA = "src_id long, dst_id long"
RNG = np.random.default_rng(3)
GRAPHS = {
    "chain in id order": list(pairwise(range(1500))),
    "shuffled chain of wide ids": list(
        pairwise((RNG.permutation(1500) << 50).tolist())
    ),
    "hub among small groups": [(777, n) for n in range(1000, 1500)]
    + RNG.integers(1500, size=(900, 2)).tolist(),
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_merges_components_spanning_multiple_tasks(spark, at_scale, edges):
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    with session_conf(spark, small_batch_conf):
        actual = collect_sorted_rows(
            connected_components(table(spark, edges, LINKS_SCHEMA).repartition(4))
        )
    roots = brute_force.components(edges)
    sizes = Counter(roots.values())
    assert actual == sorted((node, root, sizes[root]) for node, root in roots.items())


def test_handles_null_endpoints_self_loops_and_duplicate_edges(spark):
    edges_df = table(
        spark,
        [(5, None), (None, 6), (None, None), (7, 7), (9, 8), (8, 9), (9, 8)],
        LINKS_SCHEMA,
    )
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 1),
        (8, 8, 2),
        (9, 8, 2),
    ]
