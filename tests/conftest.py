import os

import pytest

from loglode.operators.spatial import neighborhood
from loglode.session import build_session, session_conf
from tests.odd_tables import edge_case_rows, write_tables
from tests.query_runs import QueryRuns
from tests.support import LARGE_SCALE_CONF


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Use an unusual time zone to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    # Use four cores and retry a failed task once, to mimic task retries on a cluster.
    session = build_session("loglode-tests", "local[4,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR doesn't name the folder of the test tables"
    )


@pytest.fixture(scope="session")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def on_full_tables(spark, data_dir):
    return QueryRuns(spark, data_dir)


@pytest.fixture(scope="session")
def on_odd_rows(spark, tmp_path_factory):
    return QueryRuns(
        spark, write_tables(tmp_path_factory.mktemp("odd"), edge_case_rows())
    )


@pytest.fixture
def at_scale(spark):
    """Lower every size threshold so that small inputs use the query plans intended for large tables."""
    with session_conf(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "at_scale"])
def both_plans(request):
    """Run a test once with the default size thresholds and once with the lowered ones."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Return a list that records the input DataFrame of every checkpoint call."""
    recorded_dfs = []
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint
    monkeypatch.setattr(
        dataframe_class,
        "checkpoint",
        lambda df: recorded_dfs.append(df) or original_checkpoint(df),
    )
    return recorded_dfs


@pytest.fixture
def executor_losses(spark, monkeypatch):
    """Return a function that enables simulated executor loss just before the final stage of every checkpoint.

    Each loss drops all shuffle outputs and cached blocks. The function returns a list that records the number of
    shuffle outputs lost each time.
    """
    dataframe_class = type(spark.range(0))
    jsc = spark.sparkContext._jsc
    original_checkpoint = dataframe_class.checkpoint
    tracker = jsc.sc().env().mapOutputTracker()
    lost_counts = []

    def checkpoint_with_executor_loss(df):
        first_shuffle_id = jsc.sc().newShuffleId()
        df._jdf.queryExecution().toRdd()
        lost_counts.append(
            sum(
                map(
                    tracker.getNumAvailableOutputs,
                    range(first_shuffle_id, jsc.sc().newShuffleId()),
                )
            )
        )
        tracker.removeOutputsOnExecutor(jsc.sc().env().executorId())
        for cached_rdd in jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_checkpoint(df)

    return (
        lambda: monkeypatch.setattr(
            dataframe_class, "checkpoint", checkpoint_with_executor_loss
        )
        or lost_counts
    )


@pytest.fixture
def pairs_measured(monkeypatch):
    """Return a function that counts the candidate pairs compared in distance joins since its last call."""
    joined_dfs = []
    original_match = neighborhood.match
    monkeypatch.setattr(
        neighborhood,
        "match",
        lambda *args: joined_dfs.append(original_match(*args)) or joined_dfs[-1],
    )
    return lambda: sum(joined_dfs.pop().count() for _ in range(len(joined_dfs)))
