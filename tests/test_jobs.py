"""End-to-end tests for the file-to-file jobs, run through the CLI. All log lines are synthetic."""

import json
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loglode.cli import main
from loglode.operators.logs.syslog import LogCalendar
from loglode.plans.mining import MiningSettings
from loglode.plans.upkeep import IdfStore, KindCatalog
from loglode.queries import density, topics
from loglode.sources.tables import Tables
from tests.odd_tables import edge_case_rows, write_tables
from tests.support import lines_table, collect_sorted_rows, table, read_output_lines

DISK_MESSAGE = "kernel: disk error on the sector, error count raised"
LOGIN_MESSAGE = "sshd: Failed password for root from a remote address"
LOG_LINES = [
    f"Jul  6 03:14:07 node1 {DISK_MESSAGE}",
    f"Jul  6 03:14:09 node2 {DISK_MESSAGE}",
    f"Jul  6 03:14:08 node1 {LOGIN_MESSAGE}",
    f"Jul 36 23:59:59 node3 {LOGIN_MESSAGE}",
    "Jul  6 03:15:00 node1 syslogd: MARK",
]
DISK_LABEL = "kernel_disk_error_on_sector_error_count_raised"
LOGIN_LABEL = "sshd_failed_password_for_root_from_remote_address"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temp directory containing logs, stop words and points."""
    files = {
        "a.log": LOG_LINES[:2],
        "b.log": LOG_LINES[2:],
        "stop": ["the a"],
        "points": ["x,y", "0,0", "1,1", "0,1", "9,9", "7"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def test_tfidf_mining_writes_clusters_labels_and_series(run, tmp_path):
    command = (
        "mine @a.log @b.log --output @out --job-name day --algorithm tfidf --method dbScanDirect --leader-threshold 0.1"
        " --tfidf-series --year 2015 --stopwords @stop --metric-name fleet.logs"
    )
    run(command)
    series_dir = tmp_path / "out/day/series-tfidf"
    records = [
        f"fleet.logs 1436152447 1 clusterId={DISK_LABEL} ip=node1 uniqueId=0",
        f"fleet.logs 1436152448 1 clusterId={LOGIN_LABEL} ip=node1 uniqueId=1",
        f"fleet.logs 1436152449 1 clusterId={DISK_LABEL} ip=node2 uniqueId=2",
    ]
    labels = [DISK_LABEL, DISK_LABEL, LOGIN_LABEL, LOGIN_LABEL]
    assert read_output_lines(tmp_path / "out/day/clusters-tfidf") == [
        f"({n},{line})" for n, line in zip([1, 1, 2, 2], LOG_LINES)
    ]
    assert read_output_lines(series_dir / "origin") == [
        f"({label},{line})" for label, line in zip(labels, LOG_LINES)
    ]
    assert read_output_lines(series_dir / "TS") == records
    assert read_output_lines(series_dir / "TSPlusLog") == [
        f"{record} log={LOG_LINES[i]}" for record, i in zip(records, [0, 2, 1])
    ]
    assert [
        json.loads(row)["line"] for row in read_output_lines(series_dir / "badHeaders")
    ] == [LOG_LINES[3]]
    with pytest.raises(SystemExit):
        run(command)
    assert read_output_lines(series_dir / "TS") == records


def test_topic_mining_writes_reports_and_checkpoints(run, tmp_path):
    run(
        "mine @*.log --output @out --algorithm emLDA --k 2 --iterations 4 --year 2015 --strip-header --stopwords @stop"
        " --vocabulary-size -1 --checkpoint-dir @saved --checkpoint-interval 2 --method kmeans"
    )
    output_dir = tmp_path / "out/mining/clusters-lda"
    topic_rows = [
        row.split("\t") for row in read_output_lines(output_dir / "describeTopics")
    ]
    assert read_output_lines(output_dir / "corpusSummary") == [
        "n_lines: 4",
        "n_terms: 15",
        "n_tokens: 32",
    ]
    assert (
        float(
            dict(
                row.split(": ")
                for row in read_output_lines(output_dir / "logLikelihood")
            )["log_likelihood"]
        )
        < 0
    )
    assert [(int(row[0]), int(row[1])) for row in topic_rows] == list(
        product((0, 1), range(1, 16))
    )
    assert sum(float(row[4]) for row in topic_rows) == pytest.approx(2)
    assert {row.split(",")[0] for row in read_output_lines(output_dir / "origin")} == {
        f"({DISK_LABEL}",
        f"({LOGIN_LABEL}",
    }
    assert sorted(path.name for path in tmp_path.glob("saved/*/version=*")) == [
        "version=2",
        "version=4",
    ]


@pytest.mark.parametrize(
    "inputs", ["@a.log @b.log --test @b.log", "--parquet @archive --test @new"]
)
def test_held_out_lines_are_written_by_cluster(spark, run, tmp_path, inputs):
    lines_table(spark, LOG_LINES).write.parquet(str(tmp_path / "archive"))
    lines_table(spark, LOG_LINES[2:]).write.parquet(str(tmp_path / "new"))
    run(f"score {inputs} --k 2 --output @out")
    assert read_output_lines(tmp_path / "out") in (
        [f"({n},{line})" for line in LOG_LINES[2:4]] for n in (0, 1)
    )


def test_multiple_held_out_paths_are_scored_with_one_model(run, tmp_path):
    run("score @a.log @b.log --test @a.log @b.log --k 2 --output @out")
    assert sorted(line[3:-1] for line in read_output_lines(tmp_path / "out")) == sorted(
        LOG_LINES[:4]
    )


def test_drift_is_reported_for_each_held_out_table(spark, run, tmp_path):
    for name, lines in {
        "archive": LOG_LINES,
        "monday": LOG_LINES[:2],
        "tuesday": LOG_LINES[1:],
    }.items():
        lines_table(spark, lines).write.parquet(str(tmp_path / name))
    run(
        "score @archive --parquet --test @monday @tuesday --k 2 --output @out --drift @drift"
    )
    drift = map(json.loads, read_output_lines(tmp_path / "drift"))
    line_counts = sorted(
        (row["corpus"].split("/")[-1], row["n_lines"]) for row in drift
    )
    assert line_counts == [
        ("archive", 2),
        ("archive", 2),
        ("monday", 0),
        ("monday", 2),
        ("tuesday", 1),
        ("tuesday", 2),
    ]


def test_digest_has_one_example_per_cluster(run, tmp_path):
    (tmp_path / "many").write_text("\n".join(LOG_LINES * 10 + LOG_LINES[:1]))
    run("digest @many --output @out --k 1000000 --stopwords @stop")
    digest = [row.split("\t") for row in read_output_lines(tmp_path / "out/digest")]
    assert sorted(row[1:] for row in digest) == [
        ["20", LOG_LINES[2]],
        ["21", LOG_LINES[0]],
    ]
    cluster_ids = [line[1] for line in read_output_lines(tmp_path / "out/lines")]
    assert (
        cluster_ids
        == [cluster_id for cluster_id, size, _ in digest for _ in range(int(size))]
        == sorted(cluster_ids)
    )
    with pytest.raises(SystemExit):
        run("digest @many --output @out")


def test_templates_and_parameters_are_written(run, tmp_path):
    login_lines = [
        f"Jul  6 03:14:07 node1 sshd[{pid}]: login granted to {user} by key"
        for pid, user in enumerate("abca")
    ]
    (tmp_path / "mixed").write_text("\n".join(login_lines + LOG_LINES[:2] * 3))
    run("templates @mixed --output @out")
    login_template = [None, "login", "granted", "to", None, "by", "key"]
    assert list(map(json.loads, read_output_lines(tmp_path / "out/templates"))) == [
        {
            "template_id": 4,
            "n_fields": 9,
            "n_lines": 6,
            "template": DISK_MESSAGE.split(),
        },
        {"template_id": 0, "n_fields": 7, "n_lines": 4, "template": login_template},
    ]
    records = pd.read_parquet(tmp_path / "out/records").sort_values("line_id")
    assert records.parameters.map(list).tolist()[2:5] == [
        ["sshd[2]:", "c"],
        ["sshd[3]:", "a"],
        [],
    ]
    with pytest.raises(SystemExit):
        run("templates @mixed --output @out")


def test_mean_silhouette_scores_are_reported(run, tmp_path):
    (tmp_path / "line").write_text("0\n1\n10\n11\n50")
    run("dbscan @line --output @out --eps 1 --min-pts 2 --silhouettes")
    report = pd.concat(
        map(pd.read_csv, sorted((tmp_path / "out/silhouettes").glob("part-*")))
    )
    assert report.n_points.tolist() == [4, 2, 2]
    assert report.silhouette.tolist() == pytest.approx(
        [1 - (1 / 110.5 + 1 / 90.5) / 2] * 3
    )


@pytest.mark.parametrize(
    ("options", "folder"),
    [
        ("--algorithm word2vec --method kmeans", "clusters-word2Vec"),
        ("--algorithm word2vec --method dbscan", "clusters-word2Vec"),
        ("--algorithm lda_online --iterations 5", "clusters-lda"),
    ],
)
def test_word2vec_and_lda_mining_write_labelled_lines_and_series(
    run, tmp_path, options, folder
):
    (tmp_path / "many").write_text("\n".join(LOG_LINES * 50))
    run(f"mine @many --output @out --k 2 --year 2015 --stopwords @stop {options}")
    outputs = {
        name: read_output_lines(tmp_path / "out/mining" / folder / name)
        for name in ("origin", "TS", "TSPlusLog", "badHeaders")
    }
    labelled_lines = [
        f"({label},{line})"
        for label, line in zip(
            [DISK_LABEL, DISK_LABEL, LOGIN_LABEL, LOGIN_LABEL], LOG_LINES
        )
    ]
    assert (
        sorted(outputs["origin"]) == sorted(labelled_lines * 50)
        and len(outputs["badHeaders"]) == 50
    )
    assert (
        outputs["TS"][50]
        == f"log.clustering 1436152448 1 clusterId={LOGIN_LABEL} ip=node1 uniqueId=50"
    )
    assert outputs["TSPlusLog"] == [
        f"{record} log={LOG_LINES[[0, 2, 1][i // 50]]}"
        for i, record in enumerate(outputs["TS"])
    ]


def test_dbscan_writes_clusters_and_rejected_rows(run, tmp_path):
    run(
        "dbscan @points --output @out --eps 1 --min-pts 3 --distance manhattan --border-as-noise"
    )
    assert sorted(read_output_lines(tmp_path / "out/clusters")) == [
        "0.0,0.0,0",
        "0.0,1.0,4",
        "1.0,1.0,0",
        "9.0,9.0,0",
    ]
    rejected = sorted(
        tuple(json.loads(row).values())
        for row in read_output_lines(tmp_path / "out/rejected")
    )
    assert rejected == [(0, "bad_number", "x,y"), (5, "bad_width", "7")]


def first_position_only(a, b):
    return F.abs(a[0] - b[0])


def test_custom_distance_is_loaded_from_import_path(run, tmp_path):
    run(
        f"dbscan @points --output @out --eps 0.5 --min-pts 2 --distance {__name__}:first_position_only"
    )
    assert sorted(read_output_lines(tmp_path / "out/clusters")) == [
        "0.0,0.0,2",
        "0.0,1.0,2",
        "1.0,1.0,0",
        "9.0,9.0,0",
    ]


def test_histograms_are_written_in_bucket_order(run, tmp_path):
    run("nearest-histogram @points --output @nearest --distance chebyshev --buckets 2")
    run("count-histogram @points --output @counts --eps 1 --buckets 2")
    assert read_output_lines(tmp_path / "nearest/histogram") == [
        "1.0,4.5,3",
        "4.5,8.0,1",
    ]
    assert read_output_lines(tmp_path / "counts/histogram") == [
        "1.0,2.0,1",
        "2.0,3.0,3",
    ]


@pytest.mark.parametrize(
    "command",
    [
        "mine @a.log --output @out --year 2015 --algorithm pca",
        "mine @a.log --output @out",
        "dbscan @points --output @out --eps 1",
        "dbscan @points --output @points --eps 1 --min-pts 2",
        "count-histogram @points --output @out --eps 1 --distance cosine",
    ],
)
def test_invalid_commands_fail_before_writing(run, tmp_path, command):
    with pytest.raises(SystemExit):
        run(command)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "choices", [{"algorithm": "pca"}, {"algorithm": "tfidf", "method": "optics"}]
)
def test_unknown_algorithm_or_method_is_rejected(choices):
    with pytest.raises(ValueError, match="choose from"):
        MiningSettings(**choices)


def test_log_likelihood_can_be_recomputed_from_output_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(topics, "scratch_path", lambda *_: str(tmp_path / "out"))
    data_dir = write_tables(tmp_path, edge_case_rows())
    report = topics.lda_log_likelihood(spark, data_dir).first()
    term_probs = pd.read_parquet(tmp_path / "out/topics").pivot(
        index="term", columns="topic_id", values="share"
    )
    topic_distributions = (
        pd.read_parquet(tmp_path / "out/mixes").set_index("line_id").mix
    )
    lines = Tables(spark, data_dir).documents().collect()
    total = sum(
        np.log(term_probs.loc[line.terms] @ topic_distributions[line.line_id]).sum()
        for line in lines
    )
    assert report.log_likelihood == pytest.approx(total / len(lines))


def test_cluster_profile_counts_match_written_points(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(density, "scratch_path", lambda *_: str(tmp_path / "out"))
    profiles = density.cluster_profiles(spark, write_tables(tmp_path, edge_case_rows()))
    written_counts = Counter(
        int(line.rpartition(",")[2]) for line in read_output_lines(tmp_path / "out")
    )
    assert written_counts and written_counts == dict(
        collect_sorted_rows(profiles, "cluster_id", "n_points")
    )


def test_catalog_merge_deduplicates_feed_and_is_idempotent(spark, tmp_path):
    catalog = KindCatalog(spark, str(tmp_path / "catalog"), LogCalendar(1970))
    feed_rows = [
        (1, "Jan 1 00:00:09 h both"),
        (1, "Jan 1 00:00:09 h both"),
        (2, "? ? ? h new"),
    ]
    feed = table(spark, feed_rows, "feed_id long, line string")
    with pytest.raises(FileNotFoundError):
        catalog.merge(feed)
    catalog.create(
        lines_table(spark, ["Jan 1 00:00:05 h both", "Jan 1 00:00:07 h old"])
    )
    expected = [
        ("both", 2, 5, 9, "updated"),
        ("new", 1, None, None, "inserted"),
        ("old", 1, 7, 7, "unchanged"),
    ]
    for _ in range(2):
        catalog.merge(feed)
        assert collect_sorted_rows(catalog.read()) == expected
    catalog.merge(
        feed.union(table(spark, [(3, "? ? ? h new")], "feed_id long, line string"))
    )
    assert collect_sorted_rows(catalog.read(), "kind", "n_lines", "change")[:2] == [
        ("both", 2, "unchanged"),
        ("new", 2, "updated"),
    ]


def test_incremental_idf_weights_match_full_refit(spark, tmp_path):
    incremental_store = IdfStore(spark, str(tmp_path / "refreshed"))
    full_store = IdfStore(spark, str(tmp_path / "fresh"))
    full_store.create(lines_table(spark, LOG_LINES))
    incremental_store.create(lines_table(spark, LOG_LINES[:3]))
    for _ in range(2):
        incremental_store.merge(
            lines_table(spark, LOG_LINES[3:]).toDF("feed_id", "line")
        )
    assert collect_sorted_rows(
        incremental_store.weights(), "bucket", "df", "idf"
    ) == collect_sorted_rows(full_store.weights(), "bucket", "df", "idf")
