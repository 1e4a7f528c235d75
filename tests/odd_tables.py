"""Small synthetic tables covering edge cases: nulls, duplicates, large IDs and malformed rows."""

from datetime import UTC, datetime

import numpy as np
import pyarrow.parquet as pq

from loglode.sources.tables import SCHEMAS
from tests.point_sets import mixed_points
from tests.support import arrow_table

LARGE_ID = 1 << 60
PADDING = " 0" * 20

TIMESTAMPS = [
    "Mar  1 10:00:00",
    "mAR 01\t10:59:59",
    "Jan  1 00:00:01",
    "Feb 29 10:00:00",
    " Mar  1 10:00:00",
    "Dec 31 23:59:59",
]
HOSTS = ["web", "Web", "db-1", "a=b"]
MESSAGES = [
    f"kernel: disk error on the sector error{PADDING}",
    f"Kernel:  DISK error on the sector 7 error{PADDING}  ",
    f"sshd[4]: can't renew key_check for Échec DÉJÀ 磁盘 队列{PADDING}",
    f"café no break {'🚀' * 12}",
    f"12 34{PADDING}",
    " " * 40,
    "again " * 300,
    "short",
]
INVALID_COORDS = [
    None,
    [],
    [1.0, 2.0],
    [1.0, 2.0, 3.0, 4.0],
    [1.0, None, 3.0],
    [np.nan, 0.0, 0.0],
    [0.0, np.inf, 0.0],
]
MATRIX_CELLS = [
    (1, 2, 0, 1.0),
    (1, 3, 7, None),
    (1, 2, 4, np.nan),
    (LARGE_ID, 1, 2, 5.0),
    (2, 0, 0, 1.0),
    (3, 1, -1, 1.0),
]
WORD_VECTORS = [
    ("disk", [0.5] * 16),
    ("Error", [1.0] * 16),
    ("error", [1.0] * 15),
    ("again", [np.nan] * 16),
]
TOPICS = [
    (LARGE_ID, "disk", 1.0),
    (3, "error", 0.5),
    (3, "Disk", 9.0),
    (4, "again", 0.25),
]
INVALID_TOPICS = [(1, "disk", np.nan), (2, "for", 0.0)]
EMBEDDINGS = [
    (0, None),
    (1, [1.0] * 64),
    (2, [1.0] * 64),
    (3, [1.0] * 63),
    (4, [np.nan] * 64),
    (LARGE_ID, [0.0] * 64),
]


def _generate_log_lines(rng, count, messages):
    sampled_lines = (
        " ".join(rng.choice(options) for options in (TIMESTAMPS, HOSTS, messages))
        for _ in range(count)
    )
    rare_lines = (
        f"Mar  2 00:00:00 rare once {'upon ' * n}{PADDING}" for n in (1, 2, 2)
    )
    return [*sampled_lines, *rare_lines, None, "", " " * 60, "x" * 50, "x" * 51]


def edge_case_rows():
    """Return the edge-case rows, keyed by table name."""
    rng = np.random.default_rng(0)
    event_times = [
        None,
        datetime(2025, 3, 1, 10, 0, 0, 900_000, UTC),
        datetime(2025, 3, 9, tzinfo=UTC),
    ]
    feed_lines = _generate_log_lines(
        rng, 60, [*MESSAGES, f"never seen before{PADDING}"]
    )
    feed_rows = [
        (LARGE_ID + i, event_times[i % 3], line) for i, line in enumerate(feed_lines)
    ]
    coords = mixed_points().clip(max=900).tolist() + INVALID_COORDS
    probe_rows = [
        (i, event_times[i % 3], point)
        for i, point in enumerate(mixed_points(1)[:100].tolist() + INVALID_COORDS)
    ]
    node_ids = [None, 5, *(LARGE_ID + 3 * i for i in range(0, len(coords), 4))]
    archive_lines = _generate_log_lines(rng, 150, MESSAGES)
    csv_lines = [f"{x}, {y}," for x, y in mixed_points(dims=2)]
    return {
        "syslog_lines": [
            (LARGE_ID + 7 * i, HOSTS[i % 3], line)
            for i, line in enumerate(archive_lines)
        ],
        "syslog_feed": feed_rows + feed_rows[::4],
        "stopword_lines": list(
            enumerate([" | the on", None, "Error ||for", "déjà mar", "the"])
        ),
        "point_lines": list(enumerate(["x,y", None, "1e999", *csv_lines, "1", "\t"])),
        "metric_points": [(LARGE_ID + 3 * i, point) for i, point in enumerate(coords)],
        "probe_points": probe_rows + probe_rows[::4],
        "point_links": [
            (node_ids[a], node_ids[b])
            for a, b in rng.integers(len(node_ids), size=(70, 2))
        ]
        * 2
        + [(None, None)],
        "matrix_cells": MATRIX_CELLS * 2,
        "imported_vectors": WORD_VECTORS,
        "imported_topics": TOPICS + INVALID_TOPICS,
        "start_centers": [
            (9, [0.0, 0.0, 0.0]),
            (4, [0.0, 0.0, 0.0]),
            (LARGE_ID, [30.0, 30.0, 30.0]),
            (1, [1.0]),
        ],
        "embeddings": EMBEDDINGS,
    }


def write_tables(data_dir, rows_by_table):
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
