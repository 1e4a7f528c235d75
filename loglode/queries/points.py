"""Queries that parse, profile and spatially partition point tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.functions.metrics import METRICS, euclidean
from loglode.operators import matrices
from loglode.operators.core import components, joins
from loglode.operators.spatial import extent
from loglode.operators.spatial.neighbors import pair_distances
from loglode.operators.spatial.tiles import TileSettings, Tiling
from loglode.queries import sql_parts
from loglode.queries.sql_parts import (
    DISTANCE_EXPRESSIONS,
    POINT_LINES_CTE,
    POINTS_CTE,
    build_query,
)
from loglode.session import scratch_path
from loglode.sources.tables import POINT_DIMS, Tables
from loglode.sources.text_files import load_lines, parse_point_lines, get_rejected_lines

_TILE_SETTINGS = TileSettings(eps=2.0, points_per_tile=1000, levels=10, splits=2)

_COORDINATES_CTE = "coordinates AS (SELECT unnest([0, 1, 2]) AS dim, unnest(coords) AS value FROM points)"

# Recursively bisect the bounding box, then assign each point to the first unsplit box on its path from the root.
_TILES_CTE = f"""{POINTS_CTE}, {_COORDINATES_CTE},
box AS (
    SELECT list(lo ORDER BY dim) AS lo, list(hi ORDER BY dim) AS hi
    FROM (SELECT dim, min(value) AS lo, max(value) AS hi FROM coordinates GROUP BY dim)
),
descent(id, coords, tile, lo, hi, inside) AS (
    SELECT id, coords, 'r', lo, hi, true FROM points, box
    UNION ALL
    SELECT id, coords, tile || half, list_transform(lo, lambda x, i: if(i = axis AND half = 1, middle, x)),
        list_transform(hi, lambda x, i: if(i = axis AND half = 0, middle, x)), (coords[axis] >= middle) = (half = 1)
    FROM (
        SELECT *, list_transform(hi, lambda x, i: x - lo[i]) AS sides, list_position(sides, list_max(sides)) AS axis,
            (lo[axis] + hi[axis]) / 2 AS middle
        FROM descent WHERE inside AND length(tile) <= 10
    ), range(2) AS halves(half)
    WHERE list_min(sides) >= 4 AND list_max(sides) >= 8
),
boxes AS (SELECT tile, lo, hi, count(*) FILTER (inside) AS n FROM descent GROUP BY ALL),
cut AS (SELECT tile[:-2] AS tile FROM boxes WHERE n >= 1000),
tiles AS (
    SELECT * FROM boxes WHERE (tile = 'r' OR tile[:-2] IN (SELECT tile FROM cut)) AND tile NOT IN (SELECT tile FROM cut)
),
tiled AS (SELECT * FROM descent WHERE inside AND tile IN (SELECT tile FROM tiles))"""


def read_points_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the point file into a status and, if valid, coordinates. Write rejected lines to JSON."""
    parsed = parse_point_lines(
        load_lines(spark, Tables(spark, data_dir).read("point_lines"), "point_id")
    )
    get_rejected_lines(parsed).write.json(scratch_path(spark, "rejected-points"))
    return parsed.select("point_id", "status", "coords")


READ_POINTS_CSV_SQL = build_query(
    POINT_LINES_CTE,
    "SELECT point_id, status, if(status = 'ok', numbers, NULL) AS coords FROM parsed_points",
)


def point_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all five distance metrics for each distinct pair of linked points."""
    tables = Tables(spark, data_dir)
    return pair_distances(
        tables.read("point_links"), tables.points(), {name: name for name in METRICS}
    )


POINT_DISTANCES_SQL = build_query(
    POINTS_CTE,
    f"""SELECT DISTINCT src_id, dst_id, {", ".join(f"{sql} AS {name}" for name, sql in DISTANCE_EXPRESSIONS.items())}
    FROM point_links JOIN points a ON a.id = src_id JOIN points b ON b.id = dst_id""",
)


def keep_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points referenced by at least one link, using a semi join to avoid duplicates."""
    tables = Tables(spark, data_dir)
    linked_ids = tables.read("point_links").select(
        F.explode(F.array("src_id", "dst_id")).alias("point_id")
    )
    return joins.semi_join(tables.points(), linked_ids, "point_id")


KEEP_KEYS_SQL = build_query(
    POINTS_CTE,
    "SELECT id AS point_id, coords FROM points WHERE id IN (SELECT unnest([src_id, dst_id]) FROM point_links)",
)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked node with its component ID (the smallest reachable node ID) and component size."""
    return components.connected_components(Tables(spark, data_dir).read("point_links"))


CONNECTED_COMPONENTS_SQL = build_query(
    """links AS MATERIALIZED (
        SELECT src_id AS a, coalesce(dst_id, src_id) AS b FROM point_links WHERE src_id IS NOT NULL
        UNION SELECT dst_id, coalesce(src_id, dst_id) FROM point_links WHERE dst_id IS NOT NULL
    )""",
    sql_parts.components("roots", "links"),
    "SELECT node AS node_id, root AS component_id, count(*) OVER (PARTITION BY root) AS size FROM roots",
)


def bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum of each dimension, with the valid and rejected row counts."""
    return extent.bounding_box(
        Tables(spark, data_dir).read("metric_points"), POINT_DIMS
    )


BOUNDING_BOX_SQL = build_query(
    POINTS_CTE,
    _COORDINATES_CTE,
    """SELECT dim, min(value) AS lo, max(value) AS hi, count(*) AS n_points,
        (SELECT count(*) FROM metric_points) - count(*) AS n_rejected
    FROM coordinates GROUP BY dim""",
)


def coordinate_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 16 equal-width buckets for each dimension."""
    return extent.coordinate_histograms(Tables(spark, data_dir).points(), POINT_DIMS)


COORDINATE_HISTOGRAMS_SQL = build_query(
    POINTS_CTE,
    _COORDINATES_CTE,
    sql_parts.histogram_cte("coordinates"),
    "SELECT * FROM histogram",
)


def density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the points into tiles, finer in dense regions, and return each tile's bounds and point count."""
    return Tiling.fit(
        Tables(spark, data_dir).points(), POINT_DIMS, _TILE_SETTINGS
    ).tiles()


DENSITY_TILES_SQL = build_query(_TILES_CTE, "SELECT * FROM tiles")


def assign_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's density tile and Euclidean norm."""
    points = Tables(spark, data_dir).points()
    norm = euclidean(POINT_DIMS).distance(
        F.col("coords"), F.array_repeat(F.lit(0.0), POINT_DIMS)
    )
    return (
        Tiling.fit(points, POINT_DIMS, _TILE_SETTINGS)
        .assign(points)
        .select("point_id", "tile", norm.alias("norm"))
    )


ASSIGN_TILES_SQL = build_query(
    _TILES_CTE,
    "SELECT id AS point_id, tile, list_distance(coords, [0, 0, 0]) AS norm FROM tiled",
)


def tile_boundary_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points within eps=2 of their tile's boundary, which may have neighbors in other tiles."""
    points = Tables(spark, data_dir).points()
    return (
        Tiling.fit(points, POINT_DIMS, _TILE_SETTINGS)
        .boundary_points(points)
        .select("point_id", "tile", "margin")
    )


TILE_BOUNDARY_POINTS_SQL = build_query(
    _TILES_CTE,
    """SELECT id AS point_id, tile, list_min(list_transform(coords, lambda x, i: least(x - lo[i], hi[i] - x))) AS margin
    FROM tiled WHERE margin <= 2""",
)


def matrix_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pseudo-inverse of the tall matrix whose rows are the points, returning one column per point."""
    return matrices.pseudo_inverse(Tables(spark, data_dir).points()).select(
        "point_id", "inverse_column"
    )


MATRIX_INVERSE_SQL = build_query(
    POINTS_CTE,
    "matrix AS (SELECT id, coords[1] AS x, coords[2] AS y, coords[3] AS z FROM points)",
    """gram AS (
        SELECT sum(x * x) AS a, sum(x * y) AS b, sum(x * z) AS c, sum(y * y) AS d, sum(y * z) AS e, sum(z * z) AS f
        FROM matrix
    )""",
    """cofactors AS (
        SELECT d * f - e * e AS xx, c * e - b * f AS xy, b * e - c * d AS xz, a * f - c * c AS yy, b * c - a * e AS yz,
            a * d - b * b AS zz, a * xx + b * xy + c * xz AS det
        FROM gram
    )""",
    """SELECT id AS point_id,
        [(xx * x + xy * y + xz * z) / det, (xy * x + yy * y + yz * z) / det, (xz * x + yz * y + zz * z) / det]
        AS inverse_column
    FROM matrix, cofactors""",
)


def matrix_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert matrices stored as column-major cells to row vectors."""
    return matrices.cells_to_rows(Tables(spark, data_dir).read("matrix_cells"))


MATRIX_TO_ROWS_SQL = build_query(
    "stored AS (SELECT DISTINCT * FROM matrix_cells WHERE pos >= 0 AND n_rows >= 1)",
    """shapes AS (
        SELECT matrix_id, max(n_rows) AS height, max(pos) // height + 1 AS width FROM stored GROUP BY matrix_id
    )""",
    """places AS (
        SELECT matrix_id, row_idx, unnest(range(width)) * height + row_idx AS pos
        FROM (SELECT DISTINCT matrix_id, height, width, pos % height AS row_idx FROM stored NATURAL JOIN shapes)
    )""",
    """SELECT matrix_id, row_idx, list(cell ORDER BY pos) AS cells
    FROM places LEFT JOIN stored USING (matrix_id, pos) GROUP BY ALL""",
)
