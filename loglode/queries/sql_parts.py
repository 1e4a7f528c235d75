"""DuckDB common table expressions (CTEs) used to build the ``*_SQL`` constants.

They favor readability over performance and use brute-force pairwise comparisons, so they only suit small tables.
"""

EUCLIDEAN_DISTANCE = "sqrt(list_sum(list_transform(a.coords, lambda x, i: (x - b.coords[i]) * (x - b.coords[i]))))"
COORD_DIFFS = [f"(a.coords[{i}] - b.coords[{i}])" for i in (1, 2, 3)]
DISTANCE_EXPRESSIONS = {
    "euclidean": "sqrt({0} * {0} + {1} * {1} + {2} * {2})".format(*COORD_DIFFS),
    "manhattan": "abs{0} + abs{1} + abs{2}".format(*COORD_DIFFS),
    "chebyshev": "greatest(abs{0}, abs{1}, abs{2})".format(*COORD_DIFFS),
    "canberra": " + ".join(
        f"if({diff} = 0, 0, abs{diff} / (abs(a.coords[{i}]) + abs(b.coords[{i}])))"
        for i, diff in enumerate(COORD_DIFFS, 1)
    ),
    "earth_movers": "abs{0} + abs({0} + {1}) + abs({0} + {1} + {2})".format(
        *COORD_DIFFS
    ),
}

_LETTER_PATTERN = r"[^\P{L}\p{Han}\p{Hiragana}\p{Katakana}]"
_TOKEN_PATTERN = (
    rf"(?:{_LETTER_PATTERN}+(?:[\p{{Pd}}_.\x27\x22]{_LETTER_PATTERN}+)*|[\p{{N}}\p{{M}}]+)+"
    r"|\p{Han}+|\p{Hiragana}[\p{Hiragana}ー]*|\p{Katakana}[\p{Katakana}ー]*"
)


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final ``SELECT``, deduplicating the CTEs."""
    return f"WITH RECURSIVE {', '.join(dict.fromkeys(parts[:-1]))}\n{parts[-1]}"


def words(text_expr: str) -> str:
    """Build a SQL expression that tokenizes ``text_expr`` into a list of lowercase, letter-only words."""
    tokens = f"list_transform(regexp_extract_all({text_expr}, '{_TOKEN_PATTERN}'), lambda run: lower(run))"
    return rf"list_filter({tokens}, lambda run: regexp_full_match(run, '\p{{L}}+'))"


def _parsed_logs_cte(name: str, source: str) -> str:
    message = "coalesce(array_to_string(parts[5:], ' '), '')"
    return rf"""
{name}_parts AS (
    SELECT *, string_split_regex(regexp_replace(line, '[\t-\r ]+$', ''), '[\t-\r ]+') AS parts FROM {source}
),
{name} AS (
    SELECT * EXCLUDE (parts),
        length(regexp_replace(line, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')) > 50 AS is_long,
        CASE WHEN len(parts) >= 4 AND regexp_full_match(
                array_to_string(parts[1:3], ' '), '[A-Za-z]{{3}} \d\d? ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN epoch(try_strptime('2025 ' || array_to_string(parts[1:3], ' '), '%Y %b %d %H:%M:%S'))::BIGINT
        END AS epoch_s,
        if(epoch_s IS NULL, NULL, parts[4]) AS host,
        parts[5:] AS fields,
        {message} AS message,
        coalesce(array_to_string({words(message)}, '_'), '') AS kind,
        {words("line")} AS words
    FROM {name}_parts
),
long_{name} AS (SELECT * FROM {name} WHERE is_long)"""


# ``archive`` and ``feed`` hold all parsed lines; ``long_archive`` and ``long_feed`` hold those long enough for mining.
ARCHIVE_CTE = _parsed_logs_cte("archive", "syslog_lines")
FEED_CTE = _parsed_logs_cte("feed", "(SELECT DISTINCT * FROM syslog_feed)")

STOP_LIST_CTE = r"""
stop_list AS (
    SELECT coalesce(flatten(list(string_split_regex(regexp_replace(line, '^[ \t]*\|', ''), '[\t-\r ]+'))), [])
        AS stopped
    FROM stopword_lines WHERE line IS NOT NULL
)"""


def documents(name: str, lines: str) -> str:
    """Build a CTE that adds a ``terms`` column to ``lines``: each line's words with stop words removed."""
    return f"""
{name} AS (
    SELECT {lines}.*, list_filter(words, lambda word: NOT list_contains(stopped, word)) AS terms FROM {lines}, stop_list
)"""


DOCUMENTS_CTE = (
    f"{ARCHIVE_CTE}, {STOP_LIST_CTE}, {documents('line_terms', 'long_archive')}"
)

RANKED_TERMS_CTE = """
occurrences AS (SELECT line_id, unnest(terms) AS term FROM line_terms),
ranked_terms AS (
    SELECT term, row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS term_id,
        count(*) AS n, count(DISTINCT line_id) AS n_lines
    FROM occurrences GROUP BY term
),
vocabulary AS (SELECT * FROM ranked_terms WHERE term_id < 10000)"""


def shared_fields(lines: str, group_by: str, order_by: str) -> str:
    """Build the ``shared_fields`` CTE with each group's ``n_lines`` and first 20 ``common`` fields."""
    return f"""
field_lists AS (
    SELECT {group_by}, list(list_filter(fields, lambda field: regexp_matches(field, '[A-Za-z]')) ORDER BY {order_by}) AS lists
    FROM {lines} GROUP BY {group_by}
),
shared_fields AS (
    SELECT {group_by}, len(lists) AS n_lines, list_filter(lists[1], lambda field, place:
        len(list_filter(lists[1][:place], lambda other: other = field))
        <= list_min(list_transform(lists, lambda one: len(list_filter(one, lambda other: other = field))))
    )[:20] AS common
    FROM field_lists
)"""


def best_topics(lines: str, key: str) -> str:
    """Build the ``best_topics`` CTE with the highest-scoring imported topic for each row of ``lines``."""
    return f"""
topics AS (SELECT * FROM imported_topics WHERE weight > 0 AND isfinite(weight)),
topic_sums AS (
    SELECT {key}, topic_id, sum(weight) AS score
    FROM (SELECT {key}, unnest(terms) AS term FROM {lines}) JOIN topics USING (term) GROUP BY ALL
),
best_topics AS (
    SELECT {key}, topic_id, coalesce(topic_sums.score, 0) AS score
    FROM (SELECT {key}, topic_id FROM {lines}, (SELECT DISTINCT topic_id FROM topics))
        LEFT JOIN topic_sums USING ({key}, topic_id)
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY coalesce(topic_sums.score, 0) DESC, topic_id) = 1
)"""


def hashed(name: str, lines: str) -> str:
    """Build CTEs that hash the fields of ``lines`` into ten buckets and add the term frequencies as ``counts``."""
    utf16_units = """flatten(list_transform(list_transform(string_split(field, ''), lambda c: unicode(c)::BIGINT),
        lambda c: if(c > 65535, [55232 + c // 1024, 56320 + c % 1024], [c])))"""
    unsigned_hash = f"list_reduce({utf16_units}, lambda total, unit: (31 * total + unit) % 4294967296)"
    signed_hash = f"(({unsigned_hash} + 2147483648) % 4294967296 - 2147483648)"
    return f"""
{name}_buckets AS (
    SELECT *, list_transform(fields, lambda field: ({signed_hash} % 10 + 10) % 10) AS buckets FROM {lines}
),
{name} AS (
    SELECT *, list_transform(range(10), lambda bucket: len(list_filter(buckets, lambda b: b = bucket))::INT) AS counts
    FROM {name}_buckets
)"""


def tfidf_vectors_cte(name: str, lines: str) -> str:
    """Build a CTE that adds TF-IDF vectors as ``coords`` to the hashed ``lines``, using the archive's IDF weights."""
    return f"""
{name} AS (
    SELECT {lines}.*, list_transform(counts, lambda n, i: n * weights[i]) AS coords
    FROM {lines}, (SELECT list(idf ORDER BY bucket) AS weights FROM idf)
)"""


TFIDF_CTE = f"""{ARCHIVE_CTE}, {hashed("hashed", "long_archive")},
idf AS (
    SELECT bucket::INT AS bucket, count(line_id) AS n_lines, count(*) FILTER (counts[bucket + 1] > 0) AS df,
        ln((n_lines + 1) / (df + 1)) AS idf
    FROM range(10) AS all_buckets(bucket) LEFT JOIN hashed ON true GROUP BY bucket
), {tfidf_vectors_cte("vectors", "hashed")},
vector_sites AS (SELECT min(line_id) AS id, coords, count(*) AS weight FROM vectors GROUP BY coords)"""


def valid_points_cte(name: str, table: str, key: str) -> str:
    """Build a CTE of the distinct rows with exactly three finite coordinates, as ``id``, ``coords`` and ``weight``."""
    return f"""
{name} AS (
    SELECT DISTINCT {key} AS id, coords, 1 AS weight FROM {table}
    WHERE len(coords) = 3 AND isfinite(coords[1]) AND isfinite(coords[2]) AND isfinite(coords[3])
)"""


POINTS_CTE = valid_points_cte("points", "metric_points", "point_id")
PROBES_CTE = valid_points_cte("probes", "probe_points", "probe_id")

POINT_LINES_CTE = r"""
pieces AS (
    SELECT *, list_transform(string_split(rtrim(line, ','), ','), lambda piece: if(
        regexp_full_match(piece, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*'), try_cast(piece AS DOUBLE), NULL
    )) AS numbers, list_bool_and(list_transform(numbers, lambda x: coalesce(isfinite(x), false))) AS well_formed
    FROM point_lines
),
parsed_points AS (
    SELECT point_id, CASE
        WHEN line IS NULL OR regexp_full_match(line, '[ \t]*') THEN 'blank'
        WHEN NOT well_formed THEN 'bad_number'
        WHEN len(numbers) != (SELECT arg_min(len(numbers), point_id) FROM pieces WHERE well_formed) THEN 'bad_width'
        ELSE 'ok' END AS status, numbers
    FROM pieces
),
points AS (SELECT point_id AS id, numbers AS coords, 1 AS weight FROM parsed_points WHERE status = 'ok')"""


def within(
    name: str,
    left: str,
    right: str,
    radius: float,
    distance: str = EUCLIDEAN_DISTANCE,
    band: str | None = None,
) -> str:
    """Build a CTE of pairs ``a``, ``b`` within ``radius``. Assumes their first coordinates are within ``band``."""
    band = band or f"{radius} * 1.001"
    return f"""
{name} AS MATERIALIZED (
    SELECT * FROM (
        SELECT a.id AS a, b.id AS b, b.weight, {distance} AS distance
        FROM {left} a JOIN {right} b ON b.coords[1] BETWEEN a.coords[1] - {band} AND a.coords[1] + {band}
    ) WHERE distance <= {radius}
)"""


def dbscan(
    name: str,
    points: str,
    eps: float,
    min_pts: int,
    distance: str = EUCLIDEAN_DISTANCE,
    band: str | None = None,
) -> str:
    """Build CTEs that run DBSCAN on ``points``, adding ``n_neighbors``, ``is_core`` and ``cluster_id``."""
    return f"""{within(f"{name}_pairs", points, points, eps, distance, band)},
{name}_counts AS (
    SELECT a AS id, sum(weight)::BIGINT AS n_neighbors, n_neighbors >= {min_pts} AS is_core FROM {name}_pairs GROUP BY a
),
{name}_edges AS MATERIALIZED (
    SELECT a, b FROM {name}_pairs
    WHERE a IN (SELECT id FROM {name}_counts WHERE is_core) AND b IN (SELECT id FROM {name}_counts WHERE is_core)
), {components(f"{name}_roots", f"{name}_edges")},
{name} AS MATERIALIZED (
    SELECT {points}.*, n_neighbors, is_core, coalesce(root + 1, 0) AS cluster_id
    FROM {points} JOIN {name}_counts USING (id) LEFT JOIN (
        SELECT a AS id, min(root) AS root FROM {name}_pairs JOIN {name}_roots ON b = node GROUP BY a
    ) USING (id)
)"""


def components(name: str, edges: str) -> str:
    """Build CTEs that map each ``node`` to ``root``, its component's smallest ID. ``edges`` must be symmetric."""
    return f"""
{name}_reach(node, root) AS (
    SELECT a, a FROM {edges} GROUP BY a HAVING min(b) >= a
    UNION SELECT b, root FROM {name}_reach JOIN {edges} ON a = node WHERE b > root
),
{name} AS (SELECT node, min(root) AS root FROM {name}_reach GROUP BY node)"""


def predictions_cte(
    name: str, probes: str, model: str, eps: float, min_pts: int, borders: bool = True
) -> str:
    """Build CTEs that return the ``id``, ``n_neighbors`` and predicted ``cluster_id`` for each row of ``probes``."""
    return f"""{within(f"{name}_pairs", probes, model, eps)},
{name}_votes AS (
    SELECT a AS id, if(is_core OR {borders}, cluster_id, 0) AS vote, sum({model}.weight) AS n
    FROM {name}_pairs JOIN {model} ON b = id GROUP BY ALL
),
{name} AS (
    SELECT id, coalesce(sum(n), 0)::BIGINT AS n_neighbors, coalesce(
        min(vote) FILTER (vote > 0 AND n >= {min_pts - 1}),
        min(vote) FILTER (vote > 0 AND {borders}),
        min(-1) FILTER (vote = 0 AND n >= {min_pts - 1}),
        0
    ) AS cluster_id
    FROM {probes} LEFT JOIN {name}_votes USING (id) GROUP BY id
)"""


def histogram_cte(table: str) -> str:
    """Build the ``histogram`` CTE with 16 buckets per ``dim``, from a table with ``dim`` and ``value`` columns."""
    return f"""
spans AS (SELECT dim, min(value)::DOUBLE AS least, max(value)::DOUBLE AS most FROM {table} GROUP BY dim),
edges AS (
    SELECT dim, bucket::INT AS bucket, bucket = 15 OR least = most AS is_last,
        least + bucket * ((most - least) / 16) AS lo,
        if(is_last, most, least + (bucket + 1) * ((most - least) / 16)) AS hi
    FROM spans, range(16) AS all_buckets(bucket) WHERE bucket = 0 OR least < most
),
histogram AS (
    SELECT edges.dim, bucket, lo, hi, count(*) FILTER (value >= lo AND (value < hi OR is_last)) AS n
    FROM edges JOIN {table} USING (dim) GROUP BY ALL
)"""


DBSCAN_MODEL_CTE = f"{POINTS_CTE}, {dbscan('model', 'points', 2, 5)}"

CLUSTERED_LINES_CTE = f"""{TFIDF_CTE}, {dbscan("line_model", "vector_sites", 0.0001, 3)},
clustered AS (SELECT vectors.*, cluster_id FROM vectors JOIN line_model USING (coords))"""
