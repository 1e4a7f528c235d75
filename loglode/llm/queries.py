"""Predefined reports over a ``Corpus`` directory, with reference DuckDB SQL for some of them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.llm.contamination.decontaminate import contamination
from loglode.llm.conversations.prefix_trie import prefix_trie
from loglode.llm.conversations.prefixes import Graft
from loglode.llm.corpus import (
    MIX_SETTINGS,
    TOXICITY_THRESHOLD,
    Corpus,
    is_held_out,
    pack_for_training,
)
from loglode.llm.mixing import plan_mix
from loglode.llm.phrases.collocations import mine_collocations
from loglode.llm.repeats.byte_dedup import remove_repeated_bytes
from loglode.llm.repeats.word_dedup import remove_repeated_words
from loglode.llm.secret_scan import SECRET_PATTERNS, SecretScanner, scan_secrets
from loglode.llm.similarity.jaccard_join import near_duplicate_classes
from loglode.llm.similarity.simhash import simhash_components
from loglode.llm.similarity.top_k import exact_top_k, is_valid_vector
from loglode.llm.toxicity.scoring import score_toxicity
from loglode.llm.toxicity.training import train_toxicity


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and a contamination flag.

    ``near_spans`` and ``near_items`` give the spans and items of proximity matches, where benchmark words appear
    close together in any order.
    """
    corpus = Corpus(spark, data_dir)
    items_sha256 = F.sha2(
        F.array_join(F.sort_array(F.col("items").cast("array<string>")), ","), 256
    )
    contamination_df = contamination(corpus.documents(), corpus.read("benchmark"))
    n_items = F.size("items").cast("long").alias("n_items")
    exact_match_cols = [
        "n_words",
        "n_hit",
        n_items,
        items_sha256.alias("items_sha256"),
        "contaminated",
    ]
    near_spans = F.expr(
        "array_join(transform(near_spans, span -> span.start || ':' || span.stop), ',') AS near_spans"
    )
    near_items = F.array_join(F.col("near_items").cast("array<string>"), ",").alias(
        "near_items"
    )
    return contamination_df.select("doc_id", *exact_match_cols, near_spans, near_items)


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents),
worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0),
windows AS (
    SELECT row, is_item, id, width, start, array_to_string(words[start : start + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM worded, widths
          WHERE NOT is_item OR width = least(len(words), 13))),
hits AS (
    SELECT row, count(DISTINCT place) AS n_hit, list(DISTINCT item::VARCHAR) FILTER (item IS NOT NULL) AS items
    FROM (SELECT d.row, i.id AS item, unnest(range(d.start, d.start + d.width)) AS place
          FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item)
    GROUP BY row),
tiles AS (
    SELECT DISTINCT id AS item, list_distinct(words[start : start + 12]) AS wanted
    FROM (SELECT *, unnest(list_append(range(1, len(words) - 11, 13), len(words) - 12)) AS start
          FROM worded WHERE is_item AND len(words) >= 13)),
stretches AS (
    SELECT row, item, wanted, start, words[start + 1 : start + 16] AS part,
           list_max(list_transform(wanted, lambda word: list_position(part, word))) AS length
    FROM (SELECT *, unnest(range(len(words))) AS start FROM worded JOIN tiles ON list_has_all(words, wanted)
          WHERE NOT is_item)),
near_words AS (
    SELECT row, item, place, place - dense_rank() OVER (PARTITION BY row ORDER BY place) AS run
    FROM (SELECT *, unnest(range(start, start + length)) AS place FROM stretches
          WHERE list_has_all(part, wanted) AND NOT list_has_all(part[2 : length], wanted))),
near AS (
    SELECT row, string_agg(start || ':' || stop, ',' ORDER BY start) AS spans, flatten(list(items)) AS sources
    FROM (SELECT row, min(place) AS start, max(place) + 1 AS stop, list(item) AS items
          FROM near_words GROUP BY row, run)
    GROUP BY row)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated, coalesce(spans, '') AS near_spans,
       coalesce(array_to_string(list_sort(list_distinct(sources)), ','), '') AS near_items
FROM worded LEFT JOIN hits USING (row) LEFT JOIN near USING (row) WHERE NOT is_item
"""


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 400-byte substrings that occur more than once in the corpus."""
    deduped_df = remove_repeated_bytes(Corpus(spark, data_dir).documents(), length=400)
    summary_exprs = [
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    ]
    return deduped_df.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for every 50th embedding, quantizing values to 1/256."""
    valid_df = (
        Corpus(spark, data_dir)
        .read("embeddings")
        .where(is_valid_vector(F.col("embedding")))
    )
    vectors_df = valid_df.selectExpr(
        "vec_id", "transform(embedding, x -> floor(256 * double(x))) AS vector"
    )
    return exact_top_k(
        vectors_df.where("vec_id % 50 = 0"), vectors_df, k=5, skip_own_id=True
    )


BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, at a word 5-gram Jaccard threshold of 0.8."""
    return near_duplicate_classes(Corpus(spark, data_dir).documents())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences of 2,048 token ids and read them back from their binary shards."""
    return pack_for_training(Corpus(spark, data_dir).documents())


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and digest of known secret pattern matches, plus the spans of all its findings.

    A known pattern's span covers the full match, so the span of an assignment starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(
        Corpus(spark, data_dir).documents(), SecretScanner(whole_matches=True)
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_findings(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 50-word passages that also occur in a document with a lower id."""
    deduped_df = remove_repeated_words(Corpus(spark, data_dir).documents(), length=50)
    normalized_text = F.trim(
        F.regexp_replace(
            "text", r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*", " "
        )
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT row, doc_id, place, word, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM (SELECT row, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
marked AS (
    SELECT row, place, word,
           bool_or((first_id < doc_id) IS TRUE) OVER (PARTITION BY row ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM windows LEFT JOIN (SELECT passage, min(doc_id) AS first_id FROM windows GROUP BY passage) USING (passage))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN marked USING (row) GROUP BY row, doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix with source weights cycling through 1, 2, 3."""
    return plan_mix(Corpus(spark, data_dir).documents(), MIX_SETTINGS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on all labels except the held-out set."""
    corpus = Corpus(spark, data_dir)
    scored_df = score_toxicity(
        corpus.documents(), train_toxicity(corpus.documents(), corpus.training_labels())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words per language, with the counts used to score them."""
    collocations_df = mine_collocations(Corpus(spark, data_dir).documents())
    return collocations_df.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    )


COLLOCATIONS_SQL = r"""
WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
frequent AS MATERIALIZED (
    SELECT lang, words[start : start + width - 1] AS part, count(*) AS a
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM pieces, range(1, 5) widths(width))
    GROUP BY ALL HAVING a >= 30),
holders AS (
    SELECT lang, part[first : last] AS part, max(a) AS longer
    FROM frequent, range(1, 5) firsts(first), range(1, 5) lasts(last)
    WHERE first < last AND last <= len(part) AND last - first + 1 < len(part) GROUP BY 1, 2),
cuts AS (
    SELECT whole.lang, array_to_string(whole.part, ' ') AS phrase, whole.a, head.a AS l, rest.a AS r,
           (2000000 * whole.a::HUGEINT // (head.a + rest.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(part))) AS k FROM frequent LEFT JOIN holders USING (lang, part)
          WHERE 100 * coalesce(longer, 0) < 80 * a) whole
    JOIN frequent head ON head.lang = whole.lang AND head.part = whole.part[: k]
    JOIN frequent rest ON rest.lang = whole.lang AND rest.part = whole.part[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang) QUALIFY rank <= 2000
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 3."""
    components_df = simhash_components(Corpus(spark, data_dir).documents())
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conversation trie, taking up to five leading turns from the first conversation in each 100-id block."""
    graft = Graft(
        base=F.expr("conv_id - conv_id % 100"),
        head=F.expr("crc32(string(conv_id)) % 6"),
    )
    return prefix_trie(Corpus(spark, data_dir).read("conversations"), graft).drop(
        "turn_ref"
    )


# CRC-32 is computed bitwise: 3988292384 is the reversed polynomial, and 4294967295 the initial value and final XOR.
CONVERSATION_TRIE_SQL = """
WITH original AS MATERIALIZED (
    SELECT conv_id, list(said ORDER BY turn NULLS FIRST, said) AS turns,
           flatten([[(ascii(digit)::BIGINT >> place) & 1 FOR place IN range(8)]
                    FOR digit IN string_split(conv_id::VARCHAR, '')]) AS bits
    FROM (SELECT *, {role: coalesce(role, ''), text: coalesce(text, '')} AS said FROM conversations)
    WHERE conv_id IS NOT NULL GROUP BY conv_id),
heads AS (
    SELECT conv_id, turns, xor(4294967295, list_reduce(
        [4294967295] || bits, lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384))) % 6 AS h
    FROM original),
rebuilt AS (
    SELECT own.conv_id, list_concat(coalesce(base.turns[: h], []), own.turns[h + 1 :]) AS turns
    FROM heads own LEFT JOIN original base ON base.conv_id = own.conv_id - own.conv_id % 100),
nodes AS MATERIALIZED (
    SELECT turns[: depth] AS path, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (depth = len(turns)) AS ends
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM rebuilt) GROUP BY 1, 2),
children AS (SELECT path[: depth - 1] AS path, count(*) AS n_children FROM nodes WHERE depth > 0 GROUP BY 1),
subtrees AS (
    SELECT path[: above] AS path, count_if(n_children IS NULL)::BIGINT AS n_leaves,
           sum((n_convs - 1) * coalesce(length(path[-1].text), 0))::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS above FROM nodes LEFT JOIN children USING (path)) GROUP BY 1)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, coalesce(n_children, 0) AS n_children,
       n_leaves, saved_tokens, sha256(coalesce(node.ends, '')) AS ends_sha256
FROM nodes node JOIN subtrees USING (path) LEFT JOIN children USING (path)
LEFT JOIN nodes parent ON parent.depth = node.depth - 1 AND parent.path = node.path[: node.depth - 1]
"""
