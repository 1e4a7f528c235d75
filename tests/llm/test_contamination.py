import pytest
from pyspark.sql import functions as F

from loglode.llm.contamination.decontaminate import contamination, decontaminate
from loglode.llm.contamination.phrase_index import PhraseIndex, tokenize_words
from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_documents, random_text
from tests.support import assert_same_rows, collect_sorted_rows, table

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = random_text(30, "question")
BENCHMARK = [
    (10, QUESTION),
    (10, QUESTION),
    (2, QUESTION),
    (3, "Über-Größe zählt"),
    (4, None),
    (5, "?!"),
    (None, "no id"),
]


def test_hits_match_brute_force_on_edge_cases(spark, both_plans):
    words = QUESTION.split()
    rows = [
        (1, ", ".join(words[3:16]).upper()),
        (2, " ".join(words[3:15])),
        (3, " ".join([*words[:14], "gap", *words[14:]])),
        (4, "ÜBER größe zählt, über größe zählt"),
        (5, "NO_ID no id id"),
        (6, "zählt"),
        *edge_case_documents(QUESTION),
    ]
    result_df = contamination(
        documents(spark, rows), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    expected = list(brute_force.contamination(rows, BENCHMARK, 13))
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "items").collect(), expected
    )
    assert [row[2] for row in expected[:6]] == [13, 0, 30, 3, 4, 0]


def test_drops_documents_with_at_least_five_percent_contamination(spark):
    rows = [
        (1, f"{QUESTION} {random_text(570, 1)}"),
        (2, f"{QUESTION} {random_text(571, 2)}"),
        *edge_case_documents(QUESTION),
    ]
    docs_df = documents(spark, rows)
    clean_df = decontaminate(docs_df, table(spark, BENCHMARK, BENCHMARK_SCHEMA))
    assert clean_df.schema == docs_df.schema
    assert [row[0] for row in collect_sorted_rows(clean_df, "doc_id")] == [
        None,
        2,
        900,
        901,
        902,
        903,
        903,
        904,
        905,
    ]
    assert (
        "Python" not in (plan := clean_df._jdf.queryExecution().toString())
        and "Arrow" not in plan
    )


@pytest.mark.parametrize(
    "rows, items",
    [([], BENCHMARK), ([(1, "a b")], [])],
    ids=["no documents", "no items"],
)
def test_empty_tables(spark, rows, items):
    result_df = contamination(
        documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_hit", "contaminated") == [
        (doc_id, 0, False) for doc_id, _ in rows
    ]


def test_persisted_index_supports_phrase_and_proximity_queries(spark, tmp_path):
    rows = [(doc_id, random_text(150, doc_id, vocabulary=7)) for doc_id in range(6)]
    query_rows = list(
        enumerate(["w1 w2 w3", "w4 w4", "w5", "w0 w6 w0 w1", "w1 unseen"])
    )
    docs_df = documents(spark, rows)
    assert PhraseIndex.build(docs_df, str(tmp_path / "index")).postings.count() == 900
    index = PhraseIndex.load(docs_df, str(tmp_path / "index"))
    queries_df = table(spark, query_rows, "query_id long, text string").select(
        "query_id", tokenize_words(F.col("text")).alias("words")
    )

    candidate_spans = [
        ((doc_id, query_id, start, stop), text.split()[start:stop], query.split())
        for doc_id, text in rows
        for query_id, query in query_rows
        for start in range(150)
        for stop in range(start + 1, min(start + 5, 150) + 1)
    ]
    expected_phrase_matches = [
        span for span, words, query in candidate_spans if words == query
    ]
    expected_proximity_matches = [
        span
        for span, words, query in candidate_spans
        if set(words) >= set(query)
        and not set(words[1:]) >= set(query)
        and not set(words[:-1]) >= set(query)
    ]
    assert (
        collect_sorted_rows(index.phrase_matches(queries_df).drop("doc"))
        == expected_phrase_matches
    )
    assert (
        collect_sorted_rows(index.proximity_matches(queries_df, within=5).drop("doc"))
        == expected_proximity_matches
    )


def test_merges_spans_and_reports_reworded_items_as_near_matches(spark):
    words = QUESTION.split()
    reworded = " ".join([*words[6:13], "and", "also", *words[5::-1]])
    rows = [
        (1, f"{random_text(50, 1)} {QUESTION} {QUESTION} x {QUESTION}"),
        (2, f"a b {reworded} c"),
        (3, random_text(9, 3)),
    ]
    result_df = contamination(
        documents(spark, rows), documents(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "spans", "items", "n_near", "near_spans", "near_items"
    ) == [
        (1, [(50, 110), (111, 141)], [2, 10], 90, [(50, 110), (111, 141)], [2, 10]),
        (2, [], [], 15, [(2, 17)], [2, 10]),
        (3, [], [], 0, [], []),
    ]


def test_long_document_matching_many_items_at_every_position(spark):
    items = [(item_id, f"item{item_id} {'0 ' * 13}") for item_id in range(20)]
    result_df = contamination(
        documents(spark, [(1, "0 " * 250_000)]), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(result_df, "n_hit", "spans", "items") == [
        (250_000, [(0, 250_000)], list(range(20)))
    ]
