"""Small synthetic corpora for the tests."""

import random

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc row size score count digest spans words number group copies priority draw matches node".split()


def random_text(num_words, seed, vocabulary=5000):
    """Generate random words, so that texts with different seeds have no passage in common."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text, num_edits, seed):
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents(shared_text):
    """Return null, empty, blank, duplicate-id, duplicate and very long rows, several containing ``shared_text``."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (None, None),
        (None, shared_text),
        (903, random_text(70, 903)),
        (903, random_text(70, 903)),
        (904, random_text(60, 904)),
        (904, f"é😀 {shared_text}\r\n"),
        (905, f"{random_text(60_000, 905)}\n{shared_text}"),
    ]


def documents(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    """Create a repartitioned DataFrame with extra columns whose names could collide with an operator's own."""
    extra_columns = [f"map('a', 1) AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return (
        table(spark, rows, schema)
        .repartition(partitions)
        .selectExpr("*", *extra_columns)
    )
