"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = [
    "row",
    "id",
    "value",
    "original",
    "spans",
    "count",
    "fingerprint",
    "length",
    "removed",
    "score",
    "a.b",
]


def random_text(seed, n_words):
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def edited(text, *positions, word="changed"):
    return " ".join(
        word if position in positions else original
        for position, original in enumerate(text.split(" "))
    )


def documents(spark, texts):
    """Build a documents DataFrame from (doc_id, text) tuples or from texts, using their zero-based index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)
    )


def with_clashing_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def edge_case_rows():
    """Return rows with null and duplicate IDs, null and blank texts, and a very long single-line text."""
    duplicate_text = random_text("twice", 120)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\n"),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, random_text("one", 70)),
        (5, random_text("another", 70)),
        (6, random_text("long", 60_000)),
        (None, random_text("nameless", 70)),
        (None, None),
    ]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def find_component_labels(n_nodes, edges):
    """Label each node in range(n_nodes) with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels
