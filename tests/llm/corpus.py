"""Synthetic documents and shared pure-Python reference implementations for the corpus tests."""

import re
import string
from collections import Counter

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key Found row count salt digest size spans words node start end at item placed best judged"
    " kept n_words n_tokens component_id contaminated length offset host verdict"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text, width):
    words = split_words(lower(text))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def is_similar(left, right, threshold_pct):
    return bool(left and right) and 100 * len(left & right) >= threshold_pct * len(
        left | right
    )


def find_connected_components(nodes, edges):
    """Map each node to its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def generate_text(rng, n_words):
    """Generate random words mixed with real stop words. Separate texts share no long n-grams."""
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if n % 4 == 3
            else "".join(rng.choices("abcdéfgh", k=7))
        )
        for n in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    """Return the text with random words replaced, deleted or inserted."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [generate_text(rng, 1)] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_edge_case_rows(rng, first_id=10_000):
    """Build rows with null, empty, blank, non-ASCII and very long texts, null IDs and duplicates."""
    texts = [
        None,
        "",
        " \t\n\r\x0b\f",
        "\n",
        "x",
        "ÀB àb Ab\xa0c 漢字 🙂\x00",
        generate_text(rng, 60_000),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (-first_id, "\n".join(generate_text(rng, 60) for _ in range(4)))
    return [
        *rows,
        (None, None),
        (None, generate_text(rng, 30)),
        (None, generate_text(rng, 30)),
        duplicate_row,
        duplicate_row,
    ]


def table(rows, schema=DOCUMENT_SCHEMA):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents_df(spark, rows, column_names=DOCUMENT_SCHEMA.names):
    """Build a multi-partition DataFrame from (id, text) rows."""
    return spark.createDataFrame(table(rows)).toDF(*column_names).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_row_counts(df, *columns):
    """Collect the given columns (all by default) as a multiset of row tuples."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_distinct_rows(rows):
    """Deduplicate rows and sort them by ID, nulls last."""
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
