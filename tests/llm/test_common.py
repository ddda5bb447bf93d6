from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit, sequence, spark_partition_id

from pairloom.llm.common.components import connected_components
from pairloom.llm.common.expressions import (
    total_span_length,
    merge_spans,
    without_spans,
)
from pairloom.llm.common.scratch import scratch_tables
from pairloom.llm.common.skew import salted_join
from pairloom.llm.common.words import Words
from tests.llm.corpus import (
    lower,
    collect_row_counts,
    get_shingles,
    find_connected_components,
    split_words,
)


@pytest.fixture
def uncoalesced(spark):
    """Return a session that never coalesces shuffle partitions, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉ \t\n\x0b\x1c\xa0", max_size=30), max_size=6),
    st.integers(1, 4),
)
def test_words_and_shingle_sets_match_reference(texts, width):
    words = Words.of(pa.array(texts, pa.string()))
    decoded_words = [
        bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)
    ]
    assert decoded_words == [
        word for text in texts for word in split_words(lower(text))
    ]
    shingles, bounds = words.shingle_sets(words.bounds[:-1], words.counts, width)
    hashed_sets = [set(shingles[a:b]) for a, b in zip(bounds, bounds[1:])]
    expected_sets = [get_shingles(text, width) for text in texts]
    assert list(bounds[1:] - bounds[:-1]) == [
        len(shingle_set) for shingle_set in expected_sets
    ]
    overlaps = [
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, expected_sets)
    ]
    assert overlaps[0] == overlaps[1]


def test_merged_spans_cover_the_same_positions(spark, rng):
    cases = [
        [
            (start, start + rng.randint(1, 6))
            for start in rng.choices(range(24), k=rng.randrange(7))
        ]
        for _ in range(200)
    ]
    schema = "n INT, spans ARRAY<STRUCT<start: INT, end: INT>>"
    spans_df = spark.createDataFrame(enumerate(cases), schema)
    merged_col = col("merged")
    result_df = spans_df.withColumn("merged", merge_spans(col("spans"))).select(
        "n",
        merged_col,
        total_span_length(merged_col),
        without_spans(sequence(lit(0), lit(29)), merged_col),
    )
    for n, merged_spans, total_length, uncovered in result_df.collect():
        covered = {pos for start, end in cases[n] for pos in range(start, end)}
        assert total_length == len(covered)
        assert uncovered == sorted(set(range(30)) - covered)
        assert all(
            prev.end < curr.start for prev, curr in zip(merged_spans, merged_spans[1:])
        )


def test_salted_join_splits_hot_key_and_matches_unsalted_join(uncoalesced):
    skewed_df = uncoalesced.range(12_000).withColumn("key", least("id", lit(2000)))
    lookup_df = uncoalesced.range(1000, 3000).selectExpr("id AS key", "'x' AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", how="left")
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert max(collect_row_counts(joined_df, spark_partition_id()).values()) < 6000


def test_components_of_paths_stars_and_random_graphs(uncoalesced, rng):
    shuffled_nodes = rng.sample(range(1000, 1600), 600)
    edges = [(n, n + 1) for n in range(-300, 300)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, n) for n in range(2000, 3000)]
    edges += [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(600)
    ]
    with scratch_tables(uncoalesced, "test") as materialize:
        edges_df = uncoalesced.createDataFrame(edges, "a BIGINT, b BIGINT").repartition(
            8
        )
        actual = collect_row_counts(connected_components(edges_df, materialize))
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == Counter(
        (node, root) for node, root in expected.items() if node != root
    )


def test_scratch_tables_delete_files_and_restore_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with scratch_tables(session, "test") as materialize:
        files = [
            Path(file.removeprefix("file:"))
            for file in materialize(session.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    changed_keys = {
        key
        for key, value in session.conf.getAll.items()
        if original_conf.get(key) != value
    }
    assert all(session.conf.get(key) == spark.conf.get(key) for key in changed_keys)
