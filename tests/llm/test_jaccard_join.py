from collections import Counter
from itertools import combinations

import pytest

from pairloom.llm.common.linking import BucketLinker
from pairloom.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    is_similar,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    get_shingles,
    find_connected_components,
    with_conflicting_columns,
)


def reference_jaccard_components(rows, width, threshold_pct):
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    sets_with_id = [entry for entry in shingle_sets if entry[0] is not None]
    pairs = combinations(sets_with_id, 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if is_similar(left, right, threshold_pct)
    ]
    component_ids = find_connected_components(
        {doc_id for doc_id, _ in sets_with_id}, edges
    )
    return Counter(
        (doc_id, len(shingles), component_ids.get(doc_id))
        for doc_id, shingles in shingle_sets
    )


def near_copies(rng):
    """Generate near-duplicate clusters, cumulative edit chains, boilerplate and short texts."""
    footer = generate_text(rng, 25)
    texts = ["a b", "A  b", "a b c", "a b c d", "b a"]
    for _ in range(8):
        base_text = edited_text = f"{generate_text(rng, rng.randint(10, 120))} {footer}"
        texts += [
            apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(25)
        ]
        texts += [
            edited_text := apply_random_edits(rng, edited_text, 2) for _ in range(15)
        ]
    return texts


def small_alphabet(rng):
    """Generate texts in which every shingle is frequent, so many documents share a bucket."""
    return [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 10))) for _ in range(300)
    ]


@pytest.mark.parametrize(
    ("build", "width", "percent"), [(near_copies, 4, 85), (small_alphabet, 1, 75)]
)
def test_components_match_all_pairs_reference(spark, rng, build, width, percent):
    texts = build(rng)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [*make_edge_case_rows(rng), (None, texts[9]), (rows[0][0], texts[-1])]
    result_df = find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows)), width, percent / 100
    )
    assert collect_row_counts(result_df) == reference_jaccard_components(
        rows, width, percent
    )


def test_keeps_lowest_id_per_cluster_with_inclusive_threshold(spark, rng):
    words_a = generate_text(rng, 103).split()
    words_b = generate_text(rng, 103).split()
    words_by_id = {5: words_a, 3: words_a[:88], 8: words_b, 9: words_b[:87]}
    rows = [(doc_id, " ".join(words)) for doc_id, words in words_by_id.items()]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*rows, rows[2], (1, None), (2, ""), (None, rows[0][1])]
        )
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_row_counts(deduped_df) == collect_row_counts(
        docs_df.distinct().filter("doc_id IS DISTINCT FROM 5")
    )


def test_comparison_count_is_linear_for_large_cluster(spark, rng, monkeypatch):
    comparison_counts = []
    original_verify = BucketLinker._verified

    def count_and_verify(linker, pairs):
        comparison_counts.append(pairs.count())
        return original_verify(linker, pairs)

    monkeypatch.setattr(BucketLinker, "_verified", count_and_verify)
    base_text = generate_text(rng, 150)
    rows = [(n, apply_random_edits(rng, base_text, 2)) for n in range(1500)]
    assert collect_row_counts(
        find_near_duplicates(make_documents_df(spark, rows)), "component_id"
    ) == {(0,): 1500}
    assert sum(comparison_counts) < 10 * len(rows)
