import re
from collections import Counter, defaultdict

import pytest

from pairloom.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    decontaminate,
    find_contamination,
)
from tests.llm.corpus import (
    make_documents_df,
    lower,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items, ["item_id", "text"])


def split_normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def reference_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, split_normalized_words(text)) for item_id, text in items
    ):
        for start in range(max(len(words) - 12, min(len(words), 1))):
            ngram_index[words[start : start + 13]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, words in (
        (doc_id, split_normalized_words(text)) for doc_id, text in rows
    ):
        hit_positions, item_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[words[start : start + length]]
        item_ids_csv = ",".join(sorted(map(str, item_ids - {None})))
        yield doc_id, len(words), len(hit_positions), item_ids_csv, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("max_bytes", [MAX_BROADCAST_BYTES, 20_000])
def test_contamination_matches_reference_with_single_or_multiple_blocks(
    spark, rng, max_bytes
):
    texts = [generate_text(rng, n) for n in (1, 2, 5, 12, 13, 14, 30, 40, 40)]
    items = [*enumerate(texts, 5), (100, texts[6]), (5, texts[0])]
    items += [(None, "É_x1"), (1, None), (2, "?")]

    def sample_excerpt():
        words = rng.choice([*texts, "É-X1", "é x1"]).split()
        excerpt = words[rng.choice([0, 0, 3]) : rng.randint(1, 45)]
        return rng.choice([" ", ",\n", "_"]).join(
            map(rng.choice([str, str, str.title]), excerpt)
        )

    texts_with_excerpts = [
        f"{generate_text(rng, rng.randrange(150))} {sample_excerpt()} {sample_excerpt()}"
        for _ in range(200)
    ]
    rows = [*enumerate(texts_with_excerpts), *make_edge_case_rows(rng)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    benchmark_df = with_conflicting_columns(make_benchmark_df(spark, items))
    result_df = find_contamination(
        docs_df, benchmark_df, max_broadcast_bytes=max_bytes
    ).selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
    )
    assert collect_row_counts(result_df) == Counter(
        reference_contamination(rows, items)
    )


def test_drops_documents_at_five_percent_overlap_and_removes_spans_below_threshold(
    spark, rng
):
    item = generate_text(rng, 13)
    prefix = generate_text(rng, 100)
    suffix = generate_text(rng, 147)
    rows = [(1, f"{prefix} {item} {suffix}"), (2, f"- {prefix}: {item}!\nOne {suffix}")]
    rows += [(3, prefix), (4, None)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    cleaned_df = decontaminate(docs_df, make_benchmark_df(spark, [(1, item)]))
    assert cleaned_df.columns == docs_df.columns
    expected = [
        (2, f"- {prefix}: One {suffix}", "mine"),
        (3, prefix, "mine"),
        (4, None, "mine"),
    ]
    assert collect_row_counts(cleaned_df, "doc_id", "text", "contaminated") == Counter(
        expected
    )


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert result_df.drop("text").collect() == [(1, 2, [], 0, [], False)]
