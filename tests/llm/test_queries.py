"""Tests for the built-in queries and corpus pipeline on sample, synthetic and empty inputs."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pairloom.llm import queries, query_sql
from pairloom.sources.folders import materialize
from tests.helpers import to_multiset, run_sql, prefetch_test_results
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    table,
    with_conflicting_columns,
)

ROW_PRESERVING_QUERIES = {
    queries.language_model_scores: "documents",
    queries.benchmark_contamination: "documents",
    queries.near_duplicate_components: "documents",
    queries.deduplicated_lines: "documents",
    queries.deduplicated_substrings: "documents",
    queries.quality_verdicts: "documents",
    queries.token_counts: "documents",
    queries.page_texts: "pages",
    queries.url_verdicts: "pages",
}
REFERENCE_SQL = {
    queries.benchmark_contamination: query_sql.BENCHMARK_CONTAMINATION_SQL,
    queries.near_duplicate_components: query_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
    queries.url_verdicts: query_sql.URL_VERDICTS_SQL,
}


def write_corpus(folder, doc_rows, benchmark_rows):
    pages_schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
    )
    pq.write_table(table(doc_rows), f"{folder}/documents.parquet")
    pq.write_table(
        table(benchmark_rows).rename_columns(["item_id", "text"]),
        f"{folder}/benchmark.parquet",
    )
    pq.write_table(pages_schema.empty_table(), f"{folder}/pages.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def on_samples(spark, request, sample_dir):
    yield from prefetch_test_results(
        request, lambda query: query(spark, sample_dir).toArrow()
    )


@pytest.fixture(scope="module")
def on_nothing(spark, request, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [])
    yield from prefetch_test_results(
        request, lambda query: query(spark, data_dir).toArrow()
    )


@pytest.mark.parametrize("query", ROW_PRESERVING_QUERIES)
def test_query_preserves_rows_and_matches_reference_sql(
    on_samples, request, sample_dir, query
):
    result = on_samples[request.node.name].result()
    input_ids = run_sql(sample_dir, f"SELECT #1 FROM {ROW_PRESERVING_QUERIES[query]}")
    assert to_multiset(result.select([0])) == to_multiset(input_ids)
    if query in REFERENCE_SQL:
        expected = run_sql(sample_dir, REFERENCE_SQL[query])
        assert result.schema.names == expected.schema.names
        assert result.schema.types == expected.schema.types
        assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize(
    "query", [corpus_pipeline.run, *ROW_PRESERVING_QUERIES, queries.packed_pieces]
)
def test_empty_input_returns_no_rows(on_nothing, request, query):
    assert on_nothing[request.node.name].result().num_rows == 0


@pytest.mark.parametrize("query", [queries.language_model_scores])
def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    on_samples, request, query
):
    scores = on_samples[request.node.name].result().to_pandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    held_out_totals = scores[scores.held_out].sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.1


def test_pipeline_applies_every_stage(spark, tmp_path, library_ids, rng):
    benchmark_text = generate_text(rng, 30)
    base_text = generate_text(rng, 300)
    extra_text = generate_text(rng, 40)
    lines = "\n".join(generate_text(rng, 12) for _ in range(3))
    expected_texts = {1: base_text, 2: lines, 3: extra_text}
    rows = [
        (1, base_text),
        (2, lines),
        (3, f"{lines}\n{extra_text}"),
        (4, "short"),
        (5, None),
        (6, lines),
    ]
    rows += [
        (7, base_text),
        (8, apply_random_edits(rng, base_text, 2)),
        (9, f"{generate_text(rng, 50)} {benchmark_text}"),
    ]
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, [(1, benchmark_text)])
    )
    token_ids_by_doc = {
        doc_id: np.array([*library_ids(text), 0], "<u4")
        for doc_id, text in expected_texts.items()
    }
    expected = Counter(
        (doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in token_ids_by_doc.items()
    )
    assert collect_row_counts(packed_df, "doc_id", "length", "ids_crc32") == expected


def test_pipeline_drops_near_duplicates_at_80_percent_5gram_similarity(spark, rng):
    # Truncating a 104-word text to 85, 84 and 83 words retains 81, 80 and 79 of its 100 shingles.
    texts = [generate_text(rng, 104).split() for _ in range(3)]
    variants = [words[:length] for words, length in zip(texts, (85, 84, 83))]
    # Replacing 2 of 84 words gives a Jaccard similarity of 0.78 on 5-grams but 0.82 on 4-grams.
    texts.append(generate_text(rng, 84).split())
    variants.append(
        ["other" if i in (20, 60) else word for i, word in enumerate(texts[-1])]
    )
    docs_df = make_documents_df(spark, list(enumerate(map(" ".join, texts + variants))))
    deduplicated_df = corpus_pipeline.remove_near_duplicates(spark, docs_df, "")
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 2, 3, 6, 7]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(
    spark, tmp_path, rng, name, stage
):
    rows = make_edge_case_rows(rng)
    docs_df = materialize(
        with_conflicting_columns(make_documents_df(spark, rows)), "odd"
    )
    result_df = stage(
        spark,
        docs_df,
        write_corpus(tmp_path, [], [(None, None), (1, generate_text(rng, 20))]),
    )
    if name == "packing":
        assert collect_row_counts(
            result_df.where("piece = 0"), "doc_id"
        ) == collect_row_counts(docs_df, "doc_id")
        return
    expected = {
        "quality_rules": [row for row in rows if len(row[1] or "") > 100],
        "near_duplicates": set(rows),
    }
    assert result_df.columns == docs_df.columns
    assert collect_row_counts(result_df, "doc_id", "text") == Counter(
        expected.get(name, rows)
    )
