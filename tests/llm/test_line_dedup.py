from collections import Counter

from pyspark.sql.functions import lit

from pairloom.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    sort_distinct_rows,
    make_edge_case_rows,
    collect_row_counts,
    with_conflicting_columns,
)


def reference_line_dedup(rows):
    seen_windows, results = set(), {}
    for doc_id, text in sort_distinct_rows(rows):
        lines = (text or "").split("\n")
        stripped_lines = [
            (n, line.strip(" \t\r\x0b\f")) for n, line in enumerate(lines)
        ]
        stripped_lines = [(n, line) for n, line in stripped_lines if line]
        removed_indices = set()
        for start in range(len(stripped_lines) - 2):
            line_indices, window = zip(*stripped_lines[start : start + 3])
            if window in seen_windows:
                removed_indices.update(range(line_indices[0], line_indices[-1] + 1))
            seen_windows.add(window)
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        results[doc_id, text] = deduped_text if removed_indices else text
    return Counter((doc_id, results[doc_id, text]) for doc_id, text in rows)


def test_dedup_lines_matches_reference(spark, rng):
    lines = [*"abcdefgé", " a", "b\r", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(300)]
    texts += [f"{n}\nvery\ncommon\nfooter" for n in range(700)]
    texts.append("\n".join(str(n % 15_000) for n in range(40_000)))
    rows = [*zip(rng.sample(range(5000), len(texts)), texts), *make_edge_case_rows(rng)]
    assert collect_row_counts(
        dedup_lines(make_documents_df(spark, rows))
    ) == reference_line_dedup(rows)


def test_merges_overlapping_windows_and_preserves_other_columns(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\n\nc\nd\ny"),
        (3, "a\nb\nc\n"),
        (4, "a\nb"),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "n_chars", lit(-1)
    )
    result_df = dedup_lines(docs_df, drop_emptied=True, spans_as="cut")
    assert result_df.columns == [*docs_df.columns, "cut"]
    result_rows = result_df.collect()
    assert {row.doc_id: (row.text, row.n_chars, row.cut) for row in result_rows} == {
        1: ("a\nb\nc\nd", -1, []),
        2: ("x\ny", 3, [(1, 6)]),
        4: ("a\nb", -1, []),
        5: ("", -1, []),
    }
    assert {row[name] for row in result_rows for name in CONFLICTING_COLUMNS} == {
        "mine"
    }
