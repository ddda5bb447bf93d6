import re
from collections import Counter
from itertools import batched, combinations, product
from pathlib import Path

import numpy as np
import pytest

from pairloom.llm.common import scratch
from pairloom.llm.common.rows import keyed_texts
from pairloom.llm.substring_dedup import Banding, dedup_substrings
from pairloom.llm.substring_dedup.paragraphs import find_duplicate_paragraphs
from pairloom.llm.substring_dedup.passages import find_duplicate_passages
from pairloom.sources.folders import write_new
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    sort_distinct_rows,
    is_similar,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    get_shingles,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)


def find_short_line_windows(lines):
    """Yield the minimal index ranges of short lines with 50+ words that start or end at each line."""
    word_counts = [len(split_words(line)) for _, line in lines]
    for start, step in product(range(len(lines)), (1, -1)):
        i, total_words = start, 0
        while (
            0 <= i < len(lines)
            and lines[i][0] == lines[start][0]
            and word_counts[i] < 50
        ):
            if (
                word_counts[start]
                and (total_words := total_words + word_counts[i]) >= 50
            ):
                yield range(min(start, i), max(start, i) + 1)
                break
            i += step


def reference_substring_dedup(rows):
    lines = [
        (row, line)
        for row in sort_distinct_rows(rows)
        for line in (row[1] or "").splitlines(True)
    ]
    long_lines = [
        (n, line) for n, (_, line) in enumerate(lines) if len(split_words(line)) >= 50
    ]
    shingles = {n: get_shingles(line, 5) for n, line in long_lines}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b], 80)
    ]
    canonical_index = find_connected_components(shingles, edges)
    windows = [*find_short_line_windows(lines), *(range(n, n + 1) for n in shingles)]
    windows = {
        window: get_shingles("".join(lines[n][1] for n in window), 5)
        for window in windows
    }
    for a, b in product(windows, windows):
        if (
            a.stop <= b.start
            and len(a) + len(b) > 2
            and is_similar(windows[a], windows[b], 80)
        ):
            canonical_index |= dict.fromkeys(b, a.start)
    deduplicated_texts = {row: row[1] and "" for row in rows}
    for n, (row, line) in enumerate(lines):
        deduplicated_texts[row] += line if canonical_index.get(n, n) == n else ""
    return Counter((row[0], deduplicated_texts[row]) for row in rows)


def test_paragraph_clusters_match_all_pairs_reference(spark, rng):
    paragraphs = [generate_text(rng, 49)] * 3 + [generate_text(rng, 50)] * 300
    for _ in range(6):
        original = edited = generate_text(rng, rng.randint(55, 140))
        paragraphs += [
            apply_random_edits(rng, original, rng.randrange(6)) for _ in range(25)
        ]
        paragraphs += [edited := apply_random_edits(rng, edited, 2) for _ in range(12)]
    rng.shuffle(paragraphs)
    texts = [
        "\nshort line\n".join(paragraphs[i : i + 3])
        for i in range(0, len(paragraphs), 3)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(rng)]
    result_df = dedup_substrings(
        make_documents_df(spark, rows), recall=0.99999, anchor_words=None
    )
    assert collect_row_counts(result_df) == reference_substring_dedup(rows)


def test_removes_near_duplicate_short_lines_regardless_of_context(spark, rng):
    def wrap_words(words, width):
        return "".join(" ".join(line) + "\n" for line in batched(words, width))

    def make_filler():
        return wrap_words(generate_text(rng, 20 * rng.randrange(4)).split(), 20)

    words = generate_text(rng, 60).split()
    near_duplicate = [*words[:30], "changed", *words[31:]]
    contexts = [(make_filler(), make_filler()) for _ in range(4)]
    texts = [
        wrap_words(words, 20),
        *(
            prefix + wrap_words(near_duplicate, 20) + suffix
            for prefix, suffix in contexts
        ),
    ]
    texts += [
        " ".join(near_duplicate),
        wrap_words(generate_text(rng, 120).split(), 1),
        "la la\n" * 30,
    ]
    for width in (3, 9, 28):
        edited = wrap_words(generate_text(rng, 110).split(), width).replace(
            "\n", "\n\n", 2
        )
        texts += [f"{edited}{make_filler()}{apply_random_edits(rng, edited, 2)}"]
        texts += [
            make_filler() + (edited := apply_random_edits(rng, edited, 2))
            for _ in range(5)
        ]
    rows = list(enumerate(texts))
    actual = collect_row_counts(
        dedup_substrings(
            make_documents_df(spark, rows), recall=0.99999, anchor_words=None
        )
    )
    deduplicated_texts = [text for _, text in sorted(actual)]
    assert deduplicated_texts[:8] == [
        texts[0],
        *(prefix + suffix for prefix, suffix in contexts),
        "",
        *texts[6:8],
    ]
    assert actual == reference_substring_dedup(rows)


def test_paragraph_matching_does_not_materialize_texts(spark, rng, monkeypatch):
    bytes_written = []

    def write_and_record_size(df, path):
        written_df = write_new(df, path)
        files = (Path(file.removeprefix("file:")) for file in written_df.inputFiles())
        bytes_written.append(sum(file.stat().st_size for file in files))
        return written_df

    monkeypatch.setattr(scratch, "write_new", write_and_record_size)
    # Use random synthetic words so that the texts compress poorly.
    texts = [rng.randbytes(20_000).hex(" ", 5) for _ in range(40)]
    rows = [*enumerate(texts), *[(99, f"café\nchanged {texts[0]}")] * 2]
    duplicates_df = find_duplicate_paragraphs(
        keyed_texts(make_documents_df(spark, rows)), 50, 5, 0.8, 0.999
    )
    assert {(row.key.rank, row.start) for row in duplicates_df.collect()} == {(99, 6)}
    assert 0 < sum(bytes_written) < sum(map(len, texts)) / 2


def test_keeps_only_first_occurrence_of_embedded_passages(spark, rng):
    passages = [generate_text(rng, length) for length in range(50, 90)]
    short_passage = generate_text(rng, 35)
    contexts = [
        (generate_text(rng, rng.randrange(1, 200, 4)), generate_text(rng, 101))
        for _ in range(3 * 40)
    ]
    rows = [
        (n, f"{prefix} {passages[n % 40]} {suffix} {short_passage}")
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    repeated_passage = generate_text(rng, 60)
    rows.append(
        (
            500,
            f"{repeated_passage} {generate_text(rng, 101)} {repeated_passage.replace(' the ', '\nThe ')}",
        )
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows + (edge_case_rows := make_edge_case_rows(rng)))
    )
    result_df = dedup_substrings(docs_df, spans_as="cut")
    assert result_df.columns == [*docs_df.columns, "cut"]
    result_rows = result_df.collect()
    unchanged = Counter((row.doc_id, row.text) for row in result_rows if not row.cut)
    assert unchanged == Counter(rows[:40] + edge_case_rows)

    deduplicated_texts = {row.doc_id: row.text for row in result_rows}
    for n, (prefix, suffix) in list(enumerate(contexts))[40:]:
        assert deduplicated_texts[n] == f"{prefix}  {suffix} {short_passage}"
    assert (
        deduplicated_texts[500].startswith(repeated_passage)
        and len(split_words(deduplicated_texts[500])) == 60 + 101
    )


def test_duplicate_passages_cover_exactly_the_repeated_windows(spark, rng):
    source_words = generate_text(rng, 400).split()

    def sample_excerpt():
        start = rng.randrange(len(source_words))
        return " ".join(
            [
                *source_words[start : start + rng.randint(30, 90)],
                generate_text(rng, rng.randrange(3)),
            ]
        )

    texts = [
        " ".join(sample_excerpt() for _ in range(rng.randint(1, 4))) for _ in range(60)
    ]
    texts += ["la " * 120, f"{generate_text(rng, 7)} " * 20]
    duplicates_df = find_duplicate_passages(
        keyed_texts(make_documents_df(spark, list(enumerate(texts)))), 50, 36
    )
    actual = {
        (row.key.rank, offset)
        for row in duplicates_df.collect()
        for offset in range(row.start, row.end)
    }
    seen, expected = set(), set()
    for n, text in enumerate(texts):
        words = list(re.finditer(rb"\S+", text.encode()))
        for window in (words[i : i + 50] for i in range(len(words) - 49)):
            if (ngram := tuple(word[0] for word in window)) in seen:
                expected.update(
                    (n, offset) for offset in range(window[0].start(), window[-1].end())
                )
            seen.add(ngram)
    assert (len(expected - actual), len(actual - expected)) == (0, 0)


@pytest.mark.parametrize("shared", [50, 80])
def test_lsh_collision_rate_matches_predicted_recall(shared):
    banding = Banding.tuned(0.8, 0.999)
    num_pairs = 3000
    set_size = (100 + shared) // 2
    unions = np.random.default_rng(0).integers(-(2**63), 2**63, (num_pairs, 100))
    left_buckets, right_buckets = (
        banding.buckets(
            hashes.ravel(), set_size * np.arange(num_pairs + 1)
        ).values.to_numpy()
        for hashes in (unions[:, :set_size], unions[:, -set_size:])
    )
    collision_rate = (
        (left_buckets == right_buckets).reshape(num_pairs, -1).any(axis=1).mean()
    )
    expected = banding.recall(shared / 100)
    assert banding.recall(0.8) >= 0.999
    assert collision_rate == pytest.approx(
        expected, abs=4 * np.sqrt(expected * (1 - expected) / num_pairs)
    )
