import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from pairloom.llm.packing import assemble_sequences, best_fit, split_into_chunks, pack
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def count_gapless_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def pack_and_count_sequences(spark, lengths, **options):
    chunks_df = spark.createDataFrame(
        [(n, "mine") for n in lengths], "length BIGINT, item STRING"
    )
    packed_rows = pack(chunks_df, **options).collect()
    assert sorted(row.length for row in packed_rows if row.item == "mine") == sorted(
        lengths
    )
    return count_gapless_sequences(packed_rows, options["capacity"])


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit([5, 7, 3, 4, 2, 1], 10) == ([0, 1, 1, 0, 4, 0], [0, 0, 7, 5, 0, 9])


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer, library_ids, rng
):
    texts = [generate_text(rng, rng.randrange(60)) for _ in range(200)] + [
        " a" * n for n in (63, 64, 127)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(rng)]
    chunks_df = split_into_chunks(
        with_conflicting_columns(make_documents_df(spark, rows)), tokenizer, capacity=64
    )
    packed_df = pack(chunks_df, capacity=64, group_size=1000)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert count_gapless_sequences(packed_rows, 64) == len(sequences)

    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*library_ids(text), 0]
        chunk_ends = range(len(token_ids), 0, -64)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *chunk_ends], chunk_ends)):
            expected[doc_id, chunk_index, start, *token_ids[start:end]] += 1
    actual = Counter()
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        token_ids = np.frombuffer(sequence.ids, "<u4")[
            row.offset : row.offset + row.length
        ]
        actual[row.doc_id, row.piece, row.start, *token_ids.tolist()] += 1
    assert actual == expected


def test_packing_across_many_groups_is_near_optimal(spark, rng):
    lengths = [min(2048, math.ceil(rng.lognormvariate(6, 1))) for _ in range(20_000)]
    num_sequences = pack_and_count_sequences(
        spark, lengths, capacity=2048, group_size=1000
    )
    assert num_sequences < 1.003 * sum(lengths) / 2048


def test_underfilled_bins_are_merged_across_groups(spark):
    assert pack_and_count_sequences(spark, [1] * 300, capacity=2048, group_size=16) == 1


def test_packing_terminates_when_no_bin_can_be_filled(spark):
    assert pack_and_count_sequences(spark, [6] * 100, capacity=10, group_size=8) == 100


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_and_count_sequences(spark, [3, 11], capacity=10)
