import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece
import tokenizers

from pairloom.llm import tokenization
from pairloom.llm.token_counts import count_tokens
from pairloom.llm.tokenization import Tokenizer
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2003",
    ),
    *(
        "\u3000",
        "a",
        "the",
        "s",
        "'",
        "'s",
        "'ll",
        ".",
        ",",
        "!",
        "12",
        "é",
        "漢",
        "🙂",
        "<",
        "|",
    ),
    "<|endoftext|>",
]


def encode_texts(tokenizer, texts):
    token_ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def count_cached_rows(cache_dir):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(cache_dir).rglob("*.parquet")
    )


def test_chunked_encoding_matches_library_token_ids(
    tokenizer, library_ids, rng, monkeypatch
):
    monkeypatch.setattr(tokenization, "MAX_REMEMBERED_CHUNKS", 3000)
    for batch_size in (1, 3000, 0, 3000, 3000):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 16))
            for n in range(batch_size)
        ]
        assert encode_texts(tokenizer, texts) == [library_ids(text) for text in texts]


def test_other_tokenizer_types_delegate_to_their_libraries(rng):
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n)) for n in range(30)]
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    assert encode_texts(
        Tokenizer.named("piece_bpe_32k.model"), texts
    ) == sp_tokenizer.encode(texts)
    hf_tokenizer = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    expected = [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode_texts(Tokenizer.named("word_bpe_49k.json"), texts) == expected


def test_only_distinct_cache_misses_are_encoded_and_stored(
    spark, folder, tokenizer, library_ids, rng
):
    def assert_token_counts(rows):
        counts_df = count_tokens(
            with_conflicting_columns(make_documents_df(spark, rows)), tokenizer, folder
        )
        expected = (
            (doc_id, len((text or "").encode()), len(library_ids(text)))
            for doc_id, text in rows
        )
        assert collect_row_counts(counts_df) == Counter(expected)

    rows = [*((n, "a very common text") for n in range(600)), *make_edge_case_rows(rng)]
    distinct_count = len({text or "" for _, text in rows})
    assert_token_counts(rows)
    assert count_cached_rows(folder) == distinct_count
    assert_token_counts([*rows, (1, generate_text(rng, 9))])
    assert count_cached_rows(folder) == distinct_count + 1
    cache_files = set(Path(folder).rglob("*"))
    assert_token_counts(rows[:5])
    assert set(Path(folder).rglob("*")) == cache_files


def test_token_counts_are_cached_per_tokenizer(spark, folder, tokenizer):
    docs_df = make_documents_df(spark, [(1, "1234567890")])
    other_tokenizer = Tokenizer.named("piece_bpe_32k.model")
    counts = [
        count_tokens(docs_df, tok, folder).first().n_tokens
        for tok in (tokenizer, other_tokenizer)
    ]
    assert counts == [
        len(encode_texts(tok, ["1234567890"])[0])
        for tok in (tokenizer, other_tokenizer)
    ]
    assert counts[0] != counts[1]
