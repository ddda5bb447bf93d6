"""Benchmark decontamination: find and remove benchmark passages from a corpus.

The benchmark's word windows (n-grams) are broadcast as hash tables and probed at every document
position during the scan. Hash matches are verified against the actual words, and only hits are
shuffled. A benchmark that is too large for one broadcast is matched one block at a time.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so
matching ignores punctuation and spacing. An item shorter than the window size produces one window,
and an item without words produces none. An item with a null id still matches but is omitted from
``item_ids``. Duplicate items count once.
"""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    transform,
    xxhash64,
)

from pairloom.llm.common.expressions import (
    ascii_lower,
    bind,
    total_span_length,
    indices,
    find_all_matches,
    merge_spans,
    span,
    without_spans,
)
from pairloom.llm.common.rows import (
    keyed_texts,
    text_or_empty,
    join_results_by_key,
    replace_edited_text,
)
from pairloom.llm.common.scratch import scratch_tables
from pairloom.sources.folders import materialize

WINDOW = 13
CONTAMINATED_PERCENT = 5
MAX_BROADCAST_BYTES = 128 * 2**20

# Every non-alphanumeric ASCII character is a word separator.
_WORD = r"[a-zA-Z0-9\P{ASCII}]+"
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
_BYTES_PER_ROW = 96
_BYTES_PER_ELEMENT = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    percent: int = CONTAMINATED_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id`` and ``text`` rows.

    Adds or replaces these columns:

    - ``n_words``: the document's word count.
    - ``spans``: the word spans covered by matching benchmark windows.
    - ``n_hit``: the number of words in those spans.
    - ``item_ids``: the ids of the matching items, as sorted strings.
    - ``contaminated``: true if there are hits and they cover at least ``percent``% of the words.

    Null and empty texts have no words and are not contaminated. Texts are never truncated. The
    result depends only on the text, so null ids and duplicate rows do not affect it. An empty
    benchmark matches nothing, and empty ``docs`` returns an empty DataFrame.
    """
    hits = _hits_by_document(docs, benchmark, window, percent, max_broadcast_bytes)
    n_words = regexp_count(text_or_empty(), lit(_WORD)).cast("long")
    joined, hit_column = join_results_by_key(docs.withColumn("n_words", n_words), hits)
    defaults = {
        "spans": array(),
        "n_hit": 0,
        "item_ids": array(),
        "contaminated": False,
    }
    results = {
        name: coalesce(col(hit_column)[name], lit(default))
        for name, default in defaults.items()
    }
    return joined.withColumns(results).drop(hit_column)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    percent: int = CONTAMINATED_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination` and remove matched spans from the rest.

    Each matched word is removed along with its trailing separators. Only ``text`` and ``n_chars``
    change. Documents without hits, including those with null text, are returned unchanged.
    A ``percent`` of 0 drops every document with a hit, and a value above 100 drops none.
    """
    hits = _hits_by_document(docs, benchmark, window, percent, max_broadcast_bytes)
    joined, hit_column = join_results_by_key(
        docs, hits.select("key", "spans", "contaminated")
    )
    hit = col(hit_column)
    prefix = regexp_extract(text_or_empty(), f"^{_SEPARATORS}", 0)
    words = without_spans(
        find_all_matches(text_or_empty(), _WORD + _SEPARATORS), hit["spans"]
    )
    filtered = joined.filter(hit.isNull() | ~hit["contaminated"])
    return replace_edited_text(
        filtered, hit.isNotNull(), concat_ws("", prefix, words)
    ).drop(hit_column)


def _hits_by_document(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    percent: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    with scratch_tables(docs.sparkSession, "benchmark-windows") as store:
        windows = store(_benchmark_windows(benchmark, window))
        min_length = windows.agg(F.min("length")).first()[0] or window
        hits = [
            store(_find_window_matches(keyed_texts(docs), block, min_length))
            for block in _split_for_broadcast(windows, max_broadcast_bytes)
        ]
        by_document = (
            reduce(DataFrame.union, hits)
            .groupBy("key", "n_words")
            .agg(
                collect_set("span").alias("spans"),
                collect_set("item_ids").alias("item_ids"),
            )
            .withColumn("item_ids", sort_array(array_distinct(flatten("item_ids"))))
            .withColumn("spans", merge_spans(col("spans")))
            .withColumn("n_hit", total_span_length(col("spans")))
            .withColumn("contaminated", 100 * col("n_hit") >= percent * col("n_words"))
        )
        return materialize(by_document.drop("n_words"), "benchmark-hits")


def _tokenize_words(text: Column) -> Column:
    return find_all_matches(ascii_lower(text), _WORD)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct word ``window`` with its ``item_ids``, ``length`` and ``hash``."""

    def build_windows(words: Column) -> Column:
        count = greatest(size(words) - window + 1, least(size(words), lit(1)))
        return transform(
            indices(count), lambda start: F.slice(words, start + 1, window)
        )

    return (
        benchmark.select(
            "item_id",
            explode(bind(_tokenize_words(text_or_empty()), build_windows)).alias(
                "window"
            ),
        )
        .groupBy("window")
        .agg(sort_array(collect_set(col("item_id").cast("string"))).alias("item_ids"))
        .withColumns(
            {"length": size("window"), "hash": xxhash64(_hash_words(col("window")))}
        )
    )


def _split_for_broadcast(windows: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Hash-partition the windows into blocks of at most roughly ``max_bytes`` each."""
    strings = concat("window", "item_ids")
    row_bytes = octet_length(concat_ws("", strings)) + _BYTES_PER_ELEMENT * size(
        strings
    )
    total_bytes = windows.agg(F.sum(row_bytes + _BYTES_PER_ROW)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / max_bytes)
    return (
        windows.filter(pmod("hash", lit(n_blocks)) == block)
        for block in range(n_blocks)
    )


def _find_window_matches(
    texts: DataFrame, windows: DataFrame, min_length: int
) -> DataFrame:
    """Return one row per occurrence of a window in a text.

    Each position is looked up once by the hash of its first ``min_length`` words. This gives the
    lengths of the windows with that prefix, so full hashes are computed only for those lengths.
    """
    prefix_hash = xxhash64(_hash_words(F.slice("window", 1, min_length)))
    lengths = windows.select(prefix_hash.alias("opening"), "length").distinct()
    start = col("at")
    return (
        texts.select("key", _tokenize_words(col("text")).alias("words"))
        .withColumn("hashes", _hash_words(col("words")))
        .withColumn("at", explode(indices(size("hashes") - min_length + 1)))
        .withColumn("opening", xxhash64(F.slice("hashes", start + 1, min_length)))
        .join(broadcast(lengths), "opening")
        .withColumn("hash", xxhash64(F.slice("hashes", start + 1, col("length"))))
        .join(broadcast(windows), ["hash", "length"])
        .filter(F.slice("words", start + 1, col("length")) == col("window"))
        .select(
            "key",
            size("words").cast("long").alias("n_words"),
            span(start, start + col("length")).alias("span"),
            "item_ids",
        )
    )
