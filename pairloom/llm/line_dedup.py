"""Line deduplication: remove sequences of lines that occur earlier in the corpus.

Only the digests of line windows are shuffled to find duplicates. Counts are pre-aggregated before
the shuffle, and a salted join spreads very frequent windows across tasks to limit skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    inline,
    lit,
    md5,
    size,
    split,
    struct,
    transform,
    unhex,
)

from pairloom.llm.common.expressions import (
    WHITESPACE,
    bind,
    indices,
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
from pairloom.llm.common.skew import salted_join
from pairloom.sources.folders import materialize


def dedup_lines(
    docs: DataFrame,
    window_size: int = 3,
    drop_emptied: bool = False,
    spans_as: str | None = None,
) -> DataFrame:
    """Remove duplicate windows of ``window_size`` consecutive lines, keeping the first occurrence.

    Lines are split on ``\\n`` and trimmed for comparison. Blank lines do not count towards a
    window and are removed only if they fall inside a removed one. Occurrences are ordered by
    ``doc_id``, then line number. Windows are identified by a 128-bit digest.

    Returns all rows and columns, with ``text`` and ``n_chars`` updated. If ``spans_as`` is given,
    the removed line spans are written to that column.

    Null texts and texts shorter than one window are unchanged. A text with every line removed
    becomes empty, and its row is dropped if ``drop_emptied`` is set. Texts of any length are
    processed in full. Null ids sort last, and different texts with the same id are ordered by
    hash. Rows with the same id and text are treated as one document and get the same result.
    Empty input yields empty output.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    joined, result_column = join_results_by_key(
        docs, _find_duplicate_spans(keyed_texts(docs), window_size)
    )
    spans = col(result_column)["spans"]
    deduped_text = array_join(without_spans(split(text_or_empty(), "\n"), spans), "\n")
    deduped = replace_edited_text(joined, spans.isNotNull(), deduped_text)
    if drop_emptied:
        deduped = deduped.filter(spans.isNull() | col("text").rlike(r"\S"))
    if spans_as:
        deduped = deduped.withColumn(spans_as, coalesce(spans, array()))
    return deduped.drop(result_column)


def _find_duplicate_spans(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the merged ``spans`` of duplicate windows for each document that has any."""
    position = struct("key", "start")
    with scratch_tables(texts.sparkSession, "line-windows") as store:
        windows = store(
            texts.select("key", inline(_line_windows(col("text"), window_size)))
        )
        duplicate_digests = store(
            windows.groupBy("digest")
            .agg(F.min(position).alias("first"), count("*").alias("count"))
            .filter(col("count") > 1)
        )
        duplicates = (
            salted_join(
                windows, duplicate_digests, ["digest"], "key", counts=duplicate_digests
            )
            .filter(position != col("first"))
            .groupBy("key")
            .agg(collect_set(span(col("start"), col("end"))).alias("spans"))
        )
        return materialize(
            duplicates.withColumn("spans", merge_spans(col("spans"))), "line-repeats"
        )


def _line_windows(text: Column, window_size: int) -> Column:
    """Return the ``digest``, ``start`` and ``end`` of each sliding window of non-blank lines."""

    def to_numbered_line(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"), btrim(line, lit(WHITESPACE)).alias("content")
        )

    def build_windows(lines: Column) -> Column:
        def build_window(start: Column) -> Column:
            content = concat_ws("\n", F.slice(lines, start + 1, window_size)["content"])
            return struct(
                unhex(md5(content)).alias("digest"),
                lines[start]["number"].alias("start"),
                (lines[start + window_size - 1]["number"] + 1).alias("end"),
            )

        return transform(indices(size(lines) - window_size + 1), build_window)

    lines = transform(split(text, "\n"), to_numbered_line)
    return bind(F.filter(lines, lambda line: line["content"] != ""), build_windows)
