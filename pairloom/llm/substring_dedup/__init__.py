"""Substring deduplication: remove long spans of text that occur earlier in the corpus.

Paragraphs are matched with MinHash LSH banding, which also detects near-duplicates. A passage
copied into the middle of another paragraph leaves the two paragraphs dissimilar overall, so
sliding windows are also matched by their minimum hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    length,
    substring,
    transform,
)

from pairloom.llm.common.expressions import bind, complement_spans, merge_spans, span
from pairloom.llm.common.rows import (
    keyed_texts,
    text_or_empty,
    join_results_by_key,
    replace_edited_text,
)
from pairloom.llm.substring_dedup.paragraphs import Banding, find_duplicate_paragraphs
from pairloom.llm.substring_dedup.passages import find_duplicate_passages
from pairloom.sources.folders import materialize

__all__ = ["Banding", "dedup_substrings"]


def dedup_substrings(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    recall: float = 0.999,
    anchor_words: int | None = 36,
    spans_as: str | None = None,
) -> DataFrame:
    """Remove duplicate paragraphs and passages, keeping the first occurrence of each.

    A paragraph is a line of at least ``min_words`` words. Two paragraphs match if the Jaccard
    similarity of their word shingles is at least ``min_similarity``. LSH banding finds pairs at
    that threshold with probability ``recall``, and more similar pairs with higher probability.
    Each candidate pair is verified, and the first paragraph of each connected component is kept.

    Adjacent shorter lines are grouped into units: the shortest sequences of lines that start or
    end at each line and contain at least ``min_words`` words. If a unit matches a non-overlapping
    unit or paragraph at the same threshold, the later of the two is removed.

    Exact duplicate passages of at least ``min_words`` words are always found, regardless of
    position, and are removed from their first word to their last. Shorter duplicates are ignored.
    ``anchor_words`` affects only the cost of this search; pass ``None`` to disable the search.

    Matching ignores ASCII case and whitespace differences. Occurrences are ordered by ``doc_id``,
    then position. Returns all rows and columns, with ``text`` and ``n_chars`` updated. If
    ``spans_as`` is given, the removed byte spans are written to that column.

    Null, empty and short texts are unchanged, and texts of any length are processed in full. Null
    ids sort last. Different texts that share an id (including null) are ordered by hash for
    paragraph matching and are not matched against each other for passages. Rows with the same id
    and text are treated as one document and get the same result. Empty input yields empty output.
    """
    if min(min_words, shingle_words) < 1 or not 0 <= (anchor_words or 0) <= min_words:
        raise ValueError("lengths must be positive, and anchor_words at most min_words")
    texts = keyed_texts(docs)
    duplicates = find_duplicate_paragraphs(
        texts, min_words, shingle_words, min_similarity, recall
    )
    if anchor_words:
        duplicates = duplicates.unionByName(
            find_duplicate_passages(texts, min_words, anchor_words)
        )
    spans_by_doc = duplicates.groupBy("key").agg(
        merge_spans(collect_set(span(col("start"), col("end")))).alias("spans")
    )
    joined, result_column = join_results_by_key(
        docs, materialize(spans_by_doc, "repeated-spans")
    )
    spans = col(result_column)["spans"]
    deduped = replace_edited_text(
        joined, spans.isNotNull(), _without_bytes(text_or_empty(), spans)
    )
    if spans_as:
        deduped = deduped.withColumn(spans_as, coalesce(spans, array()))
    return deduped.drop(result_column)


def _without_bytes(text: Column, spans: Column) -> Column:
    def remove_spans(data: Column) -> Column:
        def extract_span(bounds: Column) -> Column:
            return substring(
                data, bounds["start"] + 1, bounds["end"] - bounds["start"]
            ).cast("string")

        return concat_ws(
            "", transform(complement_spans(spans, length(data)), extract_span)
        )

    return bind(text.cast("binary"), remove_spans)
