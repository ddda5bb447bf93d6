"""Score documents with a trained model."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from pairloom.llm.common.batches import (
    counts_to_offsets,
    list_array,
    slice_text_batches,
)
from pairloom.llm.common.rows import text_or_empty
from pairloom.llm.common.scratch import scratch_tables
from pairloom.llm.common.shipping import broadcast_object
from pairloom.llm.common.skew import salted_join
from pairloom.llm.language_model.training import LanguageModel
from pairloom.llm.language_model.vocabulary import Tokens
from pairloom.sources.folders import materialize


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the text, including its end token. ``base_score``
    is a baseline from an add-one smoothed unigram model of the same training tokens. ``n_known``
    counts the tokens seen in training. Frequent words are looked up in the broadcast vocabulary,
    so only rare words are joined with the counts table.

    Null or empty text is scored as a single end token. Texts are never truncated. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input yields empty output.
    """
    vocabulary = model.vocabulary
    log_total = math.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
    with scratch_tables(docs.sparkSession, "scores") as store:
        partial_scores = store(
            _compute_partial_scores(docs, model).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        rare_words = partial_scores.select("row", explode("rare_words").alias("word"))
        rare_sums = (
            salted_join(rare_words, model.counts, ["word"], "row")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(col("count") + 1)).alias("rare_sum"),
            )
        )
        log_counts = col("listed_sum") + zeroifnull("rare_sum")
        scores = partial_scores.withColumn(
            "n_listed", col("n_tokens") - size("rare_words")
        )
        scores = scores.join(rare_sums, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_listed") + zeroifnull("n_rare")).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("unit_sum")).alias("score"),
        )
        return materialize(scores, "document-scores")


def _compute_partial_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """For each text, sum log10(P(unit) / unit mass) over all tokens, sum log10(count + 1) over
    tokens in the broadcast vocabulary, and collect the hashes of the remaining tokens.
    """
    broadcast_model = broadcast_object(
        docs.sparkSession, (model.vocabulary, model.network)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            vocabulary, network = broadcast_model.value
            tokens = Tokens.of(batch["text"])
            units, counts = vocabulary.look_up(tokens)
            unit_scores = network.log10_probabilities(
                units[tokens.codes], tokens.position
            )
            unit_scores -= np.log10(vocabulary.unit_mass[units])[tokens.codes]
            is_rare = (counts == 0)[tokens.codes]
            rare_offsets = counts_to_offsets(
                np.bincount(tokens.text[is_rare], minlength=len(batch))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.bincount(tokens.text),
                    "unit_sum": np.bincount(tokens.text, unit_scores),
                    "listed_sum": np.bincount(
                        tokens.text, np.log10(counts + 1)[tokens.codes]
                    ),
                    "rare_words": list_array(
                        tokens.hashes[tokens.codes[is_rare]], rare_offsets
                    ),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        score_batches,
        "doc_id BIGINT, n_tokens BIGINT, unit_sum DOUBLE, listed_sum DOUBLE,"
        " rare_words ARRAY<BIGINT>",
    )
