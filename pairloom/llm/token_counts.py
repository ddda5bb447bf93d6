"""Token counting with a persistent cache to avoid re-encoding texts with the same tokenizer.

The cache is a Parquet directory, laid out as ``tokenizer=<version digest>/part=<id>``, that maps
the SHA-256 of a text to its token count. Each run atomically appends at most one partition and
never modifies existing ones, so failed and concurrent runs are safe.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    sha2,
    unhex,
)

from pairloom.llm.common.batches import slice_text_batches
from pairloom.llm.common.rows import text_or_empty
from pairloom.llm.common.scratch import scratch_tables
from pairloom.llm.common.shipping import broadcast_object
from pairloom.llm.common.skew import salted_join
from pairloom.llm.tokenization import SLICE_BYTES, Tokenizer
from pairloom.session import create_empty_df
from pairloom.sources.folders import exists, materialize, write_once

CACHE_SCHEMA = "digest BINARY, n_tokens BIGINT"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    Digests are looked up in the cache first. Texts are only rescanned on a cache miss, in which
    case the distinct uncached texts are encoded and added to the cache. Texts are deduplicated
    map-side before the shuffle.

    Normalisation never changes a count: null is treated as an empty string, with 0 bytes and 0
    tokens. Texts are not truncated. Null IDs and duplicate rows are preserved, other columns are
    ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/tokenizer={tokenizer.version}"
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "digest": unhex(sha2("text", 256)),
            "n_bytes": octet_length("text").cast("long"),
        }
    )
    with scratch_tables(spark, "token-digests") as store:
        doc_digests = store(
            texts.drop("text").withColumn("row", monotonically_increasing_id())
        )
        digest_counts = doc_digests.groupBy("digest").count()
        cache_lookup = store(
            digest_counts.join(
                _read_cache(spark, cache_path), "digest", "left"
            ).distinct()
        )
        token_counts = cache_lookup.filter(col("n_tokens").isNotNull()).select(
            "digest", "n_tokens"
        )
        cache_misses = store(
            cache_lookup.filter(col("n_tokens").isNull()).select("digest")
        )
        if not cache_misses.isEmpty():
            distinct_texts = texts.select("digest", "text").dropDuplicates(["digest"])
            partition_path = f"{cache_path}/part={uuid.uuid4().hex}"
            write_once(
                _compute_token_counts(
                    distinct_texts.join(cache_misses, "digest", "left_semi"), tokenizer
                ),
                partition_path,
            )
            token_counts = token_counts.union(_read_cache(spark, partition_path))
        docs_with_counts = salted_join(
            doc_digests, token_counts, ["digest"], "row", counts=cache_lookup
        )
        return materialize(
            docs_with_counts.select("doc_id", "n_bytes", "n_tokens"), "token-counts"
        )


def _read_cache(spark: SparkSession, path: str) -> DataFrame:
    if not exists(spark, path):
        return create_empty_df(spark, CACHE_SCHEMA)
    return (
        spark.read.schema(CACHE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def _compute_token_counts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    broadcast_tokenizer = broadcast_object(texts.sparkSession, tokenizer)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            _, offsets = broadcast_tokenizer.value.encode(batch["text"])
            n_tokens = np.diff(offsets).astype(np.int64)
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": n_tokens})

    return texts.mapInArrow(count_batch_tokens, CACHE_SCHEMA)
