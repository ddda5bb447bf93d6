"""Predefined queries that apply each corpus operator to a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id,
url, html) and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from pairloom.llm.common.expressions import total_span_length
from pairloom.llm.decontamination import find_contamination
from pairloom.llm.html_text import extract_text
from pairloom.llm.jaccard_join import find_near_duplicates
from pairloom.llm.language_model import score_documents, train_language_model
from pairloom.llm.line_dedup import dedup_lines
from pairloom.llm.packing import split_into_chunks, pack
from pairloom.llm.quality import QualityRules
from pairloom.llm.substring_dedup import dedup_substrings
from pairloom.llm.token_counts import count_tokens
from pairloom.llm.tokenization import Tokenizer
from pairloom.llm.url_filter import classify_urls, create_rule_table
from pairloom.sources.folders import new_work_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# Each URL rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on about 6/7 of the corpus and return every document's log10 probability."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages from each document and report the removed spans."""
    deduped = dedup_substrings(
        read_table(spark, data_dir, "documents"), spans_as="removed_spans"
    )
    return deduped.select(
        "doc_id",
        (size("removed_spans") > 0).alias("has_repeats"),
        total_span_length(col("removed_spans")).alias("n_removed_bytes"),
        "removed_spans",
        "text",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages and summarize matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows from each document and count the removed lines."""
    deduped = dedup_lines(read_table(spark, data_dir, "documents"), spans_as="removed")
    return deduped.select(
        "doc_id", total_span_length(col("removed")).alias("n_removed_lines"), "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its longest match in ``URL_RULES``. Unmatched pages are allowed."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality measures, pass/fail status and violated rules."""
    evaluated = QualityRules().judge(read_table(spark, data_dir, "documents"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *measures, "base_failed", "kept", "failed_rules")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text as newline-separated lines."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over ``TOKEN_LIMIT``.

    Without a ``cache_dir`` the cache starts empty. Pass the same one again to reuse the counts.
    """
    docs = read_table(spark, data_dir, "documents")
    tokenizer = Tokenizer.named(TOKENIZER_FILE)
    counts = count_tokens(
        docs, tokenizer, cache_dir or new_work_folder(spark, "token-cache")
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's placement in a 2,048-token sequence."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents, replacing each chunk's token ids with their CRC32 checksum."""
    chunks = split_into_chunks(docs, Tokenizer.named(TOKENIZER_FILE))
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
