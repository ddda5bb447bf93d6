"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, including any extra ones. Null and empty texts are
dropped by the first stage and pass unchanged through the next three; the last packs them as a
single separator. Empty input produces empty output. See the operators' docstrings for details.
"""

from pyspark.sql import DataFrame, SparkSession

from pairloom.llm.decontamination import decontaminate
from pairloom.llm.jaccard_join import drop_near_duplicates
from pairloom.llm.line_dedup import dedup_lines
from pairloom.llm.quality import QualityRules
from pairloom.llm.queries import packing_manifest, read_table
from pairloom.sources.folders import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return QualityRules().filter(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate three-line spans and drop documents that become empty as a result."""
    return dedup_lines(docs, drop_emptied=True)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (0.8 Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from those with little overlap."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each in the shared work directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
