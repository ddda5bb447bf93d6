"""Join operator results back to their documents, regardless of the documents' other columns.

Operators work on a projection of keys and texts to avoid collisions with the caller's column
names. Results are joined back by key as a single struct column with a unique name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

KEY_TYPE = "STRUCT<rank: BIGINT, text_hash: BIGINT>"
_NULL_ID_RANK = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def row_key() -> Column:
    """Build a key that sorts by ``doc_id``, nulls last, and is equal only for duplicate rows.

    Identical texts with different IDs get different keys, as do different texts with null IDs,
    so neither case creates a hot key.
    """
    rank = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_RANK))
    return struct(rank.alias("rank"), xxhash64(text_or_empty()).alias("text_hash"))


def keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select each row's ``key``, non-null ``text`` and any extra columns."""
    return docs.select(
        row_key().alias("key"), text_or_empty().alias("text"), *extra_columns
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name that is not in ``df``, ignoring the case of existing columns."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results_by_key(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left-join ``results`` on ``key`` as a struct; return the DataFrame and the struct's name."""
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    fields = [name for name in results.columns if name != "key"]
    result_structs = results.select(
        col("key").alias(key_col), struct(*fields).alias(result_col)
    )
    # Results grow with the corpus, so never broadcast them, even when they are small.
    return (
        docs.withColumn(key_col, row_key())
        .join(result_structs.hint("merge"), key_col, "left")
        .drop(key_col),
        result_col,
    )


def replace_edited_text(
    docs: DataFrame, is_edited: Column, new_text: Column
) -> DataFrame:
    """Replace ``text`` where ``is_edited`` is true, updating ``n_chars`` if that column exists."""
    docs = docs.withColumn("text", when(is_edited, new_text).otherwise(col("text")))
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", when(is_edited, length).otherwise(col("n_chars")))
