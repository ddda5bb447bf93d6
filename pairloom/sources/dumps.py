"""Lossless dumps of a topic as JSON Lines, for tools that cannot read Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    instr,
    json_array_length,
    length,
    lit,
    raise_error,
    rtrim,
    when,
)

from pairloom.operators.records import JSON_WRITE_OPTIONS, decode_records, split_records


def dump(df: DataFrame, path: str) -> None:
    """Write JSON Lines to a new folder, with base64 binary values and microsecond timestamps."""
    df.write.options(**JSON_WRITE_OPTIONS).json(path)


def restore(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Load a dump, one row per line.

    If a line is not exactly one object matching ``schema``, the query fails with the file path,
    error and line content. Use :func:`find_invalid_lines` to list all such lines.
    """
    error_message = concat_ws(
        ": ", lit("a line does not fit the schema"), "file", "error", "payload"
    )
    is_valid = when(col("error").isNull(), True).otherwise(raise_error(error_message))
    return _read_decoded_lines(spark, path, schema).filter(is_valid).select("record.*")


def find_invalid_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Return each line that :func:`restore` would reject, with its file path and error."""
    return split_records(_read_decoded_lines(spark, path, schema))[1]


def _read_decoded_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"), col("value").alias("payload")
    )
    # The decoder ignores text after the first JSON value, which could hide a second record.
    line = rtrim("payload")
    is_single_object = (instr(line, "}") == length(line)) | (
        line.endswith("}")
        & (json_array_length(concat(lit("["), line, lit(",0]"))) == 2)
    )
    error = coalesce("error", when(is_single_object, None).otherwise("trailing_text"))
    return decode_records(lines_df, schema).withColumn("error", error)
