"""Shared storage utilities: work folders, atomic writes and pinned settings.

Output is written to a hidden staging folder and then renamed into place, so readers never see
partial output. This requires a file system with atomic directory renames, such as HDFS, a
POSIX mount or an object store with a hierarchical namespace. No data is ever overwritten.
"""

import json
import posixpath
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, url_decode, url_encode
from pyspark.sql.types import StringType, StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the names in ``folder`` that start with ``prefix``. Empty if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name for name in names if name.startswith(prefix)]


def _staging_path(folder: str) -> str:
    return f"{folder}/_staging-{uuid.uuid4().hex}"


def _commit_staged_path(spark: SparkSession, staging_path: str, path: str) -> None:
    fs, target_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, staging_path)[1], target_path
    ):
        raise OSError(
            f"could not move {staging_path} to {path}; is another job writing there?"
        )


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder that ``spark.checkpoint.dir`` names."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        root = _local_mode_root()
    return f"{root}/pairloom/{name}-{uuid.uuid4().hex}"


@cache
def _local_mode_root() -> str:
    return tempfile.mkdtemp(prefix="pairloom-")


@contextmanager
def temporary_work_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a temporary work folder on shared storage and delete it when the context exits."""
    folder = new_work_folder(spark, name)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _get_string_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    return [
        name for name in columns if isinstance(rows.schema[name].dataType, StringType)
    ]


def _write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    # URL-encode string partition values, since not every file system preserves Unicode in paths.
    encoded_cols = {
        name: url_encode(name) for name in _get_string_columns(rows, partition_by)
    }
    rows.withColumns(encoded_cols).write.partitionBy(*partition_by).parquet(path)


def unescape_partitions(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """URL-decode string partition columns after a read, replacing nulls with empty strings."""
    string_cols = _get_string_columns(rows, partition_by)
    return rows.withColumns(
        {name: coalesce(url_decode(name), lit("")) for name in string_cols}
    )


def write_new(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet to a path that must not exist yet, and read them back."""
    _write_parquet(rows, path, partition_by)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return unescape_partitions(stored_df, partition_by).select(*rows.columns)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing to a shared work folder and reading it back."""
    return write_new(rows, new_work_folder(rows.sparkSession, name))


def write_once(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Atomically write ``rows`` as Parquet. Skip an existing ``path`` so retries are idempotent."""
    if not exists(rows.sparkSession, path):
        with staged_folder(rows.sparkSession, path) as staging_path:
            _write_parquet(rows, staging_path, partition_by)


@contextmanager
def staged_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` if the context exits without error."""
    staging_path = _staging_path(posixpath.dirname(path))
    yield staging_path
    _commit_staged_path(spark, staging_path, path)


def write_partitions_once(
    rows: DataFrame, partition_col: str, root: str, name: str
) -> None:
    """Write each ``<root>/<partition_col>=<value>/<name>`` like :func:`write_once`, in one pass."""
    spark = rows.sparkSession
    staging_path = _staging_path(root)
    _write_parquet(rows, staging_path, [partition_col])
    for partition in child_names(spark, staging_path, f"{partition_col}="):
        if not exists(spark, f"{root}/{partition}/{name}"):
            _commit_staged_path(
                spark, f"{staging_path}/{partition}", f"{root}/{partition}/{name}"
            )
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    fs.delete(hadoop_path, True)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream a Parquet file, or the files in a folder as they arrive."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        # The file source accepts a single file only when its path is a glob pattern.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{name}}}")
    return spark.readStream.schema(schema).options(**options).parquet(path)


def pin_settings(spark: SparkSession, folder: str, **settings: object) -> str:
    """Persist ``settings`` on the first use of ``folder`` and reject different settings later.

    Returns an ID that is stable for the lifetime of the folder.
    """
    path = f"{folder}/_settings.json"
    if not exists(spark, path):
        write_text(
            spark, path, json.dumps({"id": uuid.uuid4().hex, "settings": settings})
        )
    metadata = json.loads(read_text(spark, path))
    if metadata["settings"] != settings:
        raise ValueError(
            f"{folder} was written with {metadata['settings']}, not with {settings}"
        )
    return metadata["id"]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    staging_path = _staging_path(posixpath.dirname(path))
    _create_file(spark, staging_path, text, replace=False)
    _commit_staged_path(spark, staging_path, path)


def write_hint_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file non-atomically. Readers must tolerate partial writes."""
    _create_file(spark, path, text, replace=True)


def _create_file(spark: SparkSession, path: str, text: str, replace: bool) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, replace)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
