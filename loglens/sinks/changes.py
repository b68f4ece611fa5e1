"""A table of current rows by key, kept as changes of micro-batches and a snapshot now and then.

``<folder>/batch_id=<n>`` holds the rows that micro-batch ``n`` changed, and
``<folder>/_snapshots/batch_id=<n>`` all current rows after it.  Readers take the last snapshot and the changes
since, so what they read does not grow with the running time.  A micro-batch that runs again after a failure
replaces its own output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOTS = "_snapshots"
SNAPSHOT_EVERY = 50


def batch_folder(sink: str, batch_id: int) -> str:
    sep = "" if sink.endswith("/") else "/"
    return f"{sink}{sep}batch_id={batch_id}"


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(sink, batch_id))


def _finished(spark: SparkSession, folder: str) -> list[str]:
    """Names of outputs that match ``folder``, a path or pattern, and were written to the end."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    marker = hadoop.Path(f"{folder}/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return [status.getPath().getParent().getName() for status in found or []]


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds an output that was written to the end."""
    return bool(_finished(spark, folder))


def current_rows(spark: SparkSession, sink: str, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    """The latest row of every key, up to batch ``upto`` if given, with the ``batch_id`` that wrote it."""
    root = sink.rstrip("/")
    snapshots = [int(name.split("=")[1]) for name in _finished(spark, f"{root}/{SNAPSHOTS}/batch_id=*")]
    last = max((n for n in snapshots if upto is None or n <= upto), default=None)
    following = 0 if last is None else last + 1
    changes = []
    while (upto is None or following <= upto) and is_finished(spark, batch_folder(root, following)):
        changes.append(batch_folder(root, following))
        following += 1
    parts = []
    if last is not None:
        parts.append(spark.read.parquet(batch_folder(f"{root}/{SNAPSHOTS}", last)))
    if changes:
        changed = spark.read.option("basePath", root).parquet(*changes)
        parts.append(changed.withColumn("batch_id", F.col("batch_id").cast("long")))
    if not parts:
        raise FileNotFoundError(f"no finished micro-batch in {sink}")
    written = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    others = [c for c in written.columns if c not in keys]
    latest = written.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("_latest"))
    return latest.select(*keys, *[F.col("_latest")[c].alias(c) for c in others])


def write_changes(df: DataFrame, sink: str, batch_id: int, keys: Sequence[str], snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Write the rows that a micro-batch changed, one for each key, and a snapshot after every ``snapshot_every`` batches."""
    write_batch(df, sink, batch_id)
    if (batch_id + 1) % snapshot_every == 0:
        rows = current_rows(df.sparkSession, sink, keys, batch_id)
        write_batch(rows, f"{sink.rstrip('/')}/{SNAPSHOTS}", batch_id)
