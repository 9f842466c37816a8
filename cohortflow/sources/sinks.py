"""Where jobs store their tables, and how.

Jobs store results as Parquet under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path. Only a local
session without that setting (development, tests) gets a fresh folder of its
own. Writes replace what they own: a whole table, or with
``replace_partitions`` only the partitions present in the data.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir``. When it is unset and Spark runs in
    local mode, a new folder is made once per application and used as this
    session's checkpoint folder.
    """
    sc = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach before running jobs"
        )
    app = sc.applicationId
    if app not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[app] = tempfile.mkdtemp(prefix="cohortflow-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(_LOCAL_FOLDERS[app])
    return _LOCAL_FOLDERS[app]


def table_location(spark: SparkSession, name: str, root: str) -> str:
    """Location of the table ``name`` made from the tables under ``root``.

    Each input folder has its own, so results, progress records and stream
    checkpoints of different inputs never mix.
    """
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tables/{source}/{name}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    replace_partitions: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing it (or only its partitions).

    With ``sort_by`` the whole table is in order: each task gets one range of the first
    sort column, so the files of an output partition don't overlap in it and a reader that
    looks for some of its values skips the other files. Rows with the same value stay in one file.
    """
    if sort_by:
        df = df.repartitionByRange(*partition_by, sort_by[0])
    order = [*partition_by, *sort_by]
    if order:
        df = df.sortWithinPartitions(*order)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
