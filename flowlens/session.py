"""Where jobs keep intermediate and output data.

Jobs that write tables (quarantines, stored models, streaming checkpoints)
put them under the shared folder named by ``spark.checkpoint.dir``, which a
cluster sets to storage every executor can reach. A local session without
that setting gets a fresh temporary folder; a cluster session without it is
an error, because a machine-local folder would not survive a lost executor.
"""

from __future__ import annotations

import atexit
import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="flowlens-checkpoints-")
        sc.setCheckpointDir(root)
        return (sc.getCheckpointDir() or root).rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at storage shared by all executors"
    )


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of the named job."""
    return f"{checkpoint_root(spark)}/flowlens/{name}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The named job's output folder for one data folder.

    Every run of the job on that data has the same folder, so it replaces
    what the last run left, and other jobs find its outputs.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    data = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/flowlens/jobs/{name}/{data}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for intermediate tables, deleted when the process ends."""
    path = run_dir(spark, name)
    delete_at_exit(spark, path)
    return path


def delete_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete intermediate tables that this process stored."""
    jvm = spark.sparkContext._jvm
    while paths:
        path = jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Remember a table of this process; delete all such tables when it ends."""
    if not _stored:
        atexit.register(lambda: spark.sparkContext._jsc and delete_tables(spark, _stored))
    _stored.append(path)


_stored: list[str] = []


def checkpointed(df):
    """Store ``df`` as a Parquet table in the shared checkpoint folder and
    return it read back.

    This cuts the lineage like ``checkpoint()`` but computes the rows only
    once (a checkpoint of an unpersisted plan runs it twice), stores them
    compressed and columnar, and later reads prune columns and push filters
    into the scan. Every executor can read the table after any failure. The
    table is deleted when the process ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/flowlens/tables/{uuid.uuid4().hex}"
    delete_at_exit(spark, path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
