"""Where jobs keep what they write.

Two kinds of folders, both on storage that every executor sees:

* **Named folders** (models, the experiment log, deliveries) live under a root
  that stays the same from session to session: the folder in
  ``spark.checkpoint.dir`` or, where that is unset, the session's warehouse.
* **Stage tables** are intermediate results of one run. They live in the
  session's own checkpoint folder and are removed by the job that wrote them as
  soon as nothing reads them any more.
"""

from __future__ import annotations

import gc
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder that outlives the session."""
    sc = spark.sparkContext
    session_folder = sc.getCheckpointDir()
    if session_folder:
        return session_folder.rstrip("/").rpartition("/")[0]
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.sql.warehouse.dir")
    return configured.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's own checkpoint folder, made under the shared root if none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path for one run of one job (not yet created)."""
    return f"{checkpoint_root(spark)}/bidscore/{purpose}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, purpose: str) -> str:
    """The folder of that name, the same in every session that shares the root."""
    return f"{shared_root(spark)}/bidscore/{purpose}"


def source_key(spark: SparkSession, *paths: str) -> str:
    """A short key of the files under ``paths`` as they are now: other or changed files give another key.

    Results kept in a folder of that name are never taken for those of newer
    data. Spark lists the files and reads none of them.
    """
    key = hashlib.sha1()
    for path in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        state = files.agg(F.count("*"), F.sum("length"), F.max("modificationTime").cast("double"),
                          F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
        key.update(repr((path.rstrip("/"), *state)).encode())
    return key.hexdigest()[:12]


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system and path object of ``path``."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there. Anything but a clear yes or no raises."""
    fs, target = file_system(spark, path)
    return fs.exists(target)


def release_shuffle_files(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files of finished jobs now.

    It does so once the driver's garbage collector finds that nothing refers to
    them, which can take half an hour on a driver with memory to spare.
    """
    gc.collect()
    spark._jvm.System.gc()


class Stages:
    """The stage tables of one run: each is written once as Parquet and read back.

    That cuts the lineage, so a lost executor costs a re-read and not a
    recomputation, and several branches can share one scan. ``drop`` removes a
    table that this object wrote.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = work_dir(spark, purpose)
        self.written: dict[str, str] = {}

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        path = f"{self.folder}/{name}"
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(path)
        self.written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            fs, target = file_system(self.spark, self.written.pop(name))
            fs.delete(target, True)

    def drop_part(self, name: str, part: str) -> None:
        """Remove one partition folder, such as ``open=true``, of a written table."""
        fs, target = file_system(self.spark, f"{self.written[name]}/{part}")
        fs.delete(target, True)


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as a stage table that lives as long as the session's folder."""
    return Stages(df.sparkSession, purpose).write("table", df)
