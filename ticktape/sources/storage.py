"""Where jobs keep their state, and atomic publication of table versions.

Streaming checkpoints, rollups and rebuilt tables live under the shared folder
the cluster names in ``spark.checkpoint.dir``. A local session without that
setting gets a fresh temporary folder; a cluster session without it is refused,
because a machine-local folder would not survive the loss of an executor.

File-system calls go through Hadoop's ``FileSystem`` so that the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def hadoop_path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = hadoop_path(spark, path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    fs = _fs(spark, path)
    p = hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(hadoop_path(spark, path)))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs = _fs(spark, path)
    p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path``; empty when it does not exist."""
    fs = _fs(spark, path)
    p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def make_dir(spark: SparkSession, path: str) -> None:
    """Creates a folder unless it is there."""
    _fs(spark, path).mkdirs(hadoop_path(spark, path))


def write_text_file(spark: SparkSession, path: str, text: str, replace: bool = True) -> None:
    """Write a small marker file, replacing any previous one unless told to fail then."""
    fs = _fs(spark, path)
    out = fs.create(hadoop_path(spark, path), replace)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs = _fs(spark, path)
    p = hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return str(_jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def state_root(spark: SparkSession) -> str:
    """The shared folder for job state, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder for streaming state and rebuilt tables"
        )
    root = tempfile.mkdtemp(prefix="ticktape-state-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared state root."""
    return f"{state_root(spark)}/ticktape/{name}-{uuid.uuid4().hex[:12]}"


class Interim:
    """Tables on the way to a result, each in a fresh folder under the shared state root.

    A name stands for one table: once another one is stored under it, or the
    name is dropped, the folder that this object made for the former is removed.
    What is shared with the tasks of one table leaves all disks with its end.
    """

    def __init__(self) -> None:
        self._folders: dict[str, str] = {}
        self._shared: list[Broadcast] = []

    def share(self, spark: SparkSession, value: object) -> Broadcast:
        """``value`` for the tasks that write the next stored table."""
        self._shared.append(spark.sparkContext.broadcast(value))
        return self._shared[-1]

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written and read again, which cuts its lineage and survives lost executors. It may read the former table."""
        spark, path = df.sparkSession, new_state_dir(df.sparkSession, name)
        df.write.parquet(path)
        while self._shared:
            self._shared.pop().destroy()
        self.drop(spark, name)
        self._folders[name] = path
        return spark.read.schema(df.schema).parquet(path)

    def drop(self, spark: SparkSession, *names: str) -> None:
        for name in names:
            if folder := self._folders.pop(name, None):
                _fs(spark, folder).delete(hadoop_path(spark, folder), True)


def lasting_dir(spark: SparkSession, name: str) -> str:
    """The folder of this name under the shared state root: the same for every run of a job."""
    return f"{state_root(spark)}/ticktape/{name}"


# Versioned tables -----------------------------------------------------------
#
# A versioned table is a folder of ``v=<n>`` sub-folders. Writers fill a new
# version and then write its ``_PUBLISHED`` marker; readers take the newest
# version with a marker, so they never see a half-written version nor mix an
# old and a new one.

_MARK = "_PUBLISHED"


def published_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_dirs(spark, root):
        if name.startswith("v=") and exists(spark, f"{root}/{name}/{_MARK}"):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    versions = published_versions(spark, root)
    return f"{root}/v={versions[-1]}" if versions else None


def publish_version(df: DataFrame, root: str, note: str = "", partition_by: list[str] | None = None,
                    sort_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root``; return its path."""
    spark = df.sparkSession
    taken = [int(n[2:]) for n in list_dirs(spark, root) if n.startswith("v=")]
    version = (max(taken) + 1) if taken else 1
    path = f"{root}/v={version}"
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    write_text_file(spark, f"{path}/{_MARK}", note or f"version {version}")
    return path
