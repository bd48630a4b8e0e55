"""Shared working folders and file-system access through Spark's Hadoop client.

Jobs that write intermediate tables put them under the shared folder named by
`spark.checkpoint.dir`, so every executor sees them and lineage can be cut
with `DataFrame.checkpoint()`. Only a local-mode session without that setting
gets a private temporary folder.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; set one only for a local session without it."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="stakelake-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@contextlib.contextmanager
def parquet_micros(spark: SparkSession):
    """Write Parquet timestamps as INT64 microseconds for the duration of a write.

    Spark's default INT96 timestamps carry no usable min/max statistics, so
    time-range filters could not skip row groups of the lake's files.
    """
    key = "spark.sql.parquet.outputTimestampType"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root for one run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class HadoopFS:
    """Thin access to the Hadoop FileSystem of a path (any scheme Spark can read)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self._Path(p)))

    def mkdirs(self, p: str) -> None:
        self.fs.mkdirs(self._Path(p))

    def rename(self, src: str, dst: str) -> None:
        parent = self._Path(dst).getParent()
        if parent is not None and not self.fs.exists(parent):
            self.fs.mkdirs(parent)
        if not self.fs.rename(self._Path(src), self._Path(dst)):
            raise IOError(f"rename failed: {src} -> {dst}")

    def delete(self, p: str) -> None:
        self.fs.delete(self._Path(p), True)

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self._Path(p))]

    def has_data_files(self, p: str) -> bool:
        """True when a visible data file lies under p (hidden `_x` and `.x` paths skipped)."""
        if not self.exists(p):
            return False
        root = self._Path(p)
        it = self.fs.listFiles(root, True)
        prefix = len(root.toUri().getPath().rstrip("/")) + 1
        while it.hasNext():
            status = it.next()
            rel = status.getPath().toUri().getPath()[prefix:]
            if status.getLen() >= 0 and not any(
                part.startswith(("_", ".")) for part in rel.split("/")
            ):
                return True
        return False

    def write_text(self, p: str, text: str) -> None:
        """Write a small file that readers see whole or not at all, also if the job stops midway."""
        folder, _, name = p.rpartition("/")
        unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
        out = self.fs.create(self._Path(unfinished), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self.fs.rename(self._Path(unfinished), self._Path(p)):
            self.fs.delete(self._Path(unfinished), False)
            if self.read_text(p) != text:
                raise IOError(f"{p} exists with another content")

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self._Path(p))
        try:
            chunks = []
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            line = reader.readLine()
            while line is not None:
                chunks.append(line)
                line = reader.readLine()
            return "\n".join(chunks)
        finally:
            stream.close()
