"""Run folders for tables, checkpoints and snapshots.

Everything a job writes goes below the folder named by the session's
``spark.checkpoint.dir``, which on a cluster is shared storage.  Only a
local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT_KEY = "spark.checkpoint.dir"
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    sc = spark.sparkContext
    root = sc.getConf().get(_ROOT_KEY, None)
    if not root:
        try:
            root = spark.conf.get(_ROOT_KEY)
        except Exception:
            root = None
    if not root:
        root = _LOCAL_ROOTS.get(sc.applicationId) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_ROOT_KEY} is not set; on a cluster it must name shared storage")
        root = tempfile.mkdtemp(prefix="fleetlens-")
        sc.setCheckpointDir(root)
    _LOCAL_ROOTS[sc.applicationId] = root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{checkpoint_root(spark)}/fleetlens-runs/{job}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(name, bytes) of the data files directly in ``path``, hidden files left out."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for s in fs.listStatus(p):
        name = s.getPath().getName()
        if s.isFile() and not name.startswith(("_", ".")):
            out.append((name, int(s.getLen())))
        elif s.isDirectory() and not name.startswith(("_", ".")):
            out.extend((f"{name}/{n}", b) for n, b in data_files(spark, f"{path}/{name}"))
    return out


def file_states(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Length and modification time of each data file at or below ``path``, by full path."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return {}
    out, files = {}, fs.listFiles(p, True)
    root = fs.getFileStatus(p).getPath().toString()
    while files.hasNext():
        f = files.next()
        name = f.getPath().toString()
        if not any(part.startswith(("_", ".")) for part in name[len(root):].split("/")):
            out[name] = int(f.getLen()), int(f.getModificationTime())
    return out


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
