"""Session helpers: the shared work folder and small file-system utilities.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``, so every executor sees them and they
survive the loss of any one machine.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or a folder set with
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without one
    gets a fresh folder of its own; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="batterbox-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/batterbox/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself earlier in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a report or a marker) to any file system."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that readers see whole or not at all; it must not exist yet."""
    folder, name = path.rsplit("/", 1)
    hidden = f"{folder}/_{name}-{uuid.uuid4().hex[:12]}"
    write_text_file(spark, hidden, text)
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath) or not fs.rename(_fs(spark, hidden)[1], jpath):
        remove_own_path(spark, hidden)
        raise FileExistsError(f"{path} was written by another job")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path``, hidden ones left out."""
    fs, jpath = _fs(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(jpath) if f.isDirectory()]
    return sorted(name for name in names if name[0] not in "._")


def digest_of_files(spark: SparkSession, paths: list[str]) -> str:
    """A hash of names, total sizes and change times of tables, without reading them."""
    facts = []
    for path in paths:
        fs, jpath = _fs(spark, path)
        whole = fs.getContentSummary(jpath)
        times = sorted((f.getPath().getName(), f.getModificationTime()) for f in fs.listStatus(jpath))
        facts.append((path, whole.getLength(), whole.getFileCount(), times))
    return hashlib.sha256(repr(facts).encode()).hexdigest()[:24]


def digest_of_code(*parts: str) -> str:
    """A hash of this package's source: its top-level modules and the subpackages named in ``parts``."""
    root = Path(__file__).parent
    files = [*root.glob("*.py"), *(file for part in parts for file in (root / part).rglob("*.py"))]
    whole = hashlib.sha256()
    for file in sorted(files):
        whole.update(str(file.relative_to(root)).encode() + b"\0" + file.read_bytes())
    return whole.hexdigest()[:24]


def visible_files(spark: SparkSession, path: str) -> list[str]:
    """The data files at ``path``: itself, or a folder's direct files; none if it does not exist."""
    fs, jpath = _fs(spark, path)
    found = fs.listStatus(jpath) if fs.exists(jpath) else []
    return sorted(f.getPath().toString() for f in found if f.isFile() and f.getPath().getName()[0] not in "._")


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, without reading the rest."""
    fs, jpath = _fs(spark, path)
    java = spark.sparkContext._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(fs.open(jpath), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def materialize(spark: SparkSession, df, name: str):
    """Write a DataFrame as Parquet under the checkpoint root and read it back.

    Used where one expensive intermediate feeds several branches of a plan:
    the branches then scan the stored columns they need instead of
    recomputing it, and lineage is cut, so a lost executor costs a re-read.
    """
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Jobs that run NumPy inside tasks (``mapInPandas``) need the package on the
    executors.  When it is not installed there, a zip of its source is written
    under the shared checkpoint folder and added with ``addPyFile`` once per
    application.
    """
    import io
    import os
    import zipfile

    import batterbox

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(batterbox.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    zip_path = f"{work_dir(spark, 'package')}/batterbox.zip"
    fs, jpath = _fs(spark, zip_path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(zip_path)
    _SHIPPED.add(sc.applicationId)
