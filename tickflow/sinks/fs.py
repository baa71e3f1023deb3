"""Small file-system helpers over the Hadoop FileSystem API of the session.

They work for every URI scheme the cluster can read (local, HDFS, object
stores), which plain ``os.path`` calls would not.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Files directly inside ``path`` ending in ``suffix``, sorted by name."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    names = [st.getPath().toString() for st in fs.listStatus(jpath) if st.isFile()]
    return sorted(n for n in names if n.endswith(suffix))


def list_files_recursive(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """All files below ``path`` ending in ``suffix``, from one recursive listing."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        name = it.next().getPath().toString()
        if name.endswith(suffix):
            out.append(name)
    return sorted(out)


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set the modification time of a file this package wrote.

    Some stores ignore such requests; that is an error here, as the order in
    which a stream reads files depends on their times.
    """
    fs, jpath = _fs_and_path(spark, path)
    fs.setTimes(jpath, int(millis), -1)
    if fs.getFileStatus(jpath).getModificationTime() != int(millis):
        raise OSError(f"the store of {path} does not keep modification times, which replay logs need")
