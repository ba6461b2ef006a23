"""File system operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so they support every URI scheme that the session can read.
"""

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its URI scheme."""
    fs, fs_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = resolve_hadoop_path(spark, path)
    return fs.exists(fs_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    fs, fs_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(fs_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(fs_path))


def count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching each name from the JVM."""
    return len(df._jdf.inputFiles())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, overwriting any existing file."""
    fs, fs_path = resolve_hadoop_path(spark, path)
    stream = fs.create(fs_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file into memory."""
    fs, fs_path = resolve_hadoop_path(spark, path)
    stream = fs.open(fs_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
