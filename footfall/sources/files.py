"""Path and file utilities built on the Hadoop FileSystem API."""

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join_path(folder: str, *parts: str) -> str:
    """Append path components to ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def output_path(folder: str, name: str) -> str:
    """Build an output path, rejecting names that resolve to ``folder`` itself or outside it."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"{name!r} is not a plain output name")
    return join_path(folder, name)


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory at ``path`` if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_partitions(spark: SparkSession, table_path: str) -> list[str]:
    """List the ``column=value`` partition directory names directly under ``table_path``."""
    fs, pattern = locate(spark, join_path(table_path, "*=*"))
    return [status.getPath().getName() for status in fs.globStatus(pattern) or []]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a ``_SUCCESS`` marker from a completed write."""
    return exists(spark, join_path(path, SUCCESS_MARKER))


def list_complete_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of tables directly under ``folder`` with a ``_SUCCESS`` marker."""
    fs, pattern = locate(spark, join_path(folder, "*", SUCCESS_MARKER))
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileNotFoundError`` if any of ``paths`` is missing."""
    missing = [str(path) for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")
