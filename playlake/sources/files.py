"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

import uuid

from pyspark.sql import SparkSession


def join_path(root: str, *parts: str) -> str:
    """Join `parts` onto a directory path or URI, which may have a trailing slash."""
    return "/".join((root.rstrip("/"), *parts))


def with_s3a_scheme(uri: str) -> str:
    """Convert an `s3://` URI to the `s3a://` scheme open-source Hadoop expects; other paths are unchanged."""
    scheme, separator, rest = uri.partition("://")
    return f"s3a://{rest}" if separator and scheme == "s3" else uri


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that readers and writers resolve `path` to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under `path`, or 0 if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def entries(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """List the children of `path` as sorted `(name, is_dir)` pairs, skipping names that start with `_` or `.`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    children = ((status.getPath().getName(), status) for status in statuses)
    return sorted(
        (name, status.isDirectory())
        for name, status in children
        if not name.startswith(("_", "."))
    )


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories of `path`, or an empty list if it does not exist."""
    return [name for name, is_dir in entries(spark, path) if is_dir]


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Recursively move data files from `source` to `target`. Raise `OSError` if a destination file exists."""
    fs, target_dir = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_dir)
    for name, is_dir in entries(spark, source):
        src = join_path(source, name)
        dst = join_path(target, name)
        if is_dir:
            move_files(spark, src, dst)
        elif exists(spark, dst) or not fs.rename(
            _get_filesystem_and_path(spark, src)[1],
            _get_filesystem_and_path(spark, dst)[1],
        ):
            raise OSError(f"cannot move {src} to {dst}")


def read_small_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a small file, overwriting any existing contents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_unique_name(prefix: str) -> str:
    """Generate a directory or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


class TempFolderManager:
    """Creates uniquely named directories under `parent` and only ever deletes the ones it created."""

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self.parent = parent
        self._made = {}

    def make(self, prefix: str) -> str:
        """Create an empty directory and return its path."""
        path = join_path(self.parent, make_unique_name(prefix))
        fs, hadoop_path = self._made[path] = _get_filesystem_and_path(self.spark, path)
        fs.mkdirs(hadoop_path)
        return path

    def release(self, *paths: str) -> None:
        """Delete the given directories, ignoring any that this manager did not create."""
        for path in self._made.keys() & paths:
            fs, hadoop_path = self._made.pop(path)
            fs.delete(hadoop_path, True)

    def release_all(self) -> None:
        self.release(*self._made)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
