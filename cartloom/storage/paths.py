"""Path utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from contextlib import closing

from pyspark.sql import SparkSession


def join(base_path: str, *segments: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    file_system, path = resolve(spark, directory)
    return (
        [status.getPath().getName() for status in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def list_file_metadata(spark: SparkSession, location: str) -> set[tuple[str, int, int]]:
    """Recursively list the path, size and modification time of each file at a location, which may be a glob."""
    file_system, pattern = resolve(spark, location)
    metadata = set()
    pending = list(file_system.globStatus(pattern) or [])
    while pending:
        status = pending.pop()
        if status.isDirectory():
            pending.extend(file_system.listStatus(status.getPath()))
        else:
            metadata.add(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
    return metadata


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    file_system, path = resolve(spark, source)
    if exists(spark, target) or not file_system.rename(path, resolve(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}.")


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    file_system, path = resolve(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    temp_location = f"{location}.draft"
    file_system, path = resolve(spark, temp_location)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())
    rename(spark, temp_location, location)
