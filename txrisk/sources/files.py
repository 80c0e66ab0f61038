"""File utilities built on the Hadoop FileSystem API, for local, HDFS and object store paths."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = resolve_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a text file. Raises `FileExistsError` if the path already exists."""
    with drafted(spark, path) as temp_path:
        file_system, hadoop_path = resolve_path(spark, temp_path)
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(bytearray(text.encode()))


@contextmanager
def drafted(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a temporary path and rename it to `path` if the block succeeds. Never overwrites an existing path."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    yield temp_path
    (file_system, target_path), (_, source_path) = resolve_path(
        spark, path
    ), resolve_path(spark, temp_path)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise FileExistsError(path)
