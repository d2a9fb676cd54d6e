"""URI helpers and file system operations that jobs need beyond reading and writing tables.

Operations use the session's Hadoop file systems, so they support the same storage backends and
use the same credentials as Spark.
"""

import re
from collections.abc import Sequence
from contextlib import closing
from itertools import permutations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Matches Spark output: part files, markers, checksums, and temporary or staging directories.
_OUTPUT_FILE_GLOB = "{part-*,_*,.*.crc,.spark-staging-*}"


def child(uri: str, *segments: str) -> str:
    """Append path segments to a directory URI."""
    return "/".join([uri.rstrip("/"), *segments])


def sibling_uri(uri: str, suffix: str) -> str:
    """Build a sibling URI by appending `suffix` after stripping any trailing slashes."""
    return uri.rstrip("/") + suffix


def escape_glob(uri: str) -> str:
    """Escape wildcard characters in a URI for readers that accept glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)


def resolve(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return a fully qualified directory URI, as used by file scans, with one trailing slash."""
    file_system, path = resolve(spark, uri)
    return child(file_system.makeQualified(path).toString(), "")


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists at the URI."""
    file_system, path = resolve(spark, uri)
    return file_system.exists(path)


def glob_uris(spark: SparkSession, base_uri: str, pattern: str) -> list[str]:
    """Return the sorted URIs under `base_uri` that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, base_uri, pattern)
    )


def is_complete(spark: SparkSession, uri: str) -> bool:
    """Return whether a directory contains a _SUCCESS marker."""
    return exists(spark, child(uri, SUCCESS_MARKER))


def mark_complete(spark: SparkSession, uri: str) -> None:
    """Create a _SUCCESS marker in a directory populated by multiple writes."""
    file_system, marker = resolve(spark, child(uri, SUCCESS_MARKER))
    file_system.create(marker).close()


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, path = resolve(spark, uri)
    with closing(file_system.create(path, False)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, uri: str) -> str:
    """Read a small text file into a string."""
    file_system, path = resolve(spark, uri)
    with closing(file_system.open(path)) as file:
        return bytes(file.readAllBytes()).decode()


def require_non_overlapping(spark: SparkSession, *uris: str) -> None:
    """Raise if any URIs are equal or nested, since overwriting one would destroy another."""
    for outer, inner in permutations([qualify_uri(spark, uri) for uri in uris], 2):
        if inner.startswith(outer):
            raise ValueError(f"The locations {outer} and {inner} overlap")


def require_safe_to_overwrite(spark: SparkSession, uri: str) -> None:
    """Raise if the location contains anything but Spark output, to guard against mistyped URIs."""
    if not exists(spark, uri):
        return
    file_system, path = resolve(spark, uri)
    n_unexpected = len(_glob_status(spark, uri, "*")) - len(
        _glob_status(spark, uri, _OUTPUT_FILE_GLOB)
    )
    if n_unexpected or not file_system.getFileStatus(path).isDirectory():
        raise FileExistsError(
            f"{uri} holds files that no Spark job wrote, so it is not replaced"
        )


def _glob_status(
    spark: SparkSession, base_uri: str, pattern: str
) -> Sequence[JavaObject]:
    file_system, path = resolve(spark, child(escape_glob(base_uri), pattern))
    return file_system.globStatus(path) or []
