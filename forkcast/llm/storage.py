"""Access shared storage from executor tasks, where Spark's own file system APIs are unavailable."""

import posixpath
import re

from pyarrow import fs
from pyspark.sql import SparkSession

from forkcast.sources.files import resolve_path

# Maps Hadoop URI schemes to their Arrow equivalents.
SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
# Captures scheme, authority and path. As in Hadoop, the path is treated literally, including special characters.
URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(//[^/]*)?(/.*|)", re.DOTALL)


def working_folder(spark: SparkSession) -> str:
    """Return the working directory URI on Spark's default file system, used to resolve paths without a scheme."""
    return resolve_path(spark, ".")[0].getWorkingDirectory().toString()


def resolve_uri(path: str, base_uri: str) -> str:
    """Resolve `path` against the URI from `working_folder`. Tasks would treat an unqualified path as local."""
    if URI_PATTERN.fullmatch(path):
        return path
    scheme, authority, base = URI_PATTERN.fullmatch(base_uri).groups("")
    return (
        f"{scheme}:{authority}{posixpath.normpath(posixpath.join(base or '/', path))}"
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and the path within it for a URI from `resolve_uri`."""
    scheme, authority, path = URI_PATTERN.fullmatch(uri).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), posixpath.normpath(path)
    filesystem, root = fs.FileSystem.from_uri(
        f"{SCHEME_ALIASES.get(scheme, scheme)}:{authority or '//'}/"
    )
    return filesystem, posixpath.normpath(root.rstrip("/") + (path or "/"))
