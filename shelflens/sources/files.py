"""Direct file I/O on shared storage from within tasks, for cases that Spark's data sources don't cover."""

import string
import sys
import uuid
from collections.abc import Iterable
from posixpath import dirname
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import SparkSession

from shelflens.session import register_pickle_by_value
from shelflens.sources.storage import get_qualified_uri

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, location = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe=string.punctuation)}"
    )


class Folder(NamedTuple):
    """A folder accessible to every executor, on any file system that Arrow supports."""

    uri: str

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        """Stream ``chunks`` to the file ``name`` atomically, so that task retries are safe."""
        file_system, path = _resolve_filesystem(self.uri_of(name))
        file_system.create_dir(dirname(path))
        temp_path = f"{dirname(path)}/.{uuid.uuid4().hex}.unfinished"
        with file_system.open_output_stream(temp_path, compression=None) as file:
            for chunk in chunks:
                file.write(chunk)
        file_system.move(temp_path, path)

    def open(self, name: str) -> pa.NativeFile:
        """Open the file ``name`` for random-access reads."""
        file_system, path = _resolve_filesystem(self.uri_of(name))
        return file_system.open_input_file(path)

    def sizes(self, name: str) -> dict[str, int]:
        """Return the size of each non-hidden file in the subfolder ``name``, or an empty dict if it doesn't exist."""
        file_system, path = _resolve_filesystem(self.uri_of(name))
        file_infos = file_system.get_file_info(FileSelector(path, allow_not_found=True))
        return {
            info.base_name: info.size
            for info in file_infos
            if info.is_file and info.base_name[0] not in "._"
        }

    def uri_of(self, name: str) -> str:
        """Return the URI of a file or subfolder in this folder."""
        return f"{self.uri}/{quote(name, safe='/=')}"


def resolve_folder(spark: SparkSession, path: str) -> Folder:
    """Resolve ``path`` to a `Folder` with a fully qualified URI, using the session's configuration."""
    return Folder(get_qualified_uri(spark, path))


def resolve_folder_if_accessible(spark: SparkSession, path: str) -> Folder | None:
    """Like `resolve_folder`, but return None if the folder is missing or requires Hadoop connectors or credentials."""
    folder = resolve_folder(spark, path)
    try:
        file_system, location = _resolve_filesystem(folder.uri)
        return (
            folder
            if file_system.get_file_info(location).type == FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException):
        return None


register_pickle_by_value(sys.modules[__name__])
