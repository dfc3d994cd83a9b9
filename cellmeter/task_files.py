"""File access from inside Python tasks, through PyArrow's file systems."""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a percent-encoded Hadoop URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", uri), safe="%/:@"))


def open_for_reading(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads of its raw bytes."""
    file_system, path = resolve_file_system(uri)
    return file_system.open_input_file(path)


@contextmanager
def writing_whole(files: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden staging file that is renamed to `path` if the block succeeds.

    This ensures that a failed, retried or speculative task never leaves a partial file at the final path.
    """
    staging_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    try:
        with files.open_output_stream(
            staging_path, compression=None, buffer_size=1 << 16
        ) as stream:
            yield stream
        files.move(staging_path, path)
    except BaseException:
        with suppress(OSError):
            files.delete_file(staging_path)
        raise
