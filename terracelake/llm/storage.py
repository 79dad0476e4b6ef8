"""Files that tasks write and read themselves, on a shared file system that pyarrow can reach.

Every attempt of a task writes under a new name and reports that name in its result rows. Readers go by those rows,
so the half-written files of a lost executor are never read.
"""

from posixpath import dirname

import pyarrow as pa
from pyarrow.fs import FileSystem


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing from start to end."""
    system, path = FileSystem.from_uri(uri)
    system.create_dir(dirname(path))
    return system.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading byte ranges."""
    system, path = FileSystem.from_uri(uri)
    return system.open_input_file(path)
