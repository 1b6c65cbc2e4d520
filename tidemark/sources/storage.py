"""Files that tasks read and write by themselves, on any store that a path's scheme names."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import dataset, fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path[5:]
    return fs.LocalFileSystem(), path


def open_output(path: str):
    """A binary stream for a new file; missing folders are created."""
    store, name = _resolve(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)


def open_input(path: str):
    """A seekable binary file."""
    store, name = _resolve(path)
    return store.open_input_file(name)


def read_partition(folder: str, column: str, value: int, schema: pa.Schema) -> pa.Table:
    """The rows that a Parquet table has for one value of its partition column, inside a task."""
    store, name = _resolve(f"{folder}/{column}={value}")
    if store.get_file_info(name).type != fs.FileType.Directory:
        return schema.empty_table()
    return dataset.dataset(name, schema=schema, filesystem=store, format="parquet").to_table()
