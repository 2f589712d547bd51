"""Binary files that tasks write to, and read from, the cluster's shared storage.

Tasks write files under fresh names and return one manifest row per finished
file. Only files named in the stored manifest count, so the leftovers of lost
or repeated task attempts are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:") :].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def create(folder: str, suffix: str):
    """Open a new file for writing; returns its address and the stream."""
    uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, path = _resolve(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_stream(uri: str):
    """Open a file for reading from start to end."""
    system, path = _resolve(uri)
    return system.open_input_stream(path, compression=None)


def open_random(uri: str):
    """Open a file for reading at any position."""
    system, path = _resolve(uri)
    return system.open_input_file(path)


def one_task_each(manifest: DataFrame) -> DataFrame:
    """Deal the rows of a stored manifest out, about one file per task."""
    return manifest.coalesce(1).repartition(max(1, manifest.count()))
