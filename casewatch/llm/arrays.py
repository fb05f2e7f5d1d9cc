"""Numpy arrays in the shared folder, written by tasks and memory-mapped by others.

Mapped arrays are read page by page on first use, and all workers of a machine share those
pages, so a large model costs each worker only what it touches.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _at(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        folder = "file:///" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(f"{folder}/{name}.npy")


def write_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array under a name; a task that is run again replaces it as a whole."""
    system, path = _at(folder, name)
    system.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        np.lib.format.write_array(out, np.ascontiguousarray(array))
    system.move(part, path)


def map_array(folder: str, name: str) -> np.ndarray | None:
    """The array, memory-mapped; None if it was not written.

    From a store without local paths, the file is copied first; the copy is unlinked at
    once and vanishes with the mapping.
    """
    system, path = _at(folder, name)
    if system.get_file_info(path).type == fs.FileType.NotFound:
        return None
    if isinstance(system, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    handle, copy = tempfile.mkstemp(suffix=".npy")
    os.close(handle)
    fs.copy_files(path, copy, source_filesystem=system, destination_filesystem=fs.LocalFileSystem())
    array = np.load(copy, mmap_mode="r")
    os.unlink(copy)
    return array


def locate(wanted: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted
