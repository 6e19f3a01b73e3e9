"""Files that tasks write and map themselves, in a folder which all executors share."""

from __future__ import annotations

import functools
from collections.abc import Iterable
from uuid import uuid4

import numpy as np
import pyarrow.fs as pafs
from pyspark.sql import SparkSession

from campuslake.sources.sinks import scratch_location


def new_folder(spark: SparkSession, name: str) -> str:
    """URI of a folder, not yet used, in the session's shared checkpoint folder."""
    folder = scratch_location(spark, name)
    return folder if ":" in folder else f"file://{folder}"


def write_file(uri: str, chunks) -> int:
    """Write byte chunks as one file and return its size.  The folder is made if need be."""
    filesystem, path = pafs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    size = 0
    with filesystem.open_output_stream(path, compression=None) as out:
        for chunk in chunks:
            size += len(chunk)
            out.write(chunk)
    return size


def read_array(uri: str, dtype: str) -> np.ndarray:
    """A file of numbers as an array: memory-mapped on a mounted file system, else read."""
    filesystem, path = pafs.FileSystem.from_uri(uri)
    if isinstance(filesystem, pafs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if filesystem.get_file_info(path).size else np.empty(0, dtype)
    with filesystem.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


@functools.lru_cache(64)
def _mapped(path: str, dtype: np.dtype) -> np.ndarray:
    return np.memmap(path, dtype, "r")


def read_part(uri: str, dtype: np.dtype, start: int, count: int) -> np.ndarray:
    """``count`` items of a file from item ``start`` on: memory-mapped on a mounted file system, else read."""
    filesystem, path = pafs.FileSystem.from_uri(uri)
    if isinstance(filesystem, pafs.LocalFileSystem):
        return _mapped(path, dtype)[start : start + count]
    with filesystem.open_input_file(path) as file:
        file.seek(start * dtype.itemsize)
        return np.frombuffer(file.read(count * dtype.itemsize), dtype)


def write_blocks(folder: str, parts: Iterable[tuple[np.ndarray, np.ndarray]], most: int) -> tuple[str, list[list[int]]]:
    """Write rows to a new file in ``folder``; returns its URI and the blocks in it.

    ``parts`` are keys and rows, alike in length, with equal keys together.  A
    block is ``[key, start, count]``: up to ``most`` rows of one key.
    """
    uri, blocks = f"{folder}/{uuid4().hex}", []

    def chunks():
        start = 0
        for keys, rows in parts:
            yield rows.tobytes()
            edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for i, end in zip(edges, edges[1:]):
                while i < end:
                    if not blocks or blocks[-1][0] != keys[i] or blocks[-1][2] == most:
                        blocks.append([int(keys[i]), start + i, 0])
                    n = min(end - i, most - blocks[-1][2])
                    blocks[-1][2] += n
                    i += n
            start += len(keys)

    write_file(uri, chunks())
    return uri, blocks
