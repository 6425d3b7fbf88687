"""Copies of whole folder trees, byte for byte, checked file by file."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.session import materialize
from lineworks.sinks.text import check_output_outside_inputs
from lineworks.sources.raw_files import all_files, located, pieces, sha256_of, write_whole

# Ship these functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE = "name string, size_bytes long, sha256 string"


class CopyDiffersError(ValueError):
    """A copy that doesn't hold the bytes of its source."""


def _per_file(action: Callable[[str], tuple[int, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                size, digest = action(name)
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size]), pa.array([digest])], ["name", "size_bytes", "sha256"])

    return run


def _joined(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def _copy(source: str, target: str) -> Callable[[str], tuple[int, str]]:
    def copy(name: str) -> tuple[int, str]:
        store, path = located(_joined(source, name))
        target_store, target_path = located(_joined(target, name))
        write_whole(target_store, target_path, pieces(store, path))
        return sha256_of(store, path)

    return copy


def _read_back(folder: str) -> Callable[[str], tuple[int, str]]:
    return lambda name: sha256_of(*located(_joined(folder, name)))


def copy_folder(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy every file below ``source`` to the same place below ``target``.

    Hidden, empty and compressed files are copied too, as they are.  Tasks copy
    a file each, a few megabytes at a time, so a file may be of any size; a
    task that runs again writes its files anew.  Nothing is overwritten: if
    ``target`` already has one of the files, the job fails before it writes.

    Returns ``(name, size_bytes, sha256)`` of each copy as read back from
    ``target``.  A copy that differs from its source fails the job.
    """
    check_output_outside_inputs(spark, target, [source])
    names = materialize(all_files(spark, source), "files")
    there = names.join(all_files(spark, target), "name").take(3)
    if there:
        raise FileExistsError(f"{target!r} already has {', '.join(repr(r['name']) for r in there)}")
    # Hashing the names spreads neighbours, which are often alike in size.
    spread = names.repartition(F.col("name"))
    copied = materialize(spread.mapInArrow(_per_file(_copy(source, target)), _FILE), "copied")
    back = copied.select("name").repartition(F.col("name")).mapInArrow(_per_file(_read_back(target)), _FILE)
    back = materialize(back, "read-back")
    differing = copied.exceptAll(back).take(3)
    if differing:
        raise CopyDiffersError(f"copies differ from their sources: {', '.join(repr(r['name']) for r in differing)}")
    return back
