"""Readers of the corpus tables and the Arrow plumbing that the operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift.llm.wordhash import chunks


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table `name` of a corpus folder."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's own content.

    Ids may be null or repeated, so results that belong to one row are joined back by this key; rows
    that agree in every named column are interchangeable and share one.
    """
    return F.xxhash64(*columns)


def byte_strings(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each value, empty for null."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of a batch whose texts hold about a megabyte each, with the bytes of these texts. Only one part
    is copied at a time."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    for part in chunks(sizes.tolist()):
        rows = batch.slice(part.start, part.stop - part.start)
        yield rows, byte_strings(rows[column])


def signed(hashes) -> pa.Array:
    """Unsigned 64-bit hashes as Spark longs, bit for bit."""
    return pa.array(hashes.view("int64"))
