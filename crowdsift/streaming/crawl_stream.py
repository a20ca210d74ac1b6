"""Incremental crawl load with Structured Streaming.

The five page tables are read as one stream (a union with a ``kind`` column).
Each micro-batch is written by ``foreachBatch`` to its own folder of a page
log, named by the batch id, in overwrite mode: if a batch is replayed after a
failure, it rewrites the same folder with the same rows, so nothing is
doubled. Progress lives in the stream's checkpoint, so a stopped load resumes
from the first unfinished batch.

The crawl rules (latest good fetch per page, page caps, required video and
account details) depend on all pages seen so far, so the current comments are
the batch rules applied to the whole log; a page that arrives late replaces a
kept one only where the rules say so. New comment keys are then appended to
the keyed comments table first-write-wins.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift.plans import crawl, keyed_store
from crowdsift.sources.pages import KINDS, PAGE_SCHEMA, table_of
from crowdsift.sources.tables import table_path


@dataclass
class StreamPaths:
    """Where a streaming load keeps its state."""

    page_log: str
    checkpoint: str


def page_stream(spark: SparkSession, pages_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """All five page tables under ``pages_dir`` as one stream of new rows."""
    streams = []
    for kind in KINDS:
        reader = spark.readStream.schema(PAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        path = table_path(pages_dir, table_of(kind))
        if os.path.isfile(path):
            # A table stored as one file: watch its folder for that file name.
            source = reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
        else:
            source = reader.parquet(path)
        streams.append(source.withColumn("kind", F.lit(kind)))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def _write_batch(page_log: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replay rewrite identical rows.
        batch.write.mode("overwrite").partitionBy("kind").parquet(f"{page_log}/batch={batch_id}")

    return write


def run_stream(spark: SparkSession, pages_dir: str, paths: StreamPaths,
               max_files_per_trigger: int | None = None) -> None:
    """Process every page that has arrived, then stop (``availableNow``)."""
    query = (
        page_stream(spark, pages_dir, max_files_per_trigger)
        .writeStream.foreachBatch(_write_batch(paths.page_log))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def logged_pages(spark: SparkSession, page_log: str) -> dict[str, DataFrame]:
    """The page log as page tables by kind (empty tables for kinds not seen yet)."""
    if keyed_store.table_exists(spark, page_log):
        log = spark.read.schema(PAGE_SCHEMA + ", kind STRING").parquet(page_log)
    else:
        log = spark.createDataFrame([], PAGE_SCHEMA + ", kind STRING")
    cols = [c.split()[0] for c in PAGE_SCHEMA.split(", ")]
    return {kind: log.where(F.col("kind") == kind).select(*cols) for kind in KINDS}


def current_comments(spark: SparkSession, page_log: str) -> DataFrame:
    """Comment rows the crawl rules give over every page logged so far."""
    return crawl.crawl_comments(logged_pages(spark, page_log))


def append_comments(spark: SparkSession, page_log: str, target_dir: str, version: str, at) -> int:
    """Append comment keys not yet stored in ``target_dir`` (first write wins)."""
    rows = keyed_store.stamp(current_comments(spark, page_log), version, at)
    return keyed_store.append_new_keys(spark, target_dir, "comments", rows)
