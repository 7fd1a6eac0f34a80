"""Continuous sessionization with Structured Streaming.

Hits arrive as files (in the order they were received). Every micro-batch:

1. keeps hits that pass ingestion validation (known view, known hit type,
   ``ts`` at most 30 days before receipt);
2. stores what sessions need of them in the hit store under a folder named by
   the batch id, written with ``overwrite`` so a replayed batch replaces its own files;
3. upserts the sessions of the users it names into the session table
   (see :func:`brandpulse.plans.store.merge_late_hits`), rebuilding each
   such user from its earliest session a new hit can reach, so a hit up to
   30 days late still extends, joins or splits the right sessions while
   older sessions keep their rows and numbers.

The query's checkpoint records which files each batch read; after a stop it
restarts with the first unfinished batch, and because every step of a batch
is idempotent, a batch that was half done is simply done again. Repeated
deliveries, within a batch or across batches, collapse because sessions are built
from distinct hits. Each batch removes its intermediate tables, and table states that are
``KEPT_STATES`` batches old, so a job that runs for months does not fill the storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from brandpulse.operators.sessions import DEFAULT_TIMEOUT_MINUTES, SESSION_HIT_COLUMNS
from brandpulse.plans.store import build_sessions, merge_late_hits, read_sessions, remove_old_versions, table_exists
from brandpulse.sources.ingest import valid_deliveries
from brandpulse.sources.schemas import HITS
from brandpulse.sources.storage import job_tables

KEPT_STATES = 10  # a reader has this many batches' time to finish


def session_upsert(
    spark: SparkSession,
    brands: DataFrame,
    hit_store: str,
    session_table: str,
    timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES,
):
    """The ``foreachBatch`` function that folds one micro-batch into the tables."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(hit_store, f"batch={batch_id}")
        valid_deliveries(batch, brands).select(*SESSION_HIT_COLUMNS).write.mode("overwrite").parquet(folder)
        fresh, stored = (spark.read.schema(HITS).parquet(f).select(*SESSION_HIT_COLUMNS) for f in (folder, hit_store))
        if not table_exists(spark, session_table):
            build_sessions(stored, session_table, timeout_minutes)
            return
        with job_tables(spark):
            merge_late_hits(spark, session_table, stored, fresh, timeout_minutes)
        remove_old_versions(spark, session_table, KEPT_STATES)

    return upsert


def start_session_stream(
    spark: SparkSession,
    hits_stream: DataFrame,
    brands: DataFrame,
    hit_store: str,
    session_table: str,
    checkpoint: str,
    timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES,
    available_now: bool = True,
    interval: str = "1 minute",
):
    """Start the streaming query; returns the ``StreamingQuery``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running with a micro-batch every ``interval``.
    """
    writer = (
        hits_stream.writeStream.foreachBatch(
            session_upsert(spark, brands, hit_store, session_table, timeout_minutes)
        )
        .option("checkpointLocation", checkpoint)
        .queryName("brandpulse_sessions")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def hits_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Hits files under ``folder`` as a stream, with the fixed hits schema."""
    reader = spark.readStream.schema(HITS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def current_sessions(spark: SparkSession, session_table: str) -> DataFrame:
    return read_sessions(spark, session_table)
