"""Current-state upserts fed by change streams.

``stream_into_state`` stores each micro-batch in a ``CurrentStateTable``; the merge is "newest
version wins", so late rows, replays and any batch order give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundweave.plans.current_state import CurrentStateTable
from fundweave.session import run_dir
from fundweave.streaming.sources import run_available, start_batches, table_stream


def stream_into_state(stream: DataFrame, state: CurrentStateTable, checkpoint: str,
                      processing_time: str | None = None):
    """Start the upsert query; without ``processing_time`` it drains the input and stops."""
    return start_batches(stream, state.merge, checkpoint, processing_time)


def upsert_opportunity_stream(spark: SparkSession, base_dir: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw gift rows into a current-state table keyed by Id; returns the table."""
    root = root or run_dir(spark, "opportunity_stream")
    state = CurrentStateTable(spark, f"{root}/state")
    query = stream_into_state(table_stream(spark, base_dir, "crm_opportunity",
                                           max_files_per_trigger),
                              state, f"{root}/checkpoint")
    run_available(query)
    return state.read()


def import_station_status_stream(spark: SparkSession, base_dir: str, root: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Land station status snapshots once per (station_id, last_reported), keeping the
    earliest fetch of each report; returns the landed table."""
    root = root or run_dir(spark, "station_status_stream")
    state = CurrentStateTable(spark, f"{root}/landed", keys=("station_id", "last_reported"),
                              version="fetched_at", keep="first")
    query = stream_into_state(table_stream(spark, base_dir, "station_status",
                                           max_files_per_trigger),
                              state, f"{root}/checkpoint")
    run_available(query)
    return state.read()
