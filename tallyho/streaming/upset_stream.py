"""Keep every team's upset totals current while match deliveries stream in.

Deliveries may arrive in any order, late or repeated. A match counts only by
its delivery with the greatest loaded_at, so every batch is reduced to its
newest delivery per match and upserted into a current-matches table. The
totals are those of that table. A batch replayed after a restart upserts the
same rows and so changes nothing; the query's checkpoint makes sure that no
delivery is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyho.operators import upsets
from tallyho.session import fresh_folder
from tallyho.sources.sinks import read_current, upsert_latest
from tallyho.sources.tables import MATCH_COLUMNS
from tallyho.streaming.common import run_to_end, stream_table

KEYS, ORDER = ["match_id"], ["loaded_at"]


def maintain_current_matches(deliveries: DataFrame, state_dir: str) -> None:
    """Upsert everything available in the ``deliveries`` stream into the current matches."""
    table = f"{state_dir}/current_matches"

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, table, batch.select(*MATCH_COLUMNS), KEYS, ORDER)

    run_to_end(deliveries, sink, f"{state_dir}/checkpoint")


def current_matches(spark: SparkSession, state_dir: str, schema: StructType) -> DataFrame:
    """The current-matches table that the stream keeps upserted."""
    return read_current(spark, f"{state_dir}/current_matches", schema, KEYS, ORDER)


def upset_counts_streaming(
    spark: SparkSession, folder: str, state_dir: str | None = None
) -> DataFrame:
    """Stream ``match_results`` from ``folder`` and return every team's totals."""
    state_dir = state_dir or fresh_folder(spark, "upset-stream")
    deliveries = stream_table(spark, folder, "match_results")
    maintain_current_matches(deliveries, state_dir)
    return upsets.team_upset_totals(current_matches(spark, state_dir, deliveries.schema))
