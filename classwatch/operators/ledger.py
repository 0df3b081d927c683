"""The batch ledger: one row per (query_id, batch_id) recording each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classwatch.sources.latest_rows import LatestRows

LEDGER_KEY = ["query_id", "batch_id"]
LEDGER_COLUMNS = [*LEDGER_KEY, "start_time", "end_time", "written_at", "entry_id"]
LEDGER_SCHEMA = "query_id string, batch_id bigint, start_time timestamp, end_time timestamp, written_at timestamp, entry_id bigint"


def upsert_ledger(writes: DataFrame) -> DataFrame:
    """Apply ledger writes as upserts: the latest ``written_at`` wins, ties to the largest entry_id.

    The winner is chosen with ``max_by`` over a total order, so the result does
    not depend on the order writes are applied and aggregates map-side.
    """
    order = F.struct("written_at", "entry_id")
    row = F.struct("start_time", "end_time", "written_at", "entry_id")
    out = writes.groupBy(*LEDGER_KEY).agg(F.max_by(row, order).alias("_w"))
    return out.select(*LEDGER_KEY, "_w.start_time", "_w.end_time", "_w.written_at", "_w.entry_id")


def stored_ledger(path: str, compact_every: int | None = None) -> LatestRows:
    """A ledger on disk that keeps the write ``upsert_ledger`` would choose for every batch."""
    return LatestRows(path, LEDGER_SCHEMA, LEDGER_KEY, ["written_at", "entry_id"], compact_every)


def unfinished_batches(ledger: DataFrame, partials: DataFrame) -> DataFrame:
    """Batches whose latest ledger row is open, with how many partials they already published."""
    open_rows = ledger.where(F.col("end_time").isNull()).select(*LEDGER_KEY, "start_time")
    published = partials.groupBy(*LEDGER_KEY).agg(F.count(F.lit(1)).alias("n_published"))
    return open_rows.join(published, LEDGER_KEY, "left").select(
        *LEDGER_KEY, "start_time", F.coalesce("n_published", F.lit(0).cast("long")).alias("n_published")
    )
