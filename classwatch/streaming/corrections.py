"""A rollup that corrects published windows when partial matrices arrive late.

A watermarked aggregation forgets a window once it has published it, and drops what comes
after. Here every coarse window keeps its state: the cells counted so far and which partials
they came from. A window is published when the watermark reaches its end. A partial that comes
later is passed on as a late row, and its window is published again as a whole with the next
revision. Copies of a partial count once, however late they come.

Spark drops rows behind the watermark before a state function sees them. Its watermark therefore
trails by ``keep_days``, and windows close at the time that lies as many days ahead of it. After
``keep_days`` a window's state goes, and later partials with it.

A window's state grows with the micro-batches that published a matrix for it, not with the
outcomes they counted. It is spread over the workers by window.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from classwatch.operators import confusion
from classwatch.sources.matrix_text import with_parsed_matrix
from classwatch.streaming.io import start, stream_sink
from classwatch.streaming.monitor import MonitorPaths
from classwatch.streaming.sinks import IdempotentBatchSink, read_published

EVENTS = "start_ms bigint, revision bigint, msg_offset bigint, cells string"
CELLS = "array<struct<true_label: string, prediction: string, n: bigint>>"
WINDOW_STATE = "seen string, cells string, revision bigint"
KEEP_DAYS = 3650


def correct_window(coarse_ms: int, keep_ms: int):
    """The state function of one coarse window.

    It gives a row with ``msg_offset`` for every late partial, and a row with ``revision`` whenever the window is published.
    """

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        start_ms = int(key[0])
        seen, cells, revision = state.get if state.exists else ("[]", "[]", -1)
        seen = set(json.loads(seen))
        counts = {(t, p): n for t, p, n in json.loads(cells)}
        end_ms = start_ms + coarse_ms
        watermark = state.getCurrentWatermarkMs()
        closed = watermark + keep_ms >= end_ms
        events, added = [], False
        if not state.hasTimedOut:
            partials = pd.concat(list(batches)).sort_values("msg_offset", kind="stable")
            for offset, partial, text in zip(partials["msg_offset"], partials["partial"], partials["cells"]):
                if partial in seen:
                    continue
                seen.add(partial)
                added = True
                for c in json.loads(text) if text else []:
                    pair = (c["true_label"], c["prediction"])
                    counts[pair] = counts.get(pair, 0) + c["n"]
                if closed:
                    events.append((start_ms, None, offset, text))
        # partials that came in time may still wait for their window to be published
        publish = closed and (added or revision < 0)
        revision += publish
        if watermark >= end_ms:
            state.remove()
        else:
            state.update((json.dumps(sorted(seen)), json.dumps([[t, p, n] for (t, p), n in counts.items()]), revision))
            # a timeout comes when the watermark has passed it
            state.setTimeoutTimestamp(end_ms - 1 if closed else end_ms - 1 - keep_ms)
        if publish:
            whole = [{"true_label": t, "prediction": p, "n": n} for (t, p), n in counts.items()]
            events.append((start_ms, revision, None, json.dumps(whole)))
        if events:
            yield pd.DataFrame(events, columns=["start_ms", "revision", "msg_offset", "cells"]).astype({"revision": "Int64", "msg_offset": "Int64"})

    return update


def corrected_windows(
    matrix_messages: DataFrame, coarse_seconds: int = confusion.COARSE_WINDOW_SECONDS, keep_days: int = KEEP_DAYS
) -> DataFrame:
    """Late partials and published windows of a stream of partial matrices (see ``correct_window``)."""
    confusion.check_multiple(coarse_seconds, confusion.FINE_WINDOW_SECONDS)
    coarse_ms = int(coarse_seconds) * 1000
    fine = F.unix_millis("window_start")
    keyed = with_parsed_matrix(matrix_messages.withWatermark("window_start", f"{int(keep_days)} days")).select(
        "window_start", (fine - F.pmod(fine, F.lit(coarse_ms))).alias("start_ms"), "msg_offset",
        F.to_json(F.array("query_id", F.col("batch_id").cast("string"), fine.cast("string"))).alias("partial"),
        F.to_json("cells").alias("cells"),
    )
    return keyed.groupBy("start_ms").applyInPandasWithState(
        correct_window(coarse_ms, int(keep_days) * 86_400_000), EVENTS, WINDOW_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def _cells(events: DataFrame, coarse_seconds: int, keep: str) -> DataFrame:
    start_time = F.timestamp_millis("start_ms")
    end_time = start_time + F.expr(f"interval {int(coarse_seconds)} seconds")
    return events.where(F.col(keep).isNotNull()).select(
        start_time.alias("window_start"), end_time.alias("window_end"), keep, F.from_json("cells", CELLS).alias("cells")
    )


def start_corrections(
    matrix_messages: DataFrame, root: str, coarse_seconds: int = confusion.COARSE_WINDOW_SECONDS,
    keep_days: int = KEEP_DAYS, trigger: dict | None = None, partitions: int | None = None,
) -> StreamingQuery:
    """Start the rollup under ``root``; it publishes revisions of windows and, beside them, the late partials."""
    paths = MonitorPaths(root)
    outputs = {
        paths.coarse_cells: lambda batch: _cells(batch, coarse_seconds, "revision"),
        paths.partials: lambda batch: _cells(batch, coarse_seconds, "msg_offset"),
    }
    sink = IdempotentBatchSink(paths.checkpoint, paths.ledger, outputs)
    events = corrected_windows(matrix_messages, coarse_seconds, keep_days)
    writer = stream_sink(events, "parquet", paths.checkpoint, "append", trigger=trigger, foreach_batch=sink)
    return start(writer, matrix_messages.sparkSession, partitions)


def late_partials(spark: SparkSession, root: str) -> DataFrame:
    """The side output: every partial that came after its window was due, once."""
    paths = MonitorPaths(root)
    return read_published(spark, paths.partials, paths.ledger).select("msg_offset", "window_start", "window_end", "cells")


def latest_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The cells of every published window in its latest revision."""
    paths = MonitorPaths(root)
    published = read_published(spark, paths.coarse_cells, paths.ledger)
    last = published.groupBy("window_start", "window_end").agg(F.max_by(F.struct("revision", "cells"), "revision").alias("last"))
    return last.select("window_start", "window_end", "last.revision", F.inline("last.cells")).select(*confusion.CELL_COLUMNS, "revision")
