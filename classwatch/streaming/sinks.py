"""Idempotent micro-batch publishing with a batch ledger.

Every attempt at a micro-batch writes its outputs into a fresh
``query_id=/batch_id=/attempt=`` folder and logs ledger writes (started,
then finished) to a ledger. The current ledger is the latest
write per (query_id, batch_id); older writes are merged away. A batch whose latest write is finished is
computed but not published again when Spark replays it after a restart; an unfinished one is redone
as a new attempt. Readers see only the attempt the ledger marks finished, so
replays never double count and no output is ever deleted. The query id is the
one Spark keeps in the checkpoint, so it survives restarts and a new
checkpoint never reuses old batch ids.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classwatch.sources.latest_rows import LatestRows
from classwatch.streaming.io import checkpoint_query_id, to_messages

LEDGER_SCHEMA = (
    "query_id string, batch_id bigint, attempt string, start_time timestamp, end_time timestamp, written_at timestamp"
)
KEY = ["query_id", "batch_id"]


def nothing_written(error: AnalysisException) -> bool:
    """Whether a read failed only because its folder is missing or empty."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class BatchLedger:
    """Ledger writes of any number of queries; old ones are merged as new ones come in."""

    def __init__(self, path: str):
        self.stored = LatestRows(path, LEDGER_SCHEMA, KEY, ["written_at", "attempt"])

    def record(
        self, spark: SparkSession, query_id: str, batch_id: int, attempt: str, start: dt.datetime, end: dt.datetime | None
    ) -> None:
        row = spark.createDataFrame([(query_id, batch_id, attempt, start, end, _now())], LEDGER_SCHEMA)
        self.stored.append(row.coalesce(1))

    def writes(self, spark: SparkSession) -> DataFrame:
        """The ledger writes that aren't merged yet, and the latest of each older batch."""
        return self.stored.rows(spark)

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per (query_id, batch_id): its latest write."""
        return self.stored.current(spark)

    def finished(self, spark: SparkSession) -> DataFrame:
        """(query_id, batch_id, attempt) of every batch whose latest write is finished."""
        return self.current(spark).where(F.col("end_time").isNotNull()).select(*KEY, "attempt")

    def is_finished(self, spark: SparkSession, query_id: str, batch_id: int) -> bool:
        mine = self.current(spark).where((F.col("query_id") == query_id) & (F.col("batch_id") == batch_id))
        return mine.where(F.col("end_time").isNotNull()).limit(1).count() > 0


@dataclass(frozen=True)
class Topic:
    """A place for messages: any batch format that takes a ``value`` column, such as Kafka, with its options."""

    build: Callable[[DataFrame], DataFrame]
    format: str
    options: dict[str, str]


class IdempotentBatchSink:
    """A ``foreachBatch`` callable: publish each batch once, keyed by (query_id, batch_id).

    ``outputs`` maps an output folder to a function building that output from
    the micro-batch. Empty micro-batches are recorded and publish nothing, but for
    the first one, whose outputs give readers their columns.

    ``topics`` get one JSON message per row that their function builds. What was sent
    can't be taken back, so a batch that is redone sends its messages again: each carries
    ``query_id`` and ``batch_id``, by which readers count it once.
    """

    def __init__(
        self,
        checkpoint: str,
        ledger_path: str,
        outputs: dict[str, Callable[[DataFrame], DataFrame]],
        topics: Sequence[Topic] = (),
    ):
        self.checkpoint = checkpoint
        self.ledger = BatchLedger(ledger_path)
        self.outputs = outputs
        self.topics = topics
        self._query_id: str | None = None
        self._last_finished: int | None = None
        self._loaded = False

    def query_id(self, spark: SparkSession) -> str:
        if self._query_id is None:
            self._query_id = checkpoint_query_id(spark, self.checkpoint)
        return self._query_id

    def last_finished(self, spark: SparkSession) -> int | None:
        """Highest finished batch id of this query, read from the ledger once per process.

        Micro-batches run in order and each records its finish before the next
        starts, so every batch up to this id is finished.
        """
        if not self._loaded:
            qid = self.query_id(spark)
            mine = self.ledger.finished(spark).where(F.col("query_id") == qid)
            self._last_finished = mine.agg(F.max("batch_id")).first()[0]
            self._loaded = True
        return self._last_finished

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        qid = self.query_id(spark)
        done = self.last_finished(spark)
        if done is not None and batch_id <= done:
            # Spark replays a batch that it hasn't committed; its state must be computed and stored again
            batch.write.format("noop").mode("overwrite").save()
            return
        attempt = f"a{uuid.uuid4().hex}"
        start = _now()
        self.ledger.record(spark, qid, batch_id, attempt, start, None)
        # one full pass materializes the micro-batch (and runs its stateful plan) once for every output
        batch = batch.persist()
        try:
            if batch.count() > 0 or batch_id == 0:
                for folder, build in self.outputs.items():
                    target = f"{folder.rstrip('/')}/query_id={qid}/batch_id={batch_id}/attempt={attempt}"
                    build(batch).write.mode("errorifexists").parquet(target)
                for topic in self.topics:
                    keyed = topic.build(batch).withColumns({"query_id": F.lit(qid), "batch_id": F.lit(batch_id)})
                    to_messages(keyed).write.format(topic.format).options(**topic.options).mode("append").save()
        finally:
            batch.unpersist()
        self.ledger.record(spark, qid, batch_id, attempt, start, _now())
        self._last_finished = batch_id if done is None else max(done, batch_id)


def read_published(spark: SparkSession, folder: str, ledger_path: str) -> DataFrame:
    """What an idempotent sink published: only attempts its ledger marks finished."""
    try:
        df = spark.read.option("basePath", folder).parquet(folder)
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return spark.createDataFrame([], "query_id string, batch_id bigint")
    df = df.withColumns({"batch_id": F.col("batch_id").cast("long"), "attempt": F.col("attempt").cast("string")})
    done = BatchLedger(ledger_path).finished(spark)
    return df.join(done, ["query_id", "batch_id", "attempt"], "left_semi").drop("attempt")
