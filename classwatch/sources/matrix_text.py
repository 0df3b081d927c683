"""Reading confusion matrices written as JSON text.

A matrix is ``{true_label: {predicted_label: count}}``. Writers differ: counts
may be integers or decimals such as ``5.0`` and zero cells may be written out.
Text is parsed as a nested map of doubles and accepted only when every count
is a non-negative whole number that a bigint holds; anything else (null, empty, truncated
or otherwise shaped text) is unusable and yields no cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classwatch.sources.messages import decode_json_text, with_json_object

MATRIX_MESSAGE_FIELDS = ["query_id", "batch_id", "window_start", "window_end", "confusion_matrix"]
MATRIX_TEXT_SCHEMA = T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))

CELL = T.StructType(
    [
        T.StructField("true_label", T.StringType()),
        T.StructField("prediction", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def _valid_count(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (v >= 0) & (v == F.floor(v)) & (v < F.lit(2.0**63))


def _usable(m: Column) -> Column:
    return m.isNotNull() & F.forall(
        F.map_values(m),
        lambda inner: inner.isNotNull() & F.forall(F.map_values(inner), _valid_count),
    )


def matrix_cells_array(m: Column) -> Column:
    """Cells of a parsed matrix as ``array<struct<true_label, prediction, n>>``."""
    return F.flatten(
        F.transform(
            F.map_entries(m),
            lambda row: F.transform(
                F.map_entries(row["value"]),
                lambda cell: F.struct(
                    row["key"].alias("true_label"),
                    cell["key"].alias("prediction"),
                    cell["value"].cast("long").alias("n"),
                ),
            ),
        )
    )


def matrix_classes(m: Column) -> Column:
    """Every key of a parsed matrix, outer or inner, sorted and distinct."""
    inner_keys = F.flatten(F.transform(F.map_values(m), lambda inner: F.map_keys(inner)))
    return F.array_sort(F.array_distinct(F.concat(F.map_keys(m), inner_keys)))


def _with_matrix(df: DataFrame, text_col: str) -> DataFrame:
    """Append the parsed matrix as ``_m``, null when the text is unusable."""
    raw = with_json_object(df, F.col(text_col), MATRIX_TEXT_SCHEMA, "_raw")
    return raw.withColumn("_m", F.when(_usable(F.col("_raw")), F.col("_raw"))).drop("_raw")


def with_parsed_matrix(df: DataFrame, text_col: str = "confusion_matrix") -> DataFrame:
    """Append ``cells`` and ``classes`` (null when the text is unusable).

    The text is parsed in its own projection and checked in the next one, so
    the JSON parser runs once per row.
    """
    return _with_matrix(df, text_col).withColumns(
        {"cells": matrix_cells_array(F.col("_m")), "classes": matrix_classes(F.col("_m"))}
    ).drop("_m")


def explode_cells(df: DataFrame, keep: list[str], text_col: str = "confusion_matrix") -> DataFrame:
    """One row per message and written cell: ``keep`` columns plus true_label, prediction, n.

    The cells are built inside the generator. From a finished column Spark would derive
    a filter on its size and parse every matrix a second time for it.
    """
    return _with_matrix(df, text_col).select(*keep, F.inline(matrix_cells_array(F.col("_m"))))


def decode_matrix_messages(messages: DataFrame) -> DataFrame:
    """Matrix messages read back from a topic: ``msg_offset``, the batch that sent them, window bounds and matrix text.

    The result has the columns that the rollup and metric stages read. Text that is no
    such message gives nulls.
    """
    raw = decode_json_text(messages.select("msg_offset", "value"), MATRIX_MESSAGE_FIELDS)
    return raw.select(
        "msg_offset",
        "query_id",
        F.col("batch_id").try_cast("long").alias("batch_id"),
        F.try_to_timestamp("window_start").alias("window_start"),
        F.try_to_timestamp("window_end").alias("window_end"),
        "confusion_matrix",
    )
