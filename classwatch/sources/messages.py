"""Decoding sample and label messages into the monitor's fixed schemas.

A message value is a JSON object. Decoding is permissive: unknown fields are
ignored and text that is not a JSON object yields null fields (flagged in
``malformed``) instead of failing the job. Cleaning then keeps only complete
records, which also removes malformed messages.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classwatch.functions.labels import normalize_label
from classwatch.functions.numbers import parse_decimal
from classwatch.functions.times import parse_event_time

# The 13 wine features, named as in sample messages, in schema order.
FEATURES = [
    "Alcohol",
    "Malic.acid",
    "Ash",
    "Acl",
    "Mg",
    "Phenols",
    "Flavanoids",
    "Nonflavanoid.phenols",
    "Proanth",
    "Color.int",
    "Hue",
    "OD",
    "Proline",
]
SAMPLE_FIELDS = ["id", *FEATURES, "time_stamp"]
LABEL_FIELDS = ["id", "true_label", "time_stamp"]

# Envelope columns carried through decoding unless a job asks for more.
ENVELOPE = ("msg_offset",)


def q(name: str) -> Column:
    """Column reference that is safe for dotted names such as 'Malic.acid'."""
    return F.col(f"`{name}`")


def _text_schema(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def _literal(text: Column, field: str) -> Column:
    """The number that stands for ``field`` in JSON text, as written.

    Where the name occurs again, perhaps inside another value, the members before the field are
    read one by one; values nested more than four deep hide what follows them.
    """
    number = rf'"{re.escape(field)}"\s*:\s*(-?[0-9][0-9.eE+-]*)\s*[,}}]'
    string = r'"(?:[^"\\]++|\\.)*+"'
    value = rf"(?:[^{{}}\[\]\"]++|{string})*+"
    for _ in range(4):
        value = rf"(?:[^{{}}\[\]\"]++|{string}|[\[{{]{value}[\]}}])*+"
    member = rf"\s*{string}\s*:\s*(?:{string}|[\[{{]{value}[\]}}]|[^{{}}\[\]\",]++)\s*,"
    several = F.regexp_count(text, F.lit(rf'"{re.escape(field)}"\s*:')) > 1
    return F.when(several, F.regexp_extract(text, rf"^\s*\{{(?:{member})*?\s*{number}", 1)).otherwise(F.regexp_extract(text, number, 1))


def as_written(text: Column, field: str, decoded: Column) -> Column:
    """``decoded``, or the literal that stands in ``text`` for a bare number that was rendered anew (2.50 as 2.5)."""
    literal = _literal(text, field)
    rendered = decoded.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$")
    return F.when(rendered & (literal.try_cast("double") == decoded.try_cast("double")), literal).otherwise(decoded)


SEAL = "_seal"
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_object(df: DataFrame, text: Column, kind: T.DataType, name: str) -> DataFrame:
    """Append as ``name`` the JSON object that ``text`` consists of, null for any other text.

    ``kind`` is a struct, or a map of maps to doubles. The parser stops after one value and ignores
    what follows. The text is therefore read as the first of two items of a list, and the second
    holds a checksum of the text: it is found in its place only if nothing but one value stands before it.
    """
    if isinstance(kind, T.StructType):
        kind = T.StructType([*kind.fields, T.StructField(SEAL, T.MapType(T.StringType(), T.DoubleType()))])
    seal = F.xxhash64(text).cast("string")
    items = F.concat(F.lit("["), text, F.lit(f',{{"{SEAL}":{{"'), seal, F.lit('":1}}]'))
    # read in a projection of its own, so that the parser runs once a row
    read = df.withColumn("_items", F.from_json(items, T.ArrayType(kind), STRICT))
    whole = (F.size("_items") == 2) & (F.get("_items", F.lit(1))[SEAL][seal] == 1)
    return read.withColumn(name, F.when(whole, F.get("_items", F.lit(0)))).drop("_items")


def decode_json_text(messages: DataFrame, fields: list[str], value_col: str = "value", literal: Sequence[str] = ()) -> DataFrame:
    """Append ``fields`` as raw text plus a ``malformed`` flag.

    A JSON string gives its content; a bare number or nested value gives its
    JSON text, where numbers with a fraction or exponent are rendered anew, except
    for the fields in ``literal``, which keep them as written; null or a missing field gives null. ``malformed`` is true when
    the value is null or not a JSON object, in which case every field is null.
    """
    # Kafka delivers the value as bytes; text passes through the cast unchanged
    out = with_json_object(messages, F.col(value_col).cast("string"), _text_schema(fields), "_j")
    malformed = F.col("_j").isNull()
    found = {f: F.when(~malformed, F.col("_j").getField(f)) for f in fields}
    written = F.col(value_col).cast("string")
    found |= {f: as_written(written, f, found[f]) for f in literal}
    return out.withColumns({"malformed": malformed} | found).drop("_j")


def decode_samples(messages: DataFrame, keep: Sequence[str] = ENVELOPE) -> DataFrame:
    """Sample messages with typed fields: id as text, features as double, UTC event time.

    Feature text is trimmed and read as a decimal number; 'n/a', 'NaN', '',
    '#VALUE!', '-' and other text become null. Only the envelope columns in
    ``keep`` are carried, so the scan reads nothing else.
    """
    raw = decode_json_text(messages.select(*dict.fromkeys([*keep, "value"])), SAMPLE_FIELDS, literal=["id"])
    if "value" not in keep:
        raw = raw.drop("value")
    typed = {f: parse_decimal(q(f)) for f in FEATURES}
    typed["time_stamp"] = parse_event_time(F.col("time_stamp"))
    return raw.withColumns(typed)


def decode_labels(messages: DataFrame, keep: Sequence[str] = ENVELOPE) -> DataFrame:
    """Label messages decoded as written: id and true_label as text, event time parsed."""
    raw = decode_json_text(messages.select(*dict.fromkeys([*keep, "value"])), LABEL_FIELDS, literal=["id", "true_label"])
    if "value" not in keep:
        raw = raw.drop("value")
    return raw.withColumn("time_stamp", parse_event_time(F.col("time_stamp")))


def complete(fields: list[str]) -> Column:
    """True when none of ``fields`` is null."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & q(f).isNotNull()
    return cond


def keep_complete(decoded: DataFrame, fields: list[str]) -> DataFrame:
    """Rows of ``decoded`` with none of ``fields`` null.

    Written as a generator (one row or none) rather than a filter: a filter
    would be pushed below the decoding projection and re-run the JSON parser
    and every conversion inside its condition.
    """
    cols = decoded.columns
    keep = F.when(complete(fields), F.array(F.struct(*[q(c).alias(c) for c in cols])))
    return decoded.select(F.inline(keep))


def clean_samples(messages: DataFrame, keep: Sequence[str] = ENVELOPE) -> DataFrame:
    """Decoded samples with no null field (id, every feature, time_stamp)."""
    return keep_complete(decode_samples(messages, keep).drop("malformed"), SAMPLE_FIELDS)


def clean_labels(messages: DataFrame, keep: Sequence[str] = ENVELOPE) -> DataFrame:
    """Decoded labels with a normalized true_label and no null field."""
    decoded = decode_labels(messages, keep).withColumn("true_label", normalize_label(F.col("true_label")))
    return keep_complete(decoded.drop("malformed"), LABEL_FIELDS)


def null_fields(fields: list[str]) -> Column:
    """Names of the fields that are null, in schema order."""
    flags = F.array(*[F.when(q(f).isNull(), F.lit(f)) for f in fields])
    return F.filter(flags, lambda x: x.isNotNull())
