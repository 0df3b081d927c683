"""Column helpers against plain-Python statements of the same rules, on generated inputs."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from classwatch.functions.labels import normalize_label
from classwatch.functions.numbers import parse_decimal
from classwatch.functions.times import parse_event_time, utc_day, window_start_of

WS = " \t\n\r\f"


def expected_label(raw):
    if raw is None:
        return None
    t = raw.strip(WS)
    if t == "":
        return None
    m = re.fullmatch(r"([+-]?)(\d+)(\.0*)?", t)
    if not m:
        return t
    digits = m.group(2).lstrip("0")
    if digits == "":
        return "0"
    return ("-" if m.group(1) == "-" else "") + digits


def expected_decimal(raw):
    if raw is None:
        return None
    t = raw.strip(WS)
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", t):
        return float(t)
    return None


label_text = st.one_of(
    st.integers(-10_000, 10_000).map(str),
    st.tuples(st.integers(0, 999), st.sampled_from(["", ".0", ".00", ".", ".5", ".50"]), st.sampled_from(["", " ", "  ", "\t"]),
              st.sampled_from(["", "0", "00", "+", "-"])).map(lambda t: t[2] + t[3] + str(t[0]) + t[1] + t[2]),
    st.sampled_from(["", " ", "cat", "Cat ", "NaN", "1e3", "2.0.0", "--1", "٣"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(label_text, min_size=1, max_size=40))
def test_normalize_label(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r.n for r in df.select(normalize_label(F.col("raw")).alias("n")).collect()]
    assert got == [expected_label(t) for t in texts]
    again = spark.createDataFrame([(g,) for g in got], "raw string").select(normalize_label(F.col("raw")).alias("n"))
    assert [r.n for r in again.collect()] == got


decimal_text = st.one_of(
    st.floats(0, 5000, allow_nan=False).map(lambda x: f"{x:.3f}"),
    st.tuples(st.integers(0, 999), st.sampled_from(["", ".5", "."]), st.sampled_from(["", " ", "\t"])).map(
        lambda t: t[2] + str(t[0]) + t[1] + t[2]
    ),
    st.sampled_from(["n/a", "NaN", "", "#VALUE!", "-", "NA", "1e5", "Infinity", "0012.50", ".5", "+3"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(decimal_text, min_size=1, max_size=40))
def test_parse_decimal(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r.v for r in df.select(parse_decimal(F.col("raw")).alias("v")).collect()]
    assert got == [expected_decimal(t) for t in texts]


instants = st.datetimes(dt.datetime(1990, 1, 1), dt.datetime(2090, 1, 1))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(instants, st.sampled_from(["space6", "t3z", "whole", "t6", "space1z"])), min_size=1, max_size=30))
def test_parse_event_time_forms(spark, items):
    texts, want = [], []
    for d, form in items:
        if form == "space6":
            texts.append(d.strftime("%Y-%m-%d %H:%M:%S.%f")); want.append(d)
        elif form == "t3z":
            texts.append(d.strftime("%Y-%m-%dT%H:%M:%S.") + f"{d.microsecond // 1000:03d}Z"); want.append(d.replace(microsecond=d.microsecond // 1000 * 1000))
        elif form == "whole":
            texts.append(d.strftime("%Y-%m-%d %H:%M:%S")); want.append(d.replace(microsecond=0))
        elif form == "t6":
            texts.append(d.strftime("%Y-%m-%dT%H:%M:%S.%f")); want.append(d)
        else:
            texts.append(d.strftime("%Y-%m-%d %H:%M:%S.") + f"{d.microsecond // 100000}Z"); want.append(d.replace(microsecond=d.microsecond // 100000 * 100000))
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r.t for r in df.select(F.unix_micros(parse_event_time(F.col("raw"))).alias("t")).collect()]
    epoch = dt.datetime(1970, 1, 1)
    assert got == [(w - epoch) // dt.timedelta(microseconds=1) for w in want]


def test_event_time_rejects_other_shapes(spark):
    bad = ["2026-03-02", "2026-03-02 00:00", "2026-3-2 00:00:01", " 2026-03-02 00:00:01", "2026-03-02 00:00:01.1234567",
           "2026-02-30 00:00:01", "2026-03-02 00:00:01+01:00", "yesterday", None]
    df = spark.createDataFrame([(t,) for t in bad], "raw string")
    assert all(r.t is None for r in df.select(parse_event_time(F.col("raw")).alias("t")).collect())


def test_buckets_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([("2026-03-01 23:59:59.999999Z",), ("2026-03-02 00:00:00Z",)], "raw string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        ts = parse_event_time(F.col("raw"))
        rows = df.select(utc_day(ts).alias("d"), F.unix_micros(window_start_of(ts, 300)).alias("w")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.d for r in rows] == [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
    assert rows[1].w == 1772409600 * 1_000_000 and rows[0].w == rows[1].w - 300 * 1_000_000
