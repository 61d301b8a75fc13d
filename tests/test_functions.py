"""Column expressions: readings of feed text that hold in any session time
zone and under either ANSI setting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylens import functions as P
from paylens import settings


@pytest.fixture()
def times(spark):
    texts = ["2025-01-01T00:00:00", "2024-12-31T23:59:59", "2025-03-09T02:30:00", "2025-06-30T21:15:00", None]
    return spark.createDataFrame([(t,) for t in texts], "t string")


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Asia/Tokyo"])
def test_calendar_fields_are_utc_whatever_the_session_zone(spark, times, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ts = P.wall_clock_utc(F.col("t"))
        rows = times.select(
            "t", P.utc_date(ts).alias("day"), P.utc_hour(ts).alias("hour"), P.utc_year(ts).alias("year"),
            F.unix_seconds(ts).alias("epoch"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for r in rows:
        if r.t is None:
            assert r.day is None and r.hour is None and r.epoch is None
            continue
        wall = dt.datetime.fromisoformat(r.t)
        assert r.day == wall.date() and r.hour == wall.hour and r.year == wall.year
        assert r.epoch == int(wall.replace(tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_readers_fail_under_either_ansi_setting(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("1,50",)], "x string")
        with pytest.raises(Exception, match="cannot read decimal"):
            df.select(P.money(F.col("x"))).collect()
        with pytest.raises(Exception, match="cannot read int"):
            spark.createDataFrame([("2.0",)], "x string").select(P.quantity(F.col("x"))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_lenient_readings(spark):
    rows = spark.createDataFrame(
        [(" FALSE ", "\tNo ", "  12 ", "  Caixa de  Som "), ("0", "yes", "101", None), ("\tfalse", "x", "n/a", "✓ ok")],
        "status string, verdict string, score string, product string",
    ).select(
        P.status_flag(F.col("status")).alias("s"),
        P.verdict_boolean(F.col("verdict")).alias("v"),
        P.score_value(F.col("score")).alias("sc"),
        P.product_key(F.col("product")).alias("p"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (False, False, 12, "caixa de som"),
        (None, True, None, None),
        (None, None, None, "✓ ok"),
    ]


def test_recommended_settings_apply_to_a_builder():
    class Recorder:
        def __init__(self):
            self.seen = {}

        def config(self, key, value):
            self.seen[key] = value
            return self

    builder = settings.configure(Recorder(), {"spark.sql.shuffle.partitions": "64"})
    assert builder.seen["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert builder.seen["spark.sql.shuffle.partitions"] == "64"
