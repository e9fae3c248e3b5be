import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapsift.functions.dates import lenient_timestamp, normalize_date
from snapsift.operators.articles import wrapped_processing_date

UTC = dt.timezone.utc

LENIENT = [
    ("2016", dt.datetime(2016, 1, 1)),
    ("2016-1-5", dt.datetime(2016, 1, 5)),
    (" 2016-01-05 ", dt.datetime(2016, 1, 5)),
    ("2016-02-30", None),
    ("2016-99-99", None),
    ("05/01/2019", None),
    ("2016-01-05 01:02:03.123456", dt.datetime(2016, 1, 5, 1, 2, 3, 123456)),
    ("2016-01-05T01:02:03-03", dt.datetime(2016, 1, 5, 4, 2, 3)),
    ("2016-01-05T01:02:03+0100", dt.datetime(2016, 1, 5, 0, 2, 3)),
    ("2016-01-05T01:02:03.5+01:00", dt.datetime(2016, 1, 5, 0, 2, 3, 500000)),
    ("2016-1-5 1:2:3Z", dt.datetime(2016, 1, 5, 1, 2, 3)),
    ("2016-01-05T01:02", None),
    (None, None),
]


def _utc(spark, col, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], T.StructType(
        [T.StructField("i", T.IntegerType()), T.StructField("v", T.StringType())]))
    out = df.select("i", F.date_format(col(F.col("v")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect()
    return {r.i: r.t for r in out}


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_lenient_parse_is_utc(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = _utc(spark, lambda c: F.to_utc_timestamp(lenient_timestamp(c), F.current_timezone()), [v for v, _ in LENIENT])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = {i: (e.strftime("%Y-%m-%d %H:%M:%S.%f") if e else None) for i, (_, e) in enumerate(LENIENT)}
    assert got == want


STRICT = [
    ('{"$date": "2021-04-14T01:54:30.642Z"}', dt.datetime(2021, 4, 14, 1, 54, 30, 642000)),
    ('{"date": "2021-04-14T01:54:30Z"}', dt.datetime(2021, 4, 14, 1, 54, 30)),
    ('{"$date": null, "date": "2021-04-14"}', dt.datetime(2021, 4, 14)),
    ('{"$date": {"$numberLong": "1618364070642"}}', None),
    ('"  2020-03-07 "', dt.datetime(2020, 3, 7)),
    ('"2021-03-14T12:02:38"', dt.datetime(2021, 3, 14, 12, 2, 38)),
    ('"None"', None),
    ('"null"', None),
    ('""', None),
    ('"NULL"', None),
    ('"2021-03-14 12:02:38"', None),
    ('"2021-03-14T12:02:38.123456Z"', None),
    ('"2021-03-14T12:02:38+01:00"', None),
    ("1618364070642", None),
    ("null", None),
]


def test_strict_article_dates(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(STRICT)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", normalize_date(F.parse_json("v")).alias("t")).collect()}
    assert got == {i: e for i, (_, e) in enumerate(STRICT)}


def test_processing_date_wrap_ends_in_z_in_any_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([('{"$date": "2020-10-29T10:35:56.472Z"}',), ('"junk"',)], "v string")
        got = [r.p for r in df.select(wrapped_processing_date(F.parse_json("v")).alias("p")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2020-10-29T10:35:56Z", None]
