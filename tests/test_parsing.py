import datetime as dt

from pyspark.sql import functions as F

from taxilane.functions.parsing import parse_double, parse_int, parse_timestamp
from taxilane.sources.raw import trim_column_names


def _one(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_integer_text(spark):
    got = _one(spark, parse_int, ["5", " 600 ", "+7", "-3", "1.7", "1.0", "12e3", "x", "", None,
                                  "2147483647", "2147483648", "1,5", "\t42\n"])
    assert got == [5, 600, 7, -3, None, None, None, None, None, None, 2147483647, None, None, 42]


def test_decimal_text(spark):
    got = _one(spark, parse_double, ["-73.981", " 2.5 ", "12e3", "1E-2", "NaN", "Infinity", "1e999",
                                     "$5.00", "1..5", "-73.9.81", "1,5", "", "x", None, "+4"])
    assert got == [-73.981, 2.5, 12000.0, 0.01, None, None, None, None, None, None, None, None, None,
                   None, 4.0]


def test_timestamp_text(spark):
    got = _one(spark, parse_timestamp, ["2013-01-01 00:00:00", "2013-02-29 10:00:00", "2013-13-01 00:00:00",
                                        "2013-1-1 0:0:0", "2013/05/02 10:11:12", "bad", "",
                                        " 2013-01-01 00:00:00", "2012-02-29 23:59:59"])
    assert got == [dt.datetime(2013, 1, 1), None, None, None, None, None, None, None,
                   dt.datetime(2012, 2, 29, 23, 59, 59)]


def test_header_names_are_trimmed(spark):
    df = spark.createDataFrame([(1, 2)], "` fare_amount` int, `tip_amount ` int")
    assert trim_column_names(df).columns == ["fare_amount", "tip_amount"]


def test_parsed_timestamp_is_zoneless(spark):
    df = spark.createDataFrame([("2013-03-10 02:30:00",)], "s string").select(parse_timestamp("s").alias("t"))
    assert df.schema["t"].dataType.simpleString() == "timestamp_ntz"
    assert df.select(F.hour("t")).first()[0] == 2
