import datetime as dt

from pyspark.sql import functions as F

from gustguard.functions.text import csv_cells, parse_decimal, parse_local_time


def test_parse_local_time_rejects_impossible_values(spark):
    texts = [
        "2023-01-02 03:04:05",
        "2023-01-02T03:04",
        "2023-01-02 03:04:05.250",
        "2023-02-30 00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 00:00:60",
        "02/01/2023 03:04",
        "",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_local_time(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2023, 1, 2, 3, 4, 5)
    assert got[1] == dt.datetime(2023, 1, 2, 3, 4)
    assert got[2] == dt.datetime(2023, 1, 2, 3, 4, 5, 250000)
    assert got[3:] == [None] * 5


def test_csv_cells_handles_quotes_and_empty_cells(spark):
    lines = ['a,b,c', '"x, y",2,', '"say ""hi""",,3']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(csv_cells(F.col("line"))).collect()]
    assert got == [["a", "b", "c"], ["x, y", "2", ""], ['say "hi"', "", "3"]]


def test_parse_decimal(spark):
    df = spark.createDataFrame([("1.5",), ("-2e3",), ("abc",), ("",), (".5",)], "s string")
    got = [r[0] for r in df.select(parse_decimal(F.col("s"))).collect()]
    assert got == [1.5, -2000.0, None, None, 0.5]
