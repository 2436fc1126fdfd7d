import pytest
from pyspark.sql import functions as F

from jobledger.functions.hours import entry_hours, is_unparsable, parse_wallclock, planned_hours


@pytest.mark.parametrize(
    "text, hours",
    [
        ("02:00", 2.0),
        ("01:30", 1.5),
        ("64:00", 64.0),
        ("01:90", 2.5),
        ("-1:30", -0.5),
        (" 1 : 15", 1.25),
        ("01:30:00", 0.0),
        ("1.5", 0.0),
        ("2h", 0.0),
        ("", 0.0),
        (None, 0.0),
    ],
)
def test_planned_hours(spark, text, hours):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(planned_hours(F.col("t"))).first()[0] == hours


@pytest.mark.parametrize(
    "start, end, hours",
    [
        ("2026-01-05T08:00:00", "2026-01-05T10:30:00", 2.5),
        ("2026-01-05T12:00:00", "2026-01-05T11:00:00", 0.0),
        ("2026-01-05T08:00:00", None, 0.0),
        ("2026-01-05T08:00:00", "  ", 0.0),
        ("bad", "2026-01-05T10:00:00", None),
        ("2025-02-30T10:00:00", "2025-03-01T10:00:00", None),
        ("2026-01-05 08:00", " 2026-01-05T09:15 ", 1.25),
        ("05/03/2025 16:30", "2026-01-05T09:15:00", None),
        ("2026-1-05T08:00:00", "2026-01-05T09:00:00", None),
        ("2026-03-29T01:00:00", "2026-03-29T04:00:00", 3.0),
    ],
)
def test_entry_hours(spark, start, end, hours):
    df = spark.createDataFrame([(start, end)], "s string, e string")
    assert df.select(entry_hours(F.col("s"), F.col("e"))).first()[0] == hours


def test_missing_is_not_unparsable(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("x",), ("2026-01-05T08:00",)], "t string")
    got = [r[0] for r in df.select(is_unparsable(F.col("t"))).collect()]
    assert got == [False, False, False, True, False]
    parsed = df.select(parse_wallclock(F.col("t"))).collect()[-1][0]
    assert str(parsed) == "2026-01-05 08:00:00"
