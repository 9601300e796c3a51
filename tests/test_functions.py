from hypothesis import given, settings
from hypothesis import strategies as st

from heatsheet.functions import (
    coerce_double,
    coerce_int,
    is_junk_number,
    iso_date_or_null,
    mean_seconds,
    normalize_date,
    normalize_id,
    normalize_time,
    round_ratio,
)


def one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_normalize_id_examples(spark):
    # Typed IDs made up for the test: padding, white space of several kinds, full-width digits.
    raw = ["swmr1", "swmr001", "swmr123", "swmr0123", "swmrX", None, " swmr07\t", "swmr12 ", "SWMR12", "swmr２３", "swmr0"]
    assert one_col(spark, raw, normalize_id) == [
        "swmr01", "swmr01", "swmr123", "swmr123", "swmrX", None, "swmr07", "swmr12", "SWMR12", "swmr23", "swmr00",
    ]


def test_normalize_date_examples(spark):
    raw = ["2024-02-03 10:00:00", "2024", "17:30:00", None, "2024-02-03", "TBC", " 2024-02-03 10:00:00"]
    assert one_col(spark, raw, normalize_date) == ["2024-02-03", "2024", "17:30:00", None, "2024-02-03", "TBC", " 2024-02-03 10:00:00"]


def test_normalize_time_examples(spark):
    raw = ["17:30:00", "5:30 PM", "6:07:30 PM", "12:05:00 AM", "12:00 PM", "13:00 PM", "5:30 pm", None, "noon"]
    assert one_col(spark, raw, normalize_time) == [
        "17:30:00", "17:30:00", "18:07:30", "00:05:00", "12:00:00", "13:00 PM", "5:30 pm", None, "noon",
    ]


def test_coerce_numeric_examples(spark):
    raw = ["13", "13.0", "13.9", "", None, " 7 ", "abc"]
    assert one_col(spark, raw, coerce_int) == [13, 13, 13, None, None, 7, None]
    assert one_col(spark, raw, coerce_double) == [13.0, 13.0, 13.9, None, None, 7.0, None]
    assert one_col(spark, raw, is_junk_number) == [False, False, False, False, False, False, True]


def test_iso_date(spark):
    import datetime as dt

    assert one_col(spark, ["2025-03-01", "2025-02-30", "TBC", None, "2025-3-1"], iso_date_or_null) == [dt.date(2025, 3, 1), None, None, None, None]


def test_round_ratio_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (-1, 8), (1005, 1000)], "a long, b long")
    got = [r[0] for r in df.select(round_ratio("a", "b", 2, scale=100)).collect()]
    assert got == [12.5, 33.33, 66.67, 0.0, None, -12.5, 100.5]
    got2 = [r[0] for r in df.select(round_ratio("a", "b", 2)).collect()]
    assert got2[-1] == 1.01  # 1.005 rounds up, computed exactly
    means = spark.createDataFrame([(3201 + 3050, 2)], "s long, n long").select(mean_seconds("s", "n")).first()[0]
    assert means == 31.26  # (32.01 + 30.50) / 2 = 31.255 -> 31.26


ids = st.one_of(
    st.none(),
    st.text(alphabet=" \t swmrSWMR0123456789０１x", max_size=10),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(ids, min_size=1, max_size=20))
def test_repairs_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for fn in (normalize_id, normalize_date, normalize_time):
        once = df.select(fn("v").alias("v"))
        twice = once.select(fn("v").alias("v"))
        assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]


def test_normalized_time_sorts_as_time_of_day(spark):
    raw = ["10:00 PM", "5:00 PM", "9:15:00 AM", "12:30 AM", "17:45:00"]
    got = one_col(spark, raw, normalize_time)
    assert sorted(got) == ["00:30:00", "09:15:00", "17:00:00", "17:45:00", "22:00:00"]


def test_line_breaks_and_odd_numbers(spark):
    from pyspark.sql import functions as F

    from heatsheet.functions import text

    rows = spark.createDataFrame([("2024-02-03 10:00:00\n",), ("5:30 PM\n",), ("NaN",), ("Infinity",), ("1e400",), ("13d",), ("13.9",), ("1e300",)], "v string")
    got = rows.select(text.normalize_date("v") == F.col("v"), text.normalize_time("v") == F.col("v"), text.coerce_int("v"), text.is_junk_number("v")).collect()
    assert all(r[0] and r[1] for r in got)
    assert [r[2] for r in got[2:]] == [None, None, None, None, 13, None]
    assert [r[3] for r in got[2:]] == [True, True, True, True, False, False]
