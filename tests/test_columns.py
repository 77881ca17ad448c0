"""Shared column expressions against plain Python statements of the same rules, on generated text."""

from __future__ import annotations

import math
import re
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockflow.functions.columns import MONTH_ABBREVIATIONS, month_key, padded_id, tolerant_ceil
from stockflow.operators import deliveries as dl

MONTHS = st.one_of(
    st.builds(lambda m, y: f"{m:02d}/{y:04d}", st.integers(0, 14), st.integers(1990, 2099)),
    st.builds(lambda y, m: f"{y:04d}-{m:02d}", st.integers(1990, 2099), st.integers(0, 14)),
    st.builds(lambda m, y: f"{m}-{y:02d}", st.sampled_from(MONTH_ABBREVIATIONS + ["Jan", "sep", "XYZ"]),
              st.integers(0, 99)),
    st.text(alphabet="0123456789/- abcJANjan", max_size=9),
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _month(text: str | None) -> str | None:
    if text is None:
        return None
    t = text.strip().upper()
    if re.fullmatch(r"[0-9]{2}/[0-9]{4}", t):
        year, month = t[3:], int(t[:2])
    elif re.fullmatch(r"[0-9]{4}-[0-9]{2}", t):
        year, month = t[:4], int(t[5:])
    elif re.fullmatch(r"[A-Z]{3}-[0-9]{2}", t):
        if t[:3] not in MONTH_ABBREVIATIONS:
            return None
        year, month = "20" + t[4:], MONTH_ABBREVIATIONS.index(t[:3]) + 1
    else:
        return None
    return f"{year}-{month:02d}" if 1 <= month <= 12 else None


@SETTINGS
@given(st.lists(st.one_of(MONTHS, st.none()), min_size=1, max_size=40))
def test_month_key(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "m string")
    got = [r[0] for r in df.select(month_key("m")).collect()]
    assert got == [_month(v) for v in values]


def _real_date(text: str | None) -> bool:
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return False
    try:
        date.fromisoformat(text)
    except ValueError:
        return False
    return True


def _bad_number(text: str | None, whole: bool) -> bool:
    if text is None or text.strip(" ") == "":
        return False
    pattern = r"[+-]?[0-9]+" if whole else r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
    return re.fullmatch(pattern, text.strip(" ")) is None


DATES = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1999, 2030), st.integers(0, 13),
              st.integers(0, 32)),
    st.text(alphabet="0123456789-/ ", max_size=11),
)
NUMBERS = st.one_of(st.text(alphabet="0123456789.,+- ", max_size=7), st.integers(-999, 9999).map(str))


@SETTINGS
@given(st.lists(st.tuples(st.one_of(DATES, st.none()), st.one_of(NUMBERS, st.none()),
                          st.one_of(NUMBERS, st.none())), min_size=1, max_size=40))
def test_date_and_number_checks(spark, rows):
    df = spark.createDataFrame(rows, "d string, quality_rating string, qty_delivered string")
    got = df.select(dl._real_date(F.col("d")), dl._bad_number("quality_rating"),
                    dl._bad_number("qty_delivered")).collect()
    assert [tuple(r) for r in got] == [(_real_date(d), _bad_number(r, False), _bad_number(q, True))
                                       for d, r, q in rows]


@SETTINGS
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=40))
def test_tolerant_ceil(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(tolerant_ceil(F.col("x"))).collect()]
    expected = [int(round(v)) if abs(v - round(v)) <= 1e-9 else math.ceil(v) for v in values]
    assert got == expected


def test_padded_id_never_truncates(spark):
    df = spark.createDataFrame([(1,), (999,), (1000,), (123456,)], "n bigint")
    assert [r[0] for r in df.select(padded_id("TRAN-", F.col("n"), 3)).collect()] == \
        ["TRAN-001", "TRAN-999", "TRAN-1000", "TRAN-123456"]
