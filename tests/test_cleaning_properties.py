"""Cleaning rules against a plain-Python statement of the same rules, on random text.

The strings are random, drawn from characters that make numbers, signs,
exponents, white space and words likely to collide.
"""

from __future__ import annotations

import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wardlens.functions import charge_amount, readmission_flag

SPACE = " \t\n\r\f\v"
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
TOKENS = list("0123456789+-.eE $,_d") + list(SPACE) + ["yes", "No", "nan", "inf"]
TEXT = st.lists(st.sampled_from(TOKENS), max_size=10).map("".join)


def charge_by_hand(text: str | None):
    if text is None:
        return None
    t = text.strip(SPACE)
    if not NUMBER.fullmatch(t):
        return None
    value = decimal.Decimal(t)
    if value.adjusted() > 20:
        return None
    cents = value.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return cents if abs(cents) < decimal.Decimal("1e16") else None


def flag_by_hand(text: str | None):
    if text is None:
        return None
    if re.fullmatch(r"[0-9]+", text) and "\n" not in text:
        value = int(text)
        return value if value < 2**63 else None
    word = text.strip(SPACE).lower()
    return {"yes": 1, "no": 0}.get(word)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=60))
def test_rules_match_plain_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = df.orderBy("i").select(charge_amount("v").alias("c"), readmission_flag("v").alias("f")).collect()
    for value, row in zip(values, got):
        assert row.c == charge_by_hand(value), repr(value)
        assert row.f == flag_by_hand(value), repr(value)
