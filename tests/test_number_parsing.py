"""Property test: Java-style number parsing against an independent plain-Python reading.

The plain reading here writes Java's floating-point literal grammar out as a
regular expression and evaluates matches with Python's ``float`` /
``float.fromhex``; integers must be ASCII digits with an optional sign and fit
in 64 bits.
"""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesfold.functions.numbers import java_double, strict_long
from salesfold.functions.text import JAVA_TRIM_CHARS, java_trim

_PAD = "".join(chr(c) for c in range(0x21))
_DECIMAL = re.compile(r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?[fFdD]?", re.ASCII)
_HEX = re.compile(r"([+-]?)0[xX]((?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+))[pP]([+-]?\d+)[fFdD]?", re.ASCII)
_SPECIAL = re.compile(r"([+-]?)(NaN|Infinity)")


def java_rule_double(text):
    t = text.strip(_PAD)
    if _SPECIAL.fullmatch(t):
        sign, word = _SPECIAL.fullmatch(t).groups()
        if word == "NaN":
            return math.nan
        return -math.inf if sign == "-" else math.inf
    if _DECIMAL.fullmatch(t) and t.isascii():
        return float(t.rstrip("fFdD"))
    match = _HEX.fullmatch(t)
    if match:
        sign, digits, exponent = match.groups()
        mantissa = digits if "." in digits else digits + "."
        value = float.fromhex(f"0x{mantissa}p{exponent}")
        return -value if sign == "-" else value
    return None


def java_rule_long(text):
    if re.fullmatch(r"[+-]?[0-9]+", text) and text.isascii():
        value = int(text)
        if -(2**63) <= value < 2**63:
            return value
    return None


_TOKENS = list("0123456789+-.eEdDfFxXpPaAnNiItyl_, \t") + ["NaN", "Infinity", "inf", "0x", "1e", "\u0662", "\u3000", "\x01", "\x7f"]
number_text = st.one_of(
    st.lists(st.sampled_from(_TOKENS), max_size=10).map("".join),
    st.from_regex(r"[ \t]?[+-]?(\d{1,4}\.?\d{0,3}|\.\d{1,3})([eE][+-]?\d{1,3})?[fFdD]?[ ]?", fullmatch=True),
    st.from_regex(r"[+-]?0[xX]([0-9a-fA-F]{1,3}\.?[0-9a-fA-F]{0,2}|\.[0-9a-fA-F]{1,2})([pP][+-]?\d{1,2})?[dD]?", fullmatch=True),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
)


def same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@settings(max_examples=10, deadline=None)
@given(st.lists(number_text, min_size=50, max_size=300))
def test_java_double_matches_plain_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(java_double(F.col("t")).alias("v")).collect()]
    for text, value in zip(texts, got):
        assert same(value, java_rule_double(text)), repr(text)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(number_text, st.integers(-(2**64), 2**64).map(str)), min_size=50, max_size=300))
def test_strict_long_matches_plain_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(strict_long(F.col("t")).alias("v")).collect()]
    for text, value in zip(texts, got):
        assert value == java_rule_long(text), repr(text)


def line_rule_outcome(text):
    """The line rules written out in plain Python, for comparison."""
    line = text.strip(_PAD)
    if line == "" or line.startswith("transaction_id"):
        return ("skipped", None, None, None)
    fields = line.rstrip(",").split(",") if line.rstrip(",") else []
    if len(fields) < 5:
        return ("too_few_fields", None, None, None)
    price, quantity = java_rule_double(fields[3]), java_rule_long(fields[4])
    if price is None or quantity is None:
        return ("bad_number", None, None, None)
    return ("valid", fields[2], price, quantity)


field = st.one_of(number_text, st.sampled_from(["", " a ", '"x', "cat", "Ü", "n/a", "transaction_id"]))
sales_line = st.lists(field, min_size=0, max_size=7).map(",".join).map(
    lambda s: s if len(s) % 3 else " " + s + "\t"
)


@settings(max_examples=10, deadline=None)
@given(st.lists(sales_line, min_size=50, max_size=300))
def test_line_classification_matches_plain_rules(spark, lines):
    from salesfold import classify_lines

    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_no bigint, value string")
    got = {r.line_no: (r.outcome, r.category, r.price, r.quantity) for r in classify_lines(df).collect()}
    for i, text in enumerate(lines):
        want = line_rule_outcome(text)
        outcome, category, price, quantity = got[i]
        assert (outcome, category, quantity) == (want[0], want[1], want[3]), repr(text)
        assert same(price, want[2]), repr(text)


def totals_rule(text):
    """Saved-totals line rule in plain Python: None when the line is dropped."""
    key, _, rest = text.partition("\t")
    fields = rest.rstrip("\t").split("\t") if rest.rstrip("\t") else [""]
    if len(fields) != 2:
        return None
    return (key, java_rule_double(fields[0]), java_rule_long(fields[1]))


totals_field = st.one_of(
    st.sampled_from(["", "lighting", " a b ", "Ü", "NaN", "-0.00", "12.50", "Infinity", "7", "-3", "1e3"]),
    st.integers(-(10**12), 10**12).map(str),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda f: f"{f:.2f}"),
)
totals_line = st.lists(totals_field, min_size=0, max_size=5).map("\t".join)


@settings(max_examples=10, deadline=None)
@given(st.lists(totals_line, min_size=20, max_size=200))
def test_totals_lines_match_plain_rule(spark, lines):
    from salesfold.sources.totals_text import parse_totals_lines

    ruled = [totals_rule(t) for t in lines]
    usable = [t for t, r in zip(lines, ruled) if r is None or (r[1] is not None and r[2] is not None)]
    df = spark.createDataFrame([(t,) for t in usable], "value string")
    got = sorted((r.category, repr(r.revenue), r.quantity) for r in parse_totals_lines(df).collect())
    want = sorted((r[0], repr(r[1]), r[2]) for r in map(totals_rule, usable) if r is not None)
    assert got == want


def test_kept_totals_line_with_bad_quantity_fails(spark):
    import pytest

    from salesfold.sources.totals_text import parse_totals_lines

    df = spark.createDataFrame([("a\t1.00\t2",), ("b\t1.00\t2.5",)], "value string")
    with pytest.raises(Exception, match="bad quantity"):
        parse_totals_lines(df).collect()


def test_trimming_takes_control_characters_and_spaces_only(spark):
    inner = ["", "a", "a b", "\u00a0x\u00a0", "é!", "日本"]
    texts = [None, *(f"{left}{x}{right}" for x in inner for left in ("", " ", "\t\x01") for right in ("", "\x1f", " \r"))]
    got = spark.createDataFrame([(x,) for x in texts], "t string").select("t", java_trim(F.col("t")).alias("trimmed")).collect()
    assert [r.trimmed for r in got] == [x and x.strip(JAVA_TRIM_CHARS) for x in texts]
