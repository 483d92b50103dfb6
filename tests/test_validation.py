"""Line rules: which lines are skipped, valid or rejected, and the typed fields."""

import math

import pytest
from pyspark.sql import Row

from salesfold import classify_lines, clean_lines, parse_sales, rejected_lines, reject_reason_counts

# Made-up sales lines for the test, many deliberately malformed.
# Each case: line text -> "skipped", a reject reason, or (category, price, quantity).
CASES = [
    ("", "skipped"),
    (" \t ", "skipped"),
    ("transaction_id,product_id,category,price,quantity", "skipped"),
    (" transaction_id7,1,a,1.0,1", "skipped"),
    ("TRANSACTION_ID,product_id,category,price,quantity", "bad_number"),
    ("\t1,1,a,1.5,2 \u0001", ("a", 1.5, 2)),
    ("1,1,a,1.5", "too_few_fields"),
    ("1,1,a,1.5,", "too_few_fields"),
    (",,,,", "too_few_fields"),
    ("1,1,a,1.5,,x", "bad_number"),
    ("1,1,a,1.5,2,extra", ("a", 1.5, 2)),
    ("x,,a,1.5,2", ("a", 1.5, 2)),
    ("1,1,,1.5,2", ("", 1.5, 2)),
    ("1,1, A ,1.5,2", (" A ", 1.5, 2)),
    ('1,1,"a",1.5,2', ('"a"', 1.5, 2)),
    ('1,1,"a,b",1.5,2', "bad_number"),
    ("1,1,a,,2", "bad_number"),
    ("1,1,a, 1.5 ,2", ("a", 1.5, 2)),
    ("1,1,a,1e2,+2", ("a", 100.0, 2)),
    ("1,1,a,2d,007", ("a", 2.0, 7)),
    ("1,1,a,12.50d,1", ("a", 12.5, 1)),
    ("1,1,a,.5,1", ("a", 0.5, 1)),
    ("1,1,a,0x1p3,0", ("a", 8.0, 0)),
    ("1,1,a,NaN,1", ("a", math.nan, 1)),
    ("1,1,a,-Infinity,1", ("a", -math.inf, 1)),
    ("1,1,a,Infinity,1", ("a", math.inf, 1)),
    ("1,1,a,1e999,1", ("a", math.inf, 1)),
    ("1,1,a,nan,1", "bad_number"),
    ("1,1,a,inf,1", "bad_number"),
    ("1,1,a,Inf,1", "bad_number"),
    ("1,1,a,n/a,1", "bad_number"),
    ("1,1,a,$9.99,1", "bad_number"),
    ("1,1,a,9,99,1", ("a", 9.0, 99)),
    ("1,1,a,-1.5,-2", ("a", -1.5, -2)),
    ("1,1,a,1.5, 2", "bad_number"),
    ("1,1,a,1.5,2.0", "bad_number"),
    ("1,1,a,1.5,9223372036854775807", ("a", 1.5, 9223372036854775807)),
    ("1,1,a,1.5,9223372036854775808", "bad_number"),
    ("1,1,a,1.5,٢", "bad_number"),
    ("1,1,a, 1.5,1", "bad_number"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [Row(line_no=i, value=text) for i, (text, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "line_no bigint, value string")
    return {r.line_no: r for r in classify_lines(df).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_line_outcome(classified, index):
    text, expected = CASES[index]
    row = classified[index]
    if isinstance(expected, str):
        assert row.outcome == expected, text
        assert row.category is None and row.price is None and row.quantity is None
    else:
        assert row.outcome == "valid", text
        category, price, quantity = expected
        assert row.category == category
        assert (math.isnan(row.price) and math.isnan(price)) or row.price == price
        assert row.quantity == quantity


def test_outcomes_partition_the_lines(spark):
    rows = [Row(file_name="f", line_no=i, value=text) for i, (text, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    n_clean = clean_lines(df).count()
    assert n_clean == parse_sales(df).count() + rejected_lines(df).count()
    assert n_clean == len(CASES) - sum(1 for _, e in CASES if e == "skipped")
    counts = {r.reason: r.n_lines for r in reject_reason_counts(df).collect()}
    assert counts == {
        "too_few_fields": sum(1 for _, e in CASES if e == "too_few_fields"),
        "bad_number": sum(1 for _, e in CASES if e == "bad_number"),
    }


def test_rejects_keep_trimmed_line_and_carried_columns(spark):
    df = spark.createDataFrame([("f.csv", 3, "  1,1,a,oops,1\r")], "file_name string, line_no bigint, value string")
    assert rejected_lines(df).collect() == [Row(file_name="f.csv", line_no=3, line="1,1,a,oops,1", reason="bad_number")]


def test_plan_parses_each_line_once(spark):
    df = spark.createDataFrame([("1,1,a,1.5,2",)], "value string")
    plan = parse_sales(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan
    filter_lines = [ln for ln in plan.splitlines() if "Filter" in ln]
    assert filter_lines and all("split" not in ln for ln in filter_lines)


def test_duplicate_files_against_brute_force(spark):
    from salesfold import duplicate_files

    files = {
        "a.csv": ["transaction_id,x", "1,1,a,1.0,1", "2,1,b,2.0,2", "bad line"],
        "a-resend.csv": ["﻿2,1,b,2.0,2\r", "1,1,a,1.0,1\r", "bad line\r"],
        "b.csv": ["1,1,a,1.0,1", "2,1,b,2.0,2"],
        "c.csv": ["1,1,a,1.0,1", "1,1,a,1.0,1", "2,1,b,2.0,2"],
        "d.csv": ["transaction_id,x", "   "],
        "e.csv": [""],
    }
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    from salesfold.sources.text_lines import lines_from_table

    df = lines_from_table(spark.createDataFrame(rows, "file_name string, line_no bigint, value string"))
    got = sorted(tuple(r) for r in duplicate_files(df).collect())

    def counted(texts):
        out = []
        for i, t in enumerate(texts):
            t = t.lstrip("﻿") if i == 0 else t
            t = t.strip("".join(chr(c) for c in range(0x21)))
            if t and not t.startswith("transaction_id"):
                out.append(t)
        return sorted(out)

    contents = {name: counted(texts) for name, texts in files.items()}
    want = []
    for name, content in contents.items():
        same = sorted(n for n, c in contents.items() if c == content)
        if content and len(same) > 1:
            want.append((name, len(content), same[0], len(same)))
    assert got == sorted(want)
    assert {r[0] for r in got} == {"a.csv", "a-resend.csv"}



def test_source_line_quality(spark):
    from salesfold import file_line_accounting
    from salesfold.operators.validation import source_line_quality

    lines = spark.createDataFrame(
        [("f1", 1, "transaction_id,a"), ("f1", 2, "1,1,a,1.0,1"), ("f1", 3, "1,1,a,x,1"),
         ("f2", 1, "1,1,b,2.0,2"), ("f3", 1, "   "), ("f4", 1, "bad")],
        "file_name string, line_no bigint, value string",
    )
    files = spark.createDataFrame(
        [("f1", "till-1"), ("f2", "till-1"), ("f3", None), ("f4", "till-2"), ("f5", None)],
        "file_name string, source string",
    )
    got = {r.source: tuple(r)[1:] for r in source_line_quality(file_line_accounting(lines, files)).collect()}
    assert got == {"till-1": (2, 4, 1, 2, 1, 1 / 3), None: (2, 1, 1, 0, 0, None), "till-2": (1, 1, 0, 0, 1, 1.0)}
