"""Totals, rounding, report order, skipping, formatting and metrics."""

import math

import pytest

from salesfold import (
    category_metric,
    category_totals,
    collapse_totals,
    format_report,
    line_revenue,
    merge_totals,
    skip_rows,
    sort_by_revenue,
    typed_line_revenue,
)

SALES_SCHEMA = "category string, price double, quantity bigint"

# Typed sales rows with ties after rounding, half cents, dust and a NaN price.
ROUNDING_ROWS = [
    ("b", 10.004, 1),
    ("a", 10.001, 1),
    ("B", 10.0, 1),
    ("half", 1.005, 1),
    ("dust", 0.004, 1),
    ("dust", 0.004, 1),
    ("refund", 5.0, -2),
    ("big", 5000000000.25, 1),
    ("poison", math.nan, 1),
    ("poison", 1.0, 1),
]


def report(spark, rows):
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    ordered = sort_by_revenue(category_totals(line_revenue(sales)))
    return [r.value for r in format_report(ordered).orderBy("pos").collect()]


def test_worked_example(spark):
    rows = [("electronics", 300.0, 2), ("books", 15.0, 5), ("electronics", 300.0, 1), ("toys", 25.0, 4), ("books", 15.0, 3)]
    assert report(spark, rows) == ["electronics\t900.00\t3", "books\t120.00\t8", "toys\t100.00\t4"]


def test_rounding_after_summing_and_before_sorting(spark):
    assert report(spark, ROUNDING_ROWS) == [
        "poison\tNaN\t2",
        "big\t5000000000.25\t1",
        "B\t10.00\t1",
        "a\t10.00\t1",
        "b\t10.00\t1",
        "half\t1.01\t1",
        "dust\t0.01\t2",
        "refund\t-10.00\t-2",
    ]


def test_tiny_negative_prints_as_zero_and_quantity_is_64_bit(spark):
    assert report(spark, [("a", -0.001, 1)]) == ["a\t0.00\t1"]
    assert report(spark, [("a", 1.0, 2147483647), ("a", 1.0, 1)]) == ["a\t2147483648.00\t2147483648"]


def test_both_infinities_make_nan(spark):
    assert report(spark, [("x", math.inf, 1), ("x", -math.inf, 1), ("y", math.inf, 1)]) == [
        "x\tNaN\t2",
        "y\tInfinity\t1",
    ]


def test_skip_rows_keeps_place(spark):
    sales = spark.createDataFrame(ROUNDING_ROWS, SALES_SCHEMA)
    ordered = sort_by_revenue(category_totals(line_revenue(sales)))
    skipped = skip_rows(ordered, 1).orderBy("pos").collect()
    assert [r.category for r in skipped][:2] == ["big", "B"]
    assert [r.pos for r in skipped] == list(range(2, 9))
    with pytest.raises(ValueError):
        skip_rows(ordered, -1)


def test_merge_of_any_split_equals_one_pass(spark):
    sales = line_revenue(spark.createDataFrame(ROUNDING_ROWS[:8] * 3, SALES_SCHEMA))
    whole = {r.category: (r.revenue, r.quantity) for r in category_totals(sales).collect()}
    parts = [category_totals(sales.where(f"length(category) % 3 = {k}")) for k in range(3)]
    merged = {r.category: (r.revenue, r.quantity) for r in merge_totals(*parts).collect()}
    assert whole.keys() == merged.keys()
    for key, (rev, qty) in whole.items():
        assert merged[key][1] == qty
        assert math.isclose(merged[key][0], rev, rel_tol=1e-12)


def test_collapse_sums_quantity_not_revenue(spark):
    totals = spark.createDataFrame(
        [("a", 10.0, 1), ("a", 10.001, 2), ("a", 5.0, 4), ("", 1.0, 1), ("b", 2.0, 1), ("n", math.nan, 1), ("n", math.nan, 2)],
        "category string, revenue double, quantity bigint",
    )
    got = sorted((r.category, r.revenue, r.quantity) for r in collapse_totals(totals).collect() if r.category != "n")
    assert got == [("", 1.0, 1), ("a", 5.0, 4), ("a", 10.0, 3), ("b", 2.0, 1)]
    nan_rows = [r for r in collapse_totals(totals).collect() if r.category == "n"]
    assert len(nan_rows) == 1 and nan_rows[0].quantity == 3


def test_metrics(spark):
    sales = spark.createDataFrame(
        [("electronics", 300.0, 2), ("books", 15.0, 5), ("electronics", 300.0, 1), ("toys", 25.0, 4), ("books", 15.0, 3),
         ("n", math.nan, 1), ("n", 2.0, 1)],
        SALES_SCHEMA,
    )
    avg = {r.category: r.value for r in category_metric(sales, "avg_price").collect()}
    assert avg["electronics"] == 300.0 and avg["books"] == 15.0 and avg["toys"] == 25.0 and math.isnan(avg["n"])
    total = {r.category: r.value for r in category_metric(sales).collect()}
    assert total["electronics"] == 900.0
    median = {r.category: r.value for r in category_metric(sales, "median_price").collect()}
    assert median["n"] == 2.0 and median["books"] == 15.0
    with pytest.raises(ValueError):
        category_metric(sales, "max_price")


def test_avg_price_is_exact_for_decimal_prices(spark):
    prices = [0.1] * 7 + [0.2] * 3
    sales = spark.createDataFrame([("c", p, 1) for p in prices], SALES_SCHEMA).repartition(5)
    (row,) = category_metric(sales, "avg_price").collect()
    assert row.value == 0.13


def test_median_rank_within_tolerance(spark):
    prices = [float((i * 7919) % 1000) for i in range(5001)]
    sales = spark.createDataFrame([("c", p, 1) for p in prices], SALES_SCHEMA).repartition(7)
    (row,) = category_metric(sales, "median_price").collect()
    ranked = sorted(prices)
    n = len(ranked)
    target = math.ceil(n / 2)
    ranks = [i + 1 for i, p in enumerate(ranked) if p == row.value]
    assert any(abs(r - target) <= 0.01 * n for r in ranks)


def test_typed_rows_drop_missing_numbers_and_blank_category(spark):
    rows = spark.createDataFrame(
        [(1, 1, None, 2.0, 3), (2, 1, "a", None, 1), (3, 1, "a", 1.0, None), (4, 2, "a", 1.5, -2), (4, 2, "a", 1.5, -2)],
        "transaction_id bigint, batch_id bigint, category string, price double, quantity bigint",
    )
    got = sorted(typed_line_revenue(rows).collect())
    assert [tuple(r) for r in got] == [(1, 1, "", 6.0, 3), (4, 2, "a", -3.0, -2), (4, 2, "a", -3.0, -2)]


def test_category_variants_against_brute_force(spark):
    import unicodedata

    from salesfold import category_variants

    composed = "übergrößen"
    decomposed = unicodedata.normalize("NFD", composed)
    names = [composed, composed, decomposed, "Übergrößen", " übergrößen\t", "ubergroßen", "books", "BOOKS", "Books ",
             "toys", "", " ", "ÉCLAIR", "éclair"]
    sales = spark.createDataFrame([(n, 1.0, 1) for n in names], SALES_SCHEMA)
    got = sorted(tuple(r) for r in category_variants(sales).collect())

    counts = {}
    for n in names:
        counts[n] = counts.get(n, 0) + 1
    groups = {}
    for c, n in counts.items():
        key = unicodedata.normalize("NFC", c.strip("".join(chr(x) for x in range(0x21)))).casefold()
        groups.setdefault(key, []).append((c, n))
    want = sorted(
        (c, n, max(members, key=lambda m: (m[1], m[0].encode()))[0], len(members))
        for members in groups.values() if len(members) > 1 for c, n in members
    )
    assert got == want
    assert ("ubergroßen", 1) not in [(r[0], r[1]) for r in got]


def test_numbering_is_consecutive_over_many_partitions(spark):
    from pyspark.sql import functions as F

    from salesfold.operators.ordering import number_in_order

    df = spark.range(20000).select((F.col("id") * 7919 % 20000).alias("k")).repartition(9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_in_order(df, [F.col("k").desc()], "pos")
        rows = numbered.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r.pos for r in rows) == list(range(1, 20001))
    assert all(r.pos == 20000 - r.k for r in rows)



def test_business_day_totals(spark):
    import datetime

    from salesfold.operators.totals import business_day_totals

    rows = [
        ("sales-20260314-s07-000-00042.csv", "a", 2.0, 1),
        ("sales-20260314-s07-000-00042.csv", "a", 3.0, 2),
        ("sales-20260314-s01-000-00001-resend.csv", "a", 1.0, 1),
        (".sales-20261003-s17-000-00001.csv", "b", 5.0, 5),
        ("sales-20261399-s01-000-00001.csv", "b", 7.0, 7),
        ("notes.csv", "b", 1.0, 1),
    ]
    df = spark.createDataFrame(rows, "file_name string, category string, revenue double, quantity bigint")
    got = sorted(business_day_totals(df).collect(), key=lambda r: (str(r.business_day), r.category))
    assert [tuple(r) for r in got] == [
        (datetime.date(2026, 3, 14), "a", 6.0, 4),
        (datetime.date(2026, 10, 3), "b", 5.0, 5),
        (None, "b", 8.0, 8),
    ]


def test_numbering_keeps_caller_columns_with_common_names(spark):
    from pyspark.sql import functions as F

    from salesfold.operators.ordering import number_in_order

    df = spark.createDataFrame([(3, "x", 1), (1, "y", 2), (2, "z", 3)], "_id int, _part string, _offset int").repartition(3)
    rows = sorted(number_in_order(df, [F.col("_id").asc()], "pos").collect(), key=lambda r: r.pos)
    assert [(r._id, r._part, r._offset, r.pos) for r in rows] == [(1, "y", 2, 1), (2, "z", 3, 2), (3, "x", 1, 3)]



def test_repeated_transactions(spark):
    from salesfold.operators.duplicates import repeated_transactions

    # made-up till-feed rows: re-sends, a correction, NULL fields and a single row
    rows = [(1, 1, 10, "a", 1.0, 1), (1, 1, 10, "a", 1.0, 1), (1, 1, 10, "a", 1.0, 1),
            (2, 1, None, None, None, 2), (2, 1, None, None, None, 2), (2, 1, None, None, None, 3),
            (3, 2, 11, "b", 2.0, 1)]
    df = spark.createDataFrame(rows, "transaction_id bigint, batch_id bigint, product_id bigint, "
                                     "category string, price double, quantity bigint")
    got = sorted(tuple(r) for r in repeated_transactions(df).collect())
    assert got == [(1, 3, 1), (2, 3, 2)]
