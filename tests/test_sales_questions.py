"""Price slips, price quantiles, typing errors, missing uploads and matched sales (all sales are made up)."""

import random
from datetime import date
from itertools import combinations

from salesfold.operators.prices import daily_price_summaries, price_slips, price_spread
from salesfold.operators.till import match_feed_lines
from salesfold.operators.totals import sales_rollup
from salesfold.operators.typos import category_typos
from salesfold.operators.uploads import missing_uploads


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_typos_equal_a_comparison_of_all_names(spark):
    rng = random.Random(3)
    names = {"".join(rng.choice("abß語") for _ in range(rng.randint(1, 9))): rng.choice([1, 3, 200, 400]) for _ in range(150)}
    names |= {"x" * 150 + "y" + "z" * 150: 1, "x" * 150 + "z" * 150: 300}
    sales = spark.createDataFrame([(name,) for name, n in names.items() for _ in range(n)], "category string")
    got = {(r.category, r.suggested): (r.distance, r.lines, r.suggested_lines) for r in category_typos(sales).collect()}
    want = {}
    for a, b in combinations(names, 2):
        a, b = sorted((a, b), key=names.get)
        if names[b] >= 100 * names[a] and edits(a, b) <= 2:
            want[a, b] = (edits(a, b), names[a], names[b])
    assert got == want and len(got) > 50


def test_typos_are_compared_without_case_spaces_and_form(spark):
    rows = [("Café",)] * 150 + [(" Café ",)] * 50 + [("caffé",), ("",), ("Cafés",)]
    got = category_typos(spark.createDataFrame(rows, "category string")).collect()
    assert sorted(map(tuple, got)) == [("caffé", "café", 1, 1, 200), ("cafés", "café", 1, 1, 200)]


def test_price_slips(spark):
    prices = {"a": [2.0, 2.0, 3.0, 10.0, 0.4, 9.9, 0.0, -1.0, float("nan"), float("inf")], "b": [0.0, float("nan")], "c": [1.0, 5.0]}
    sales = spark.createDataFrame([(p, x) for p, xs in prices.items() for x in xs], "product_id string, price double")
    got = sorted(tuple(r) for r in price_slips(sales).collect())
    assert got == [("a", -1.0, 2.0), ("a", 0.0, 2.0), ("a", 0.4, 2.0), ("a", 10.0, 2.0), ("a", float("inf"), 2.0), ("c", 5.0, 1.0)]


def test_any_range_of_days_is_answered_from_daily_summaries(spark):
    rng = random.Random(4)
    rows = [(f"sales-202401{day:02}-x", rng.choice(["tea", "milk"]), round(rng.lognormvariate(2, 1), 2)) for day in range(1, 11) for _ in range(3000)]
    sales = spark.createDataFrame(rows + [("undated", "tea", 1.0), ("sales-20240101-x", "tea", float("nan"))], "file_name string, category string, price double")
    summaries = daily_price_summaries(sales).cache()
    assert summaries.count() == 20
    for first, last in ((1, 10), (3, 3), (4, 9)):
        for r in price_spread(summaries, date(2024, 1, first), date(2024, 1, last)).collect():
            own = sorted(p for name, category, p in rows if category == r.category and first <= int(name[12:14]) <= last)
            assert r.n == len(own)
            for q, price in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
                ranks = [i for i, p in enumerate(own, 1) if p == price]
                assert ranks[0] - 0.01 * r.n <= -(-q * r.n // 1) <= ranks[-1] + 0.01 * r.n


def test_missing_uploads_at_both_ends_of_the_period(spark):
    days = {"s1": [1, 2, 6], "s2": [3], "s3": range(1, 8)}
    rows = [(f"sales-202402{day:02}-{source}-1.csv", source) for source, own in days.items() for day in own]
    rows += [(".sales-20240220-s1-1.csv", "s1"), ("sales-20240221-x.csv", None), ("other.csv", "s9"), ("sales-20240231-x.csv", "s1"), rows[0]]
    got = missing_uploads(spark.createDataFrame(rows, "file_name string, source string")).collect()
    assert sorted((r.source, r.first_day.day, r.last_day.day, r.days) for r in got) == [("s1", 3, 5, 3), ("s1", 7, 7, 1), ("s2", 1, 2, 2), ("s2", 4, 7, 4)]
    assert missing_uploads(spark.createDataFrame(rows[-3:-2], "file_name string, source string")).count() == 0


def test_equal_sales_pair_off_one_to_one(spark):
    schema = "product_id string, category string, price double, quantity long"
    tea, odd = ("p1", "tea", 2.0, 1), ("p2", "", float("nan"), -1)
    got = match_feed_lines(spark.createDataFrame([tea] * 3 + [odd], schema), spark.createDataFrame([tea, odd, odd, ("p1", "Tea", 2.0, 1)], schema))
    assert sorted((r.category, r.matched, r.file_only, r.till_only) for r in got.collect()) == [("", 1, 0, 1), ("Tea", 0, 0, 1), ("tea", 1, 2, 0)]


def test_subtotals_differ_from_unknown_values(spark):
    sales = spark.createDataFrame([("sales-20240101-a", "tea", 1.005, 1), ("undated", "tea", 2.0, 2)], "file_name string, category string, revenue double, quantity long")
    files = spark.createDataFrame([("undated", "s1")], "file_name string, source string")
    got = {tuple(r)[:6]: (r.revenue, r.quantity) for r in sales_rollup(sales, files).collect()}
    assert len(got) == 2 * 6 + 2 and got[False, False, False, None, None, None][1] == 3
    assert got[True, False, False, None, None, None] == (2.0, 2) and got[False, True, False, None, None, None][1] == 1
    assert sales_rollup(sales.limit(0), files).count() == 0
