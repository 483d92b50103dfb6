"""Re-sent files, corrected till rows, late files and best sellers, with expected rows written out (all made up)."""

from datetime import datetime, timezone

from salesfold.operators.duplicates import resent_files
from salesfold.operators.till import conflicting_rows, current_rows, reconcile_feeds
from salesfold.operators.totals import best_sellers, late_file_restatements
from salesfold.plans.feed_queries import report_without_resends, update_till_table

TILL = "transaction_id long, batch_id long, price double, quantity long"
SALES = "category string, revenue double, quantity long"


def landed(spark, **files):
    rows = [(name, datetime.fromisoformat(at).replace(tzinfo=timezone.utc)) for name, at in files.items()]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp")


def test_copies_need_the_same_order_and_the_first_landed_counts(spark, tmp_path):
    texts = {
        "a": ["1,1,tea,2.0,1", "2,1,milk,1.0,1"],
        "b": ["transaction_id,x", "1,1,tea,2.0,1", "", " 2,1,milk,1.0,1"],
        "c": ["2,1,milk,1.0,1", "1,1,tea,2.0,1"],
        "d": ["3,1,tea,5.0,1"],
    }
    rows = [(f, i + 1, line) for f, lines in texts.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    files = landed(spark, a="2024-01-02", b="2024-01-01", c="2024-01-03")
    assert [tuple(r) for r in resent_files(lines, files).collect()] == [("a", "b")]
    report = report_without_resends(lines, files, str(tmp_path / "report"), str(tmp_path / "left-out"))
    assert [tuple(r) for r in report.orderBy("pos").collect()] == [("tea", 9.0, 3, 1), ("milk", 2.0, 2, 2)]


def test_till_table_is_the_same_in_any_order_of_batches(spark, tmp_path):
    first = [(1, 1, 2.0, 1), (1, 1, 2.0, 1), (2, 1, None, 3)]
    second = [(1, 2, 2.5, 1), (3, 2, 1.0, 1), (3, 2, 1.0, 2)]
    for name, batches in (("forth", [first, second, second]), ("back", [second, first])):
        for batch in batches:
            latest = update_till_table(spark, str(tmp_path / name), spark.createDataFrame(batch, TILL))
        assert sorted(tuple(r) for r in current_rows(latest).collect()) == [(1, 2, 2.5, 1), (2, 1, None, 3)]
        assert sorted(tuple(r) for r in conflicting_rows(latest).collect()) == [(3, 2, 1.0, 1), (3, 2, 1.0, 2)]


def test_feeds_are_compared_per_category(spark):
    files = spark.createDataFrame([("tea", 2.0, 1), ("tea", 3.0, 1), ("odd", float("nan"), 1)], SALES)
    till = spark.createDataFrame([("tea", 4.5, 1), ("milk", 1.0, 2)], SALES)
    got = {r.category: tuple(r)[1:] for r in reconcile_feeds(files, till).collect()}
    assert got["tea"] == (2, 1, 5.0, 4.5, 0.5, 2, 1, 1)
    assert got["milk"] == (0, 1, 0.0, 1.0, -1.0, 0, 2, -2)
    assert str(got["odd"][2]) == "nan" and got["odd"][3] == 0.0


def test_late_files_restate_their_day(spark):
    names = ["sales-20240101-a", "sales-20240101-b", "sales-20240102-a", "unlisted-20240101"]
    sales = spark.createDataFrame([(n, "tea", 1.5, 1) for n in names], f"file_name string, {SALES}")
    files = landed(spark, **{names[0]: "2024-01-02T23:59:59", names[1]: "2024-01-03", names[2]: "2024-01-03"})
    got = [tuple(r) for r in late_file_restatements(sales, files).collect()]
    assert [(str(day), *rest) for day, *rest in got] == [("2024-01-01", "tea", 1.5, 3.0, 1, 2)]


def test_best_sellers_rank_within_their_category(spark):
    rows = [("tea", 5.0, 1, "p1"), ("tea", 2.0, 1, "p3"), ("tea", 3.0, 1, "p3"), ("tea", 1.0, 1, "p2"), ("milk", 1.0, 1, "p9")]
    got = best_sellers(spark.createDataFrame(rows, f"{SALES}, product_id string"), 2)
    assert sorted(tuple(r) for r in got.collect()) == [("milk", 1, "p9", 1.0, 1), ("tea", 1, "p1", 5.0, 1), ("tea", 2, "p3", 5.0, 2)]
