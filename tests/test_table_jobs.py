"""Jobs over small tables that the tests build, with expected rows written out (all made up)."""

from datetime import datetime, timezone

from salesfold.plans import table_queries
from salesfold.plans.report_job import saved_totals_report

# Some lines are deliberately malformed.
LINES = {
    "a.csv": ["transaction_id,product_id,category,price,quantity", "1,1,tea,1.5,2", "2,1,tea,0.25,4", "3,1,milk,x,1", ""],
    "b.csv": ["4,1,tea,2.0,-1", "5,1,milk,1.0,3", "6,1,milk"],
}
LANDED = datetime(2024, 1, 2, tzinfo=timezone.utc)


def landed_tables(spark, folder):
    rows = [(name, i + 1, line) for name, lines in LINES.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no long, value string").write.parquet(f"{folder}/txn_lines.parquet")
    files = [(name, "till", LANDED) for name in ("a.csv", "b.csv", "empty.csv")]
    spark.createDataFrame(files, "file_name string, source string, landed_at timestamp").write.parquet(f"{folder}/landed_files.parquet")
    return str(folder)


def test_totals_per_file_and_category(spark, tmp_path):
    got = table_queries.table_file_category_totals(spark, landed_tables(spark, tmp_path))
    rows = sorted((r.file_name, r.category, r.revenue, r.quantity) for r in got.collect())
    assert rows == [("a.csv", "tea", 4.0, 6), ("b.csv", "milk", 3.0, 3), ("b.csv", "tea", -2.0, -1)]


def test_every_line_of_a_listed_file_is_accounted_for(spark, tmp_path):
    got = table_queries.table_file_line_accounting(spark, landed_tables(spark, tmp_path))
    rows = sorted((r.file_name, r.n_lines, r.n_skipped, r.n_valid, r.n_rejected) for r in got.collect())
    assert rows == [("a.csv", 5, 2, 2, 1), ("b.csv", 3, 0, 2, 1), ("empty.csv", 0, 0, 0, 0)]


def test_till_totals_per_batch(spark, tmp_path):
    rows = [(1, 1, "tea", 1.5, 2), (1, 1, "tea", 1.5, 2), (2, 1, None, 1.0, 1), (3, 2, "tea", None, 1), (4, 2, "tea", 2.0, 3)]
    till = spark.createDataFrame(rows, "transaction_id long, batch_id long, category string, price double, quantity long")
    till.write.parquet(str(tmp_path / "pos_sales.parquet"))
    got = table_queries.typed_batch_totals(spark, str(tmp_path))
    assert sorted((r.batch_id, r.category, r.revenue, r.quantity) for r in got.collect()) == [(1, "", 1.0, 1), (1, "tea", 6.0, 4), (2, "tea", 6.0, 3)]


def test_saved_totals_of_several_runs_become_one_report(spark, tmp_path):
    for run, text in {"one": "tea\t4.00\t6\nmilk\t1.50\t1\n", "two": "milk\t3.00\t3\n"}.items():
        (tmp_path / run).mkdir()
        (tmp_path / run / "part-00000").write_text(text, encoding="utf-8")
    got = saved_totals_report(spark, str(tmp_path)).orderBy("pos").collect()
    assert [(r.pos, r.category, r.revenue, r.quantity) for r in got] == [(1, "milk", 4.5, 4), (2, "tea", 4.0, 6)]
