"""The sales table by business day and the history of daily figures (all sales are made up)."""

from datetime import date, datetime, timezone

from salesfold.operators.revenue import line_revenue
from salesfold.operators.validation import parse_sales
from salesfold.plans.sales_table import extend_history, figures_as_known_at, known_figures, load_sales, read_rejected, read_sales

FIRST, SECOND, OTHER = "sales-20240101-s01-1.csv", "sales-20240101-s02-1.csv", "sales-20240102-s01-1.csv"


def lines(spark, **files):
    rows = [(name, i, text) for name, texts in files.items() for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def at(day, hour=0):
    return datetime(2024, 1, day, hour, tzinfo=timezone.utc)


def listing(spark, *rows):
    return spark.createDataFrame(rows, "file_name string, source string, landed_at timestamp")


def test_loading_a_file_again_replaces_its_rows_and_no_others(spark, tmp_path):
    path = str(tmp_path / "sales")
    files = listing(spark, (FIRST, "s01", at(1)), (OTHER, "s01", at(2)))
    load_sales(lines(spark, **{FIRST: ["1,p1,tea,2.0,1", "2,p1,tea,x,1"], SECOND: ["3,p2, milk,1.5,2,note", "3,p2, milk,1.5,2,note"]}), files, path)
    load_sales(lines(spark, **{OTHER: ["transaction_id,", "", "7,p7,,NaN,-1"], "odd": ["8,p8,tea,1,1"]}), files, path)
    day = read_sales(spark, path, date(2024, 1, 1))
    assert sorted((r.file_name, r.line_no, r.source, r.transaction_id, r.category) for r in day.collect()) == [
        (FIRST, 1, "s01", "1", "tea"), (SECOND, 1, None, "3", " milk"), (SECOND, 2, None, "3", " milk"),
    ]
    assert all("business_day=2024-01-01" in name for name in day.inputFiles())
    assert [(r.line_no, r.line, r.reason) for r in read_rejected(spark, path).collect()] == [(2, "2,p1,tea,x,1", "bad_number")]

    # The file comes again without any valid line; then as at first.
    load_sales(lines(spark, **{FIRST: ["1,p1,tea"]}), files, path)
    assert sorted(r.file_name for r in read_sales(spark, path).collect()) == ["odd", SECOND, SECOND, OTHER]
    assert [r.reason for r in read_rejected(spark, path).collect()] == ["too_few_fields"]
    load_sales(lines(spark, **{FIRST: ["1,p1,tea,2.0,1"]}), files, path)
    assert read_sales(spark, path).count() == 5 and read_rejected(spark, path).count() == 0
    assert {r.file_name: r.business_day for r in read_sales(spark, path).collect()}["odd"] is None
    assert read_sales(spark, path, date(2024, 5, 1)).count() == 0


def test_history_answers_for_any_moment(spark, tmp_path):
    path = str(tmp_path / "history")
    files = listing(spark, (FIRST, "s01", at(2)), (SECOND, "s02", at(5)), (OTHER, "s01", at(3)))
    texts = {FIRST: ["1,p,tea,2.0,1", "1,p,milk,1.0,1"], SECOND: ["2,p,tea,0.5,4"], OTHER: ["3,p,tea,9.0,1"]}
    revenue = lambda *names: line_revenue(parse_sales(lines(spark, **{n: texts[n] for n in names})))
    for names in ([SECOND], [FIRST, OTHER], [SECOND]):  # out of order, and one twice
        extend_history(revenue(*names), files, path)
    figures = known_figures(spark, path)
    tea = figures.where("category = 'tea' and business_day = '2024-01-01'").orderBy("known_from").selectExpr("unix_seconds(known_from)", "unix_seconds(known_until)", "revenue", "quantity")
    assert [tuple(r) for r in tea.collect()] == [(at(2).timestamp(), at(5).timestamp(), 2.0, 1), (at(5).timestamp(), None, 4.0, 5)]
    # At any moment the figures equal a recount of the files landed by then.
    for moment, known in ((at(1), []), (at(2), [FIRST]), (at(4), [FIRST, OTHER]), (at(9), [FIRST, SECOND, OTHER])):
        got = {(r.business_day.day, r.category): (r.revenue, r.quantity) for r in figures_as_known_at(figures, moment).collect()}
        want = {}
        for name in known:
            for text in texts[name]:
                _, _, category, price, quantity = text.split(",")
                key = (int(name[12:14]), category)
                r, q = want.get(key, (0, 0))
                want[key] = (r + float(price) * int(quantity), q + int(quantity))
        assert got == want


def test_a_day_of_many_small_files_is_kept_in_few(spark, tmp_path):
    names = [f"sales-20240101-s{i:02}-1.csv" for i in range(40)]
    load_sales(lines(spark, **{name: [f"{i},p,tea,1.0,1", f"{i},p,tea"] for i, name in enumerate(names)}), listing(spark, (FIRST, "s01", at(1))), str(tmp_path))
    assert sorted(r.file_name for r in read_sales(spark, str(tmp_path), date(2024, 1, 1)).collect()) == names
    assert read_rejected(spark, str(tmp_path)).count() == 40
    assert len(list(tmp_path.rglob("*.parquet"))) < 40
