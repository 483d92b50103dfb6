"""Streams that publish closed days and till corrections (all sales are made up)."""

from datetime import date, datetime, timezone
from itertools import permutations

from pyspark.sql import functions as F

from salesfold.streaming import daily_close
from salesfold.streaming.till_corrections import CONFLICT, CORRECTION, STATE_STORE, findings, start_till_corrections, till_conflicts, till_corrections

ONCE = {"availableNow": True}


def at(day, hour=0):
    return datetime(2024, 1, day, hour, tzinfo=timezone.utc)


def test_days_are_published_once_when_they_close(spark, tmp_path):
    schema = "file_name string, line_no long, value string, landed_at timestamp"
    arrived, state = str(tmp_path / "arrived"), str(tmp_path / "state")
    first, second = "sales-20240101-s1-1", "sales-20240102-s1-1"
    deliveries = [
        [(first, 1, "1,p,tea,2.0,1", at(1, 20)), (second, 1, "2,p,tea,1.0,1", at(2, 20)), ("undated", 1, "2,p,tea,1.0,1", at(2, 20))],
        [("sales-20240101-s2-1", 1, "3,p,tea,0.5,2", at(2, 23)), ("sales-20240101-s3-1", 1, "x", at(3)), ("sales-20240101-s3-1", 2, "4,p,tea,7.0,1", at(3))],
        [("sales-20240101-s4-1", 5, "5,p,tea,8.0,1", at(3, 5))],
    ]
    published = []
    for rows in deliveries:  # the stream stops and restarts each time
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(arrived)
        daily_close.start_daily_close(spark.readStream.schema(schema).parquet(arrived), state, str(tmp_path / "checkpoint"), trigger=ONCE).awaitTermination()
        published.append(sorted((r.business_day.day, r.revenue, r.quantity) for r in daily_close.published_totals(spark, state).collect()))
    assert published == [[], [(1, 3.0, 3)], [(1, 3.0, 3)]]
    assert sorted((r.file_name, r.line_no) for r in daily_close.late_lines(spark, state).collect()) == [("sales-20240101-s3-1", 2), ("sales-20240101-s4-1", 5)]
    assert [r.business_day.day for r in daily_close.published_totals(spark, state, at(3, 23)).collect()] == [1]
    assert sorted((r.business_day.day, r.revenue) for r in daily_close.published_totals(spark, state, at(4)).collect()) == [(1, 3.0), (2, 1.0)]


def test_findings_of_one_transaction():
    rows = [(1, "a"), (2, "a"), (3, "b"), (3, "c"), (5, "d")]
    want = [(CONFLICT, 3, 3, "b", "b"), (CONFLICT, 3, 3, "c", "c"), (CORRECTION, 5, 2, "a", "d")]
    assert all(findings(list(order)) == want for order in permutations(rows))


def test_late_uploads_put_corrections_right(spark, tmp_path):
    schema = "transaction_id long, batch_id long, product_id long, category string, price double, quantity long"
    arrived, output = str(tmp_path / "arrived"), str(tmp_path / "out")
    big, nan = 2**60 + 1, float("nan")
    deliveries = [
        [(1, 1, big, "tea", 2.0, 1), (1, 4, big, None, 2.0, 1), (2, 1, None, "milk", nan, 1), (2, 2, None, "milk", nan, 1)],
        [(1, 3, big, "tea", 3.0, 1), (1, 4, big, None, 2.0, 1), (3, 1, 1, "tea", 1.0, 1), (3, 2, 1, "tea", 1.0, 2)],
        [(3, 2, 1, "tea", 1.0, 3)],
    ]
    found = []
    for rows in deliveries:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(arrived)
        start_till_corrections(spark.readStream.schema(schema).parquet(arrived), output, str(tmp_path / "checkpoint"), ONCE).awaitTermination()
        found.append(sorted(tuple(r) for r in till_corrections(spark, output).collect()))
    assert found[0] == [(1, 4, 1, big, big, "tea", None, 2.0, 2.0, 1, 1)]
    one = [(1, 3, 1, big, big, "tea", "tea", 2.0, 3.0, 1, 1), (1, 4, 3, big, big, "tea", None, 3.0, 2.0, 1, 1)]
    assert found[1] == [*one, (3, 2, 1, 1, 1, "tea", "tea", 1.0, 1.0, 1, 2)] and found[2] == one
    assert sorted((r.transaction_id, r.batch_id, r.quantity) for r in till_conflicts(spark, output).collect()) == [(3, 2, 2), (3, 2, 3)]


def test_known_transactions_are_kept_on_disk(spark, tmp_path):
    schema = "transaction_id long, batch_id long, product_id long, category string, price double, quantity long"
    arrived, before = str(tmp_path / "arrived"), spark.conf.get(STATE_STORE)
    spark.createDataFrame([(i, 1, 1, "tea", 1.0, 1) for i in range(50)], schema).write.parquet(arrived)
    start_till_corrections(spark.readStream.schema(schema).parquet(arrived), str(tmp_path / "out"), str(tmp_path / "checkpoint"), ONCE).awaitTermination()
    assert list((tmp_path / "checkpoint" / "state").rglob("*.sst"))
    assert spark.conf.get(STATE_STORE) == before
    assert till_corrections(spark, str(tmp_path / "out")).count() == 0


def test_lines_meet_published_days_without_being_sorted_by_day(spark):
    sales = spark.createDataFrame([(date(2024, 1, d), datetime(2024, 1, 2, tzinfo=timezone.utc)) for d in (1, 2)], "business_day date, landed_at timestamp")
    published = spark.createDataFrame([(date(2024, 1, 1), "tea"), (date(2024, 1, 1), "milk")], "business_day date, category string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the published figures were many
    try:
        marked = daily_close.mark_late(sales, published, 48)
        assert "SortMergeJoin" not in marked._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.business_day.day, r.late) for r in marked.collect()) == [(1, True), (2, False)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_the_day_of_a_line_is_worked_out_once(spark):
    rows = [
        ("sales-20240101-s1-1", 1, "1,p,tea,2.0,1", at(1, 20)),
        ("sales-20240101-s1-1", 1, "1,p,tea,2.0,1", at(1, 20)),
        ("sales-20240102-s1-1", 1, "2,p,tea,1.0,1", at(2, 20)),
        ("sales-20240103-s1-1", 1, "3,p,tea,1.0,1", at(5)),
        ("sales-20240103-s1-1", 2, None, at(5)),
        ("sales-20240103-s2-1", 1, "4,p,tea,1.0,1", None),
        ("sales-20241399-s1-1", 1, "5,p,tea,1.0,1", at(5)),
        ("undated", 1, "6,p,tea,1.0,1", at(5)),
        (None, 1, "7,p,tea,1.0,1", at(5)),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string, landed_at timestamp")
    published = spark.createDataFrame([(date(2024, 1, 2), "tea")], "business_day date, category string")
    marked = daily_close.dated_sales(lines, published, 48)
    plan = marked._jdf.queryExecution().optimizedPlan().toString()
    assert [line.lstrip(" :+-").split()[0] for line in plan.splitlines() if "regexp_extract" in line] == ["Project"]
    assert sorted((r.business_day.day, r.late) for r in marked.collect()) == [(1, False), (1, False), (2, True), (3, True)]


def test_each_delivery_is_read_once_and_any_line_moves_the_clock(spark, tmp_path):
    schema = "file_name string, line_no long, value string, landed_at timestamp"
    arrived, state = str(tmp_path / "arrived"), str(tmp_path / "state")
    reads = spark.sparkContext.accumulator(0)

    def counted(value):
        reads.add(1)
        return value

    deliveries = [
        [],
        [("sales-20240101-s1-1", 1, "1,p,tea,2.0,1", at(1, 20)), ("sales-20240101-s2-1", 1, "2,p,tea,2.0,1", None)],
        [("undated", 1, "x", at(3)), ("undated", 2, None, None)],
    ]
    published = []
    for rows in deliveries:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(arrived)
        lines = spark.readStream.schema(schema).parquet(arrived).withColumn("value", F.udf(counted)("value"))
        daily_close.start_daily_close(lines, state, str(tmp_path / "checkpoint"), trigger=ONCE).awaitTermination()
        published.append([(r.business_day.day, r.revenue) for r in daily_close.published_totals(spark, state).collect()])
    assert published == [[], [], [(1, 2.0)]]
    assert reads.value == 4
