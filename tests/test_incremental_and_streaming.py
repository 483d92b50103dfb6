"""Upserts, restartable incremental runs and the streaming queries."""

import os

import pytest

from salesfold.plans import versions
from salesfold.streaming import folder_stream


def put(folder, name, lines, mtime):
    os.makedirs(folder, exist_ok=True)
    staged = os.path.join(folder, "." + name + ".tmp")
    with open(staged, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    os.utime(staged, (mtime, mtime))
    os.replace(staged, os.path.join(folder, name))


# Made-up sales files for the tests, with some deliberately malformed lines.
FILES = [
    ("d1.csv", ["transaction_id,product_id,category,price,quantity", "1,1,a,1.50,2", "2,1,b,2.00,1", "3,1,a,x,1"]),
    ("d2.csv", ["4,1,a,1.00,1", "5,1,c,3.00,3", "6,1,c,3.00"]),
    ("d3.csv", ["7,1,b,2.00,-1", "8,1,a,1.50,2"]),
]
EXPECTED = {"a": (7.0, 5), "b": (0.0, 0), "c": (9.0, 3)}


def as_dict(df):
    return {r.category: (round(r.revenue, 6), r.quantity) for r in df.collect()}


def test_streaming_totals_and_quarantine_survive_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    totals, quarantine = str(tmp_path / "totals"), str(tmp_path / "quarantine")
    ck_totals, ck_rejects = str(tmp_path / "ck_t"), str(tmp_path / "ck_r")

    def start():
        return (
            folder_stream.start_category_totals(spark, landing, totals, ck_totals),
            folder_stream.start_rejects(spark, landing, quarantine, ck_rejects),
        )

    queries = start()
    put(landing, *FILES[0], mtime=1_000)
    for q in queries:
        q.processAllAvailable()
    for q in queries:
        q.stop()
    queries = start()
    put(landing, *FILES[1], mtime=2_000)
    put(landing, *FILES[2], mtime=3_000)
    for q in queries:
        q.processAllAvailable()
        q.stop()
    assert as_dict(folder_stream.latest_totals(spark, totals)) == EXPECTED
    rejects = sorted((r.file_name, r.line, r.reason) for r in folder_stream.quarantine(spark, quarantine).collect())
    assert rejects == [("d1.csv", "3,1,a,x,1", "bad_number"), ("d2.csv", "6,1,c,3.00", "too_few_fields")]


def test_running_totals_stream_keeps_only_its_newest_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder_stream, "KEPT_VERSIONS", 2)
    landing, totals = str(tmp_path / "landing"), str(tmp_path / "totals")
    for i, (name, lines) in enumerate(FILES):
        put(landing, name, lines, mtime=1_000 * (i + 1))
    query = folder_stream.start_category_totals(spark, landing, totals, str(tmp_path / "state"), max_files_per_trigger=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert versions.committed_versions(spark, totals) == [2, 3]
    assert as_dict(folder_stream.latest_totals(spark, totals)) == EXPECTED


def test_new_files_are_listed_by_few_tasks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(60):
        (tmp_path / "in" / f"{i}.csv").write_text("a,b\n")
    query = folder_stream.start_rejects(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state"))
    query.processAllAvailable()
    query.stop()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 8
    assert folder_stream.quarantine(spark, str(tmp_path / "out")).count() == 60
