"""Plan shape and invariants that must hold at any scale."""

from salesfold import classify_lines, format_report, scan_lines, sort_by_revenue
from salesfold.plans.report_job import totals_and_rejects, totals_from_lines


def _lines(tmp_path):
    # made-up sales files with a few deliberately malformed lines
    root = tmp_path / "in"
    root.mkdir()
    for f in range(6):
        body = [f"{i},1,cat{(i * 7 + f) % 13},{(i % 50) + 0.25:.2f},{(i % 5) - 1}" for i in range(300)]
        body += ["bad,line", "1,1,x,n/a,1", "transaction_id,a,b,c,d"]
        (root / f"f{f}.csv").write_text("\n".join(body) + "\n")
    return str(root)


def test_flagship_plan_is_jvm_only_with_partial_aggregation(spark, tmp_path):
    totals = totals_from_lines(classify_lines(scan_lines(spark, _lines(tmp_path))))
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_report_does_not_depend_on_partitioning(spark, tmp_path):
    lines = scan_lines(spark, _lines(tmp_path))
    reports = []
    for n in (1, 3, 11):
        shuffled = lines.repartition(n)
        ordered = sort_by_revenue(totals_from_lines(classify_lines(shuffled)))
        reports.append([r.value for r in format_report(ordered).orderBy("pos").collect()])
    assert reports[0] == reports[1] == reports[2]
    assert len(reports[0]) == 13


def test_one_pass_totals_equal_plain_totals(spark, tmp_path):
    lines = scan_lines(spark, _lines(tmp_path))
    totals, rejects = totals_and_rejects(lines)
    plain = totals_from_lines(classify_lines(lines))
    assert sorted(tuple(r) for r in totals.collect()) == sorted(tuple(r) for r in plain.collect())
    assert rejects.count() == 12
