"""Jobs give the same result when tasks fail and are retried.

A separate Spark process runs with ``local[2,3]`` (tasks may be retried) and a
test-only Python predicate that fails the first attempt of every scan task, as a
lost executor would.  The report, the quarantine and the row numbering must equal
those of a run without failures.
"""

import json
import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent(
    """
    import json, sys, tempfile
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F
    from pyspark.sql.types import BooleanType
    from salesfold import scan_lines, sort_by_revenue
    from salesfold.plans.report_job import totals_and_rejects

    spark = (SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ckpt-"))

    def fail_first_attempt(value):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("first attempt fails on purpose")
        return True

    flaky = F.udf(fail_first_attempt, BooleanType())

    def run(lines):
        totals, rejects = totals_and_rejects(lines)
        ordered = sort_by_revenue(totals)
        return {
            "report": sorted([r.category, r.revenue, r.quantity, r.pos] for r in ordered.collect()),
            "rejects": sorted([r.file_name, r.line, r.reason] for r in rejects.collect()),
        }

    lines = scan_lines(spark, sys.argv[1])
    clean = run(lines)
    retried = run(lines.where(flaky(F.col("value"))))
    print(json.dumps({"same": clean == retried, "n": len(clean["report"]), "rejects": len(clean["rejects"])}))
    """
)


def test_results_survive_task_retries(tmp_path):
    root = tmp_path / "in"
    root.mkdir()
    # made-up sales files, a few lines deliberately malformed
    for f in range(4):
        body = [f"{i},1,cat{(i * 3 + f) % 7},{(i % 9) + 0.5},{i % 4}" for i in range(500)]
        body += ["1,1,x,n/a,1", "short,line", f"9,9,y,1.0,{f}.5"]
        (root / f"f{f}.csv").write_text("\n".join(body) + "\n")
    import salesfold

    package_root = os.path.dirname(os.path.dirname(os.path.abspath(salesfold.__file__)))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([package_root, os.environ.get("PYTHONPATH", "")]))
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, str(root)], capture_output=True, text=True, env=env, timeout=600
    )
    assert done.returncode == 0, done.stderr[-2000:]
    result = json.loads(done.stdout.strip().splitlines()[-1])
    assert result == {"same": True, "n": 7, "rejects": 12}
