"""Command line: run a salesfold job with ``spark-submit`` or ``python -m salesfold``.

Examples::

    spark-submit --py-files salesfold.zip salesfold/__main__.py report \\
        --input /data/landing --report /data/out/report \\
        --totals /data/out/totals --rejects /data/out/rejects
    python -m salesfold aggregate --input /data/landing --totals /data/out/totals
    python -m salesfold sort --totals /data/out/totals --report /data/out/report
    python -m salesfold metric --metric avg_price --input /data/landing --report /data/out/avg
    python -m salesfold incremental --input /data/landing --state /data/state
    python -m salesfold stream --input /data/landing --totals /data/running \\
        --quarantine /data/quarantine --checkpoint /data/stream-checkpoints

The session comes from ``spark-submit`` (or a local one when run with plain
Python); its ``spark.checkpoint.dir`` must name a folder all executors share.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from salesfold.sources.text_lines import ANY_AGE
from salesfold.plans import incremental, report_job
from salesfold.streaming import folder_stream


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesfold", description="Sales-file reports on Spark.")
    jobs = parser.add_subparsers(dest="job", required=True)

    report = jobs.add_parser("report", help="landing folder to totals, quarantine and one ordered report")
    report.add_argument("--input", required=True)
    report.add_argument("--report", required=True)
    report.add_argument("--totals")
    report.add_argument("--rejects")

    aggregate = jobs.add_parser("aggregate", help="landing folder to unordered totals text")
    aggregate.add_argument("--input", required=True)
    aggregate.add_argument("--totals", required=True)

    sort = jobs.add_parser("sort", help="saved totals text to one ordered report")
    sort.add_argument("--totals", required=True)
    sort.add_argument("--report", required=True)

    metric = jobs.add_parser("metric", help="one ordered category<TAB>value report of a metric")
    metric.add_argument("--input", required=True)
    metric.add_argument("--report", required=True)
    metric.add_argument("--metric", help="sum, avg_price or median_price (default: the salesfold.metric setting)")

    inc = jobs.add_parser("incremental", help="merge newly landed files into running totals")
    inc.add_argument("--input", required=True)
    inc.add_argument("--state", required=True)
    inc.add_argument("--quarantine")
    inc.add_argument("--max-files-per-batch", type=int)
    inc.add_argument("--max-file-age", default=ANY_AGE, help="e.g. 30d; by default files of any age are read")
    stream = jobs.add_parser("stream", help="running totals and quarantine as streaming queries")
    stream.add_argument("--input", required=True)
    stream.add_argument("--totals", required=True)
    stream.add_argument("--quarantine", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--trigger", help="processing-time trigger, e.g. '1 minute'")
    stream.add_argument("--max-file-age", default=ANY_AGE, help="e.g. 30d; by default files of any age are read")
    stream.add_argument("--run-seconds", type=float, help="stop after this long (default: run until stopped)")
    return parser


def _run_stream(spark: SparkSession, args) -> int:
    queries = folder_stream.start_report_stream(
        spark, args.input, args.totals, args.quarantine, args.checkpoint, args.trigger, None, args.max_file_age
    )
    try:
        if args.run_seconds is None:
            spark.streams.awaitAnyTermination()
        else:
            queries[0].awaitTermination(args.run_seconds)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    print(f"stream: {folder_stream.latest_totals(spark, args.totals).count()} categories")
    return 0


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"salesfold-{args.job}").getOrCreate()
    if args.job == "stream":
        return _run_stream(spark, args)
    if args.job == "report":
        result = report_job.sales_report(spark, args.input, args.report, args.totals, args.rejects)
    elif args.job == "aggregate":
        result = report_job.aggregation_stage(spark, args.input, args.totals)
    elif args.job == "sort":
        result = report_job.sort_stage(spark, args.totals, args.report)
    elif args.job == "metric":
        result = report_job.metric_report(spark, args.input, args.report, args.metric)
    else:
        result = incremental.incremental_run(
            spark, args.input, args.state, args.max_files_per_batch, args.max_file_age, args.quarantine
        )
    print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
