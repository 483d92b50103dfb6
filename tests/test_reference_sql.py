"""The table jobs against their DuckDB reference SQL on the smallest tables."""

import os

import pytest

from salesfold.plans import feed_queries as B
from salesfold.plans import table_queries as Q
from salesfold.plans import table_sql as S
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

PAIRS = [
    (Q.clean_table_lines, S.CLEAN_LINES_SQL),
    (Q.parsed_table_sales, S.PARSED_SALES_SQL),
    (Q.rejected_table_lines, S.REJECTED_LINES_SQL),
    (Q.table_line_revenue, S.LINE_REVENUE_SQL),
    (Q.table_reject_reason_counts, S.REJECT_REASON_COUNTS_SQL),
    (Q.table_file_line_accounting, S.FILE_LINE_ACCOUNTING_SQL),
    (Q.table_category_totals, S.CATEGORY_TOTALS_SQL),
    (Q.table_file_category_totals, S.FILE_CATEGORY_TOTALS_SQL),
    (Q.table_merged_totals, S.CATEGORY_TOTALS_SQL),
    (Q.table_collapsed_totals, S.COLLAPSED_TOTALS_SQL),
    (Q.table_sorted_totals, S.SORTED_TOTALS_SQL),
    (Q.table_skipped_totals, S.SKIPPED_TOTALS_SQL),
    (Q.table_report_lines, S.REPORT_LINES_SQL),
    (Q.table_metric_sum, S.METRIC_SUM_SQL),
    (Q.table_metric_avg_price, S.METRIC_AVG_PRICE_SQL),
    (Q.typed_revenue, S.TYPED_REVENUE_SQL),
    (Q.typed_batch_totals, S.TYPED_BATCH_TOTALS_SQL),
    (Q.typed_sales_report, S.TYPED_SALES_REPORT_SQL),
    (Q.saved_totals_text, S.TOTALS_TEXT_SQL),
    (Q.saved_report_lines, S.REPORT_FILE_SQL),
    (Q.table_duplicate_files, S.DUPLICATE_FILES_SQL),
    (Q.table_business_day_totals, S.BUSINESS_DAY_TOTALS_SQL),
    (Q.table_source_line_quality, S.SOURCE_LINE_QUALITY_SQL),
    (B.table_report_without_resends, S.REPORT_WITHOUT_RESENDS_SQL),
    (B.table_feed_reconciliation, S.FEED_RECONCILIATION_SQL),
    (B.table_late_file_restatements, S.LATE_RESTATEMENTS_SQL),
    (B.table_best_sellers, S.BEST_SELLERS_SQL),
    (B.typed_current_sales, S.CURRENT_SALES_SQL),
    (B.table_sales_load, S.SALES_TABLE_SQL),
    (B.table_sales_history, S.SALES_HISTORY_SQL),
    (B.table_sales_rollup, S.SALES_ROLLUP_SQL),
    (B.table_missing_uploads, S.MISSING_UPLOADS_SQL),
    (B.table_feed_line_matches, S.FEED_LINE_MATCHES_SQL),
    (B.table_price_slips, S.PRICE_SLIPS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_reference_sql(spark, sf0001, job, sql):
    df = job(spark, sf0001)
    floats = {i for i, f in enumerate(df.schema.fields) if f.dataType.typeName() == "double"}
    assert_same_rows(spark_rows(df, df.columns), duckdb_rows(sf0001, sql, df.columns), floats)


def test_median_is_a_middle_price(spark, sf0001):
    medians = {r.category: r.value for r in Q.table_metric_median_price(spark, sf0001).collect()}
    prices = {}
    for r in Q.parsed_table_sales(spark, sf0001).collect():
        if r.price == r.price:
            prices.setdefault(r.category, []).append(r.price)
    assert medians.keys() == prices.keys()
    for category, values in prices.items():
        ranked = sorted(values)
        n = len(ranked)
        target = -(-n // 2)
        ranks = [i + 1 for i, p in enumerate(ranked) if p == medians[category]]
        assert any(abs(r - target) <= 0.01 * n for r in ranks), category


def test_category_variants_match_brute_force(spark, sf0001):
    import unicodedata

    got = sorted(tuple(r) for r in Q.table_category_variants(spark, sf0001).collect())
    counts = {r.category: r["count"] for r in Q.parsed_table_sales(spark, sf0001).groupBy("category").count().collect()}
    groups = {}
    for category, n in counts.items():
        key = unicodedata.normalize("NFC", category.strip("".join(chr(c) for c in range(0x21)))).casefold()
        groups.setdefault(key, []).append((category, n))
    want = sorted(
        (c, n, max(members, key=lambda m: (m[1], m[0].encode()))[0], len(members))
        for members in groups.values() if len(members) > 1 for c, n in members
    )
    assert got == want and got


TYPED_PAIRS = [
    (Q.typed_repeated_transactions, S.REPEATED_TRANSACTIONS_SQL),
    (Q.typed_revenue, S.TYPED_REVENUE_SQL),
    (Q.typed_batch_totals, S.TYPED_BATCH_TOTALS_SQL),
    (Q.typed_sales_report, S.TYPED_SALES_REPORT_SQL),
    (B.typed_current_sales, S.CURRENT_SALES_SQL),
    (B.table_feed_reconciliation, S.FEED_RECONCILIATION_SQL),
    (B.table_feed_line_matches, S.FEED_LINE_MATCHES_SQL),
    (B.table_price_slips, S.PRICE_SLIPS_SQL),
    (B.table_missing_uploads, S.MISSING_UPLOADS_SQL),
]


@pytest.mark.parametrize("job,sql", TYPED_PAIRS, ids=[job.__name__ for job, _ in TYPED_PAIRS])
def test_typed_jobs_on_rows_with_nulls_and_repeats(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    df = job(spark, odd)
    floats = {i for i, f in enumerate(df.schema.fields) if f.dataType.typeName() == "double"}
    assert_same_rows(spark_rows(df, df.columns), duckdb_rows(odd, sql, df.columns), floats)
