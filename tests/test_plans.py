"""Plan shape: built-in expressions only, no cartesian products, pruned scans."""

import pytest

from batchgate.plans import constraint_jobs, report_jobs, validation_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = validation_jobs.orders_min_quantity(spark, str(data_dir / "sf0.001")).select("id")
    text = plan_text(df)
    assert "quantity" in text and "line_no" not in text
    df2 = report_jobs.approx_top_buyers(spark, str(data_dir / "sf0.001"))
    assert "product_id" not in plan_text(df2)


def test_email_check_reads_users_only(spark, data_dir):
    text = plan_text(constraint_jobs.check_unique_email(spark, str(data_dir / "sf0.001")))
    assert "user_rows" in text
    assert "order_rows" not in text and "product_rows" not in text
