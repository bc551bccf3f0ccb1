"""Quality and incremental jobs against DuckDB statements."""

import os

import pytest
from pyspark.sql import functions as F

from basketminer.plans import incremental as I
from basketminer.plans import quality as Q
from tests.helpers import assert_matches_sql

CASES = [
    (Q.dedupe_receipt_lines, Q.DEDUPE_RECEIPT_LINES_SQL, ("sf0.01", "odd")),
    (Q.validate_receipt_lines, Q.VALIDATE_RECEIPT_LINES_SQL, ("sf0.01", "odd")),
    # The odd tables break the promise that copies received at the same
    # instant are identical, so which copy is kept is not fixed there.
    (Q.dedupe_cart_events, Q.DEDUPE_CART_EVENTS_SQL, ("sf0.01",)),
    (I.late_line_basket_upsert, I.LATE_LINE_BASKET_UPSERT_SQL, ("sf0.01", "odd")),
    (I.incremental_item_counts, I.INCREMENTAL_ITEM_COUNTS_SQL, ("sf0.01", "odd")),
]
PARAMS = [(job, sql, folder) for job, sql, folders in CASES for folder in folders]


@pytest.mark.parametrize("job,sql,folder", PARAMS, ids=[f"{p[0].__name__}-{p[2]}" for p in PARAMS])
def test_quality_job_matches_sql(spark, job, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, tables), tables, sql, job.__name__)


def test_item_counts_resume_from_saved_day(spark, sf001, scratch):
    import datetime as dt
    first = I.run_item_counts(spark, sf001, scratch, dt.date(2025, 6, 30))
    assert first.count() > 0
    final = I.run_item_counts(spark, sf001, scratch, dt.date(2026, 12, 31))
    again = I.run_item_counts(spark, sf001, scratch, dt.date(2026, 12, 31))
    assert_matches_sql(final.select("item", "support_count", "first_day", "last_day"), sf001,
                       I.INCREMENTAL_ITEM_COUNTS_SQL, "resumed")
    assert again.count() == final.count()


def test_item_arrivals_are_found_in_all_shuffle_partitions(spark, sf0001):
    arrivals = I.receipt_item_arrivals(spark, sf0001)
    parts = arrivals.select(F.spark_partition_id().alias("part")).distinct().count()
    assert parts == int(spark.conf.get("spark.sql.shuffle.partitions"))
