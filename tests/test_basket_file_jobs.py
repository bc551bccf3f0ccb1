"""Basket-file jobs against DuckDB statements, and the text formats by round trip."""

import os

import pytest

from basketminer.__main__ import main
from basketminer.plans import basket_files as B
from basketminer.sources.text import read_itemset_levels
from tests.helpers import assert_matches_sql, assert_same_rows, spark_rows

CASES = [
    (B.parse_basket_lines, B.PARSE_BASKET_LINES_SQL),
    (B.canonical_text_baskets, B.CANONICAL_TEXT_BASKETS_SQL),
    (B.basket_file_item_counts, B.ITEM_COUNTS_SQL),
    (B.frequent_itemsets_with_repeats, B.FREQUENT_ITEMSETS_WITH_REPEATS_SQL),
    (B.basket_file_rule_lift, B.RULE_LIFT_SQL),
    (B.rules_with_repeats, B.RULES_WITH_REPEATS_SQL),
    (B.merged_item_names, B.MERGED_ITEM_NAMES_SQL),
    (B.write_level_text, B.WRITE_LEVEL_TEXT_SQL),
    (B.basket_file_rule_report, B.BASKET_FILE_RULE_REPORT_SQL),
    (B.validate_basket_lines, B.VALIDATE_BASKET_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_basket_file_job_matches_sql(spark, folder, job, sql):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, tables), tables, sql, job.__name__)


def test_mined_levels_round_trip_through_text(spark, sf001, scratch):
    mined = B.mine_basket_files(spark, sf001, out_dir=scratch)
    assert_matches_sql(mined, sf001, B.MINE_BASKET_FILES_SQL, "mine_basket_files")
    back = read_itemset_levels(spark, scratch + "/level")
    printable = [r for r in spark_rows(mined) if not any(c in "".join(r[0]) for c in "\t\r\n,[]")]
    assert_same_rows(spark_rows(back), printable, "level files")


def test_ingest_is_idempotent(spark, sf001, scratch):
    first = B.ingest_basket_lines(spark, sf001, out_dir=scratch)
    assert_matches_sql(first, sf001, B.INGEST_BASKET_LINES_SQL, "ingest")
    again = B.ingest_basket_lines(spark, sf001, out_dir=scratch)
    assert_matches_sql(again, sf001, B.INGEST_BASKET_LINES_SQL, "ingest rerun")


def test_commands_mine_text_files_and_report_rules(spark, scratch):
    os.makedirs(f"{scratch}/baskets")
    with open(f"{scratch}/baskets/a.csv", "w", newline="") as file:
        file.write("rye bread,milk,jam\r\nmilk,ryebread,jam,milk\r\n")
    with open(f"{scratch}/baskets/b.csv", "w") as file:
        file.write("milk\n\njam,milk\n")
    main(["mine-text", f"{scratch}/baskets", "--out", f"{scratch}/level", "--above", "1", "--max-size", "3"])
    back = {tuple(r["itemset"]): r["support_count"] for r in read_itemset_levels(spark, f"{scratch}/level", (1, 2, 3)).collect()}
    assert back == {("jam",): 3, ("milk",): 4, ("ryebread",): 2, ("jam", "milk"): 3, ("jam", "ryebread"): 2,
                    ("milk", "ryebread"): 2, ("jam", "milk", "ryebread"): 2}
    main(["rules-from-levels", f"{scratch}/level", "--out", f"{scratch}/report", "--confidence", "0.7"])
    assert {r["value"] for r in spark.read.text(f"{scratch}/report").collect()} == {
        "[ryebread]==>[jam, milk][100.0]", "[jam, ryebread]==>[milk][100.0]", "[milk, ryebread]==>[jam][100.0]"}
