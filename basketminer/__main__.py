"""Run one job from the command line.

    python -m basketminer receipts.receipt_rules /data/retail --out /data/out/receipt_rules
    python -m basketminer mine-text /data/baskets --out /data/out/level --above 500
    python -m basketminer rules-from-levels /data/out/level --out /data/out/report --confidence 0.25

A job named as ``<plans module>.<function>`` takes the folder of Parquet tables;
its result is written to ``--out`` as Parquet. ``mine-text`` takes text files with
one basket per line and writes the level folders ``<out>1``, ``<out>2``, ...;
``rules-from-levels`` takes the prefix of such folders and writes the rule report.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from basketminer.plans.basket_files import mine_text_files, rules_from_levels


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketminer", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="mine-text, rules-from-levels, or plans module and function: receipts.receipt_rules")
    parser.add_argument("source", help="folder of <table>.parquet files, of basket text files, or prefix of level folders")
    parser.add_argument("--out", required=True, help="where to write the result")
    parser.add_argument("--above", type=int, help="mine-text: keep itemsets in more than this many lines (default N/100)")
    parser.add_argument("--max-size", type=int, default=4, help="mine-text: items in the largest itemsets")
    parser.add_argument("--confidence", type=float, default=0.25, help="rules-from-levels: keep rules above this")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    if not module_name and args.job not in ("mine-text", "rules-from-levels"):
        parser.error("name the job as <module>.<function>, mine-text or rules-from-levels")
    spark = SparkSession.builder.appName(f"basketminer {args.job}").getOrCreate()
    if args.job == "mine-text":
        mine_text_files(spark, args.source, args.out, args.above, args.max_size)
    elif args.job == "rules-from-levels":
        rules_from_levels(spark, args.source, args.out, args.confidence)
    else:
        job = getattr(importlib.import_module(f"basketminer.plans.{module_name}"), function_name)
        job(spark, args.source).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
