"""Command-line entry point of the two deployed reports.

    python -m emporium.plans.report_job products TABLES_DIR OUT_DIR
    python -m emporium.plans.report_job categories TABLES_DIR OUT_DIR

Reads the stored tables with their declared types, computes the report and
writes ``{"statistics": [...]}`` as a new version under OUT_DIR; the previous
version stays current unless this run succeeds.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from emporium.plans import reports
from emporium.sources.sinks import category_report_document, product_report_document, write_json_report


def run(spark: SparkSession, kind: str, tables_dir: str, out_dir: str) -> str:
    if kind == "products":
        doc = product_report_document(reports.product_statistics_report(spark, tables_dir))
    elif kind == "categories":
        doc = category_report_document(reports.category_statistics_report(spark, tables_dir))
    else:
        raise ValueError(f"unknown report {kind!r}; use products or categories")
    return write_json_report(doc, out_dir)


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"emporium {argv[0]} report").getOrCreate()
    print(run(spark, *argv))
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
