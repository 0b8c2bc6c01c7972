"""Application entry point of the nightly load.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files starloom.zip starloom/__main__.py SOURCE TARGET

or ``python -m starloom [--files] SOURCE TARGET``: reads the three raw sources under SOURCE, checks
the eight warehouse tables, refreshes them under TARGET and prints one line per table.
Exits non-zero (before any write) when a source is missing or a table breaks a rule.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from starloom.operators.contracts import ContractViolation
from starloom.plans.jobs import run_etl_into


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starloom", description="Refresh the warehouse from the raw sources.")
    parser.add_argument("source", help="folder holding bank_contacts, school_loans and country_indicators")
    parser.add_argument("target", help="warehouse folder whose tables are refreshed")
    parser.add_argument("--files", action="store_true", help="read raw CSV and JSON files instead of Parquet tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("starloom-nightly").getOrCreate()
    try:
        for row in run_etl_into(spark, args.source, args.target, from_files=args.files).collect():
            print(f"{row.table_name}\t{row.rows}\t{row.status}")
    except (FileNotFoundError, ContractViolation) as err:
        print(f"load failed, nothing written: {err}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
