"""Command-line credit report over a landed JSON lake.

    python -m ledgerlake.credit_report --lake s3a://bucket/landing \\
        --endpoint https://store:9000 --access-key KEY --secret-key SECRET

Reads every topic and partition folder under the lake, lists each record
with a positive CAD$ amount, prints the first 20 and exits with status 1
when the lake cannot be read.  Credentials come only from the arguments.
"""

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerlake.operators.lake import lake_credit_report, lake_credit_report_legacy, lake_records
from ledgerlake.sources.lake import read_lake_lines


def store_options(endpoint: str | None, access_key: str | None, secret_key: str | None) -> dict[str, str]:
    """S3A reader options for an S3-compatible store given on the command line."""
    opts = {}
    if endpoint:
        opts["fs.s3a.endpoint"] = endpoint
        opts["fs.s3a.path.style.access"] = "true"
    if access_key:
        opts["fs.s3a.access.key"] = access_key
    if secret_key:
        opts["fs.s3a.secret.key"] = secret_key
    return opts


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("--lake", required=True, help="lake root holding <topic>/partition=<n>/ folders")
    parser.add_argument("--endpoint")
    parser.add_argument("--access-key")
    parser.add_argument("--secret-key")
    parser.add_argument("--legacy", action="store_true", help="truncate amounts to whole dollars as the old report did")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("credit-report").getOrCreate()
    try:
        records = lake_records(read_lake_lines(spark, args.lake, store_options(args.endpoint, args.access_key, args.secret_key)))
        report = lake_credit_report_legacy(records) if args.legacy else lake_credit_report(records)
        report.orderBy("path", "line_no").show(args.rows, truncate=False)
    except Exception as e:
        print(f"cannot read the lake at {args.lake}: {e}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
