"""Command line: run the screening job over a folder of stored tables.

    python -m cardsieve screen --tables /data/tables --out /shared/screening/run-1
    python -m cardsieve screen --tables /data/tables --out /shared/out --private
    python -m cardsieve screen-text --transactions /landing/txns --feed /landing/feed --out /shared/out
    python -m cardsieve stream --landing /landing/txns --tables /data/tables --out /shared/live \
        --checkpoint /shared/live/_checkpoint [--once]

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory and shuffle
settings are whatever the environment (``spark-defaults.conf``, ``PYSPARK_SUBMIT_ARGS``)
configures; under ``spark-submit`` pass this file as the application.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from cardsieve.plans.screening import screen, screen_landed_files
from cardsieve.sources.jdbc import JdbcTable
from cardsieve.sources.tables import read_table
from cardsieve.streaming.screen import start_screening_stream


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardsieve", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("screen", help="screen stored transactions against the stored watchlist")
    run.add_argument("--tables", required=True, help="folder holding card_txns.parquet and watchlist.parquet")
    run.add_argument("--out", required=True, help="output folder; each output inside it is replaced")
    run.add_argument("--private", action="store_true", help="export masked cards only, no raw card anywhere")
    run.add_argument("--wildcards", action="store_true", help="read '#' and '%%' in vendor rules as wildcards")
    run.add_argument(
        "--custom-rules", action="store_true", help="take vendor rules from the prefix_rules table (longest prefix wins)"
    )
    text = commands.add_parser("screen-text", help="screen landed transaction text against a watchlist feed")
    text.add_argument("--transactions", required=True, help="folder (or file) of landed transaction text")
    text.add_argument("--feed", required=True, help="folder (or file) of watchlist feed text")
    text.add_argument("--out", required=True, help="output folder; each output inside it is replaced")
    text.add_argument("--jdbc-url", help="database holding the stored watchlist; the feed replaces it")
    text.add_argument("--jdbc-table", default="watchlist", help="stored watchlist table name")
    text.add_argument("--jdbc-driver", help="JDBC driver class")
    text.add_argument("--jdbc-user-env", help="environment variable holding the database user")
    text.add_argument("--jdbc-password-env", help="environment variable holding the database password")
    stream = commands.add_parser("stream", help="screen transaction files continuously as they land")
    stream.add_argument("--landing", required=True, help="folder where transaction text files land")
    stream.add_argument("--tables", required=True, help="folder holding watchlist.parquet")
    stream.add_argument("--out", required=True, help="folder for matches/ and quarantine/")
    stream.add_argument("--checkpoint", required=True, help="shared folder for the stream's progress")
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    stream.add_argument("--files-per-batch", type=int, help="most landed files per micro-batch")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("cardsieve").getOrCreate()
    if args.command == "stream":
        query = start_screening_stream(
            spark,
            args.landing,
            lambda: read_table(spark, args.tables, "watchlist"),
            f"{args.out.rstrip('/')}/matches",
            f"{args.out.rstrip('/')}/quarantine",
            args.checkpoint,
            max_files_per_trigger=args.files_per_batch,
            available_now=args.once,
        )
        query.awaitTermination()
        return 0
    if args.command == "screen":
        result = screen(
            read_table(spark, args.tables, "card_txns"),
            read_table(spark, args.tables, "watchlist"),
            args.out,
            wildcards=args.wildcards,
            private=args.private,
            rules_table=read_table(spark, args.tables, "prefix_rules") if args.custom_rules else None,
        )
    else:
        result = screen_landed_files(
            spark, args.transactions, args.feed, args.out, watchlist_store=_store_from(args)
        )
    print(f"screened: {result.total} matches written under {result.paths.root}")
    return 0


def _store_from(args: argparse.Namespace) -> JdbcTable | None:
    """The stored watchlist table named on the command line; credentials come from the environment."""
    if not args.jdbc_url:
        return None
    options = {}
    if args.jdbc_driver:
        options["driver"] = args.jdbc_driver
    if args.jdbc_user_env:
        options["user"] = os.environ[args.jdbc_user_env]
    if args.jdbc_password_env:
        options["password"] = os.environ[args.jdbc_password_env]
    return JdbcTable(args.jdbc_url, args.jdbc_table, options)


if __name__ == "__main__":
    raise SystemExit(main())
