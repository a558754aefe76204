"""Command line: run a job with ``python -m barworks <job> ...`` or spark-submit.

The session comes from the environment (spark-submit settings or
``SparkSession.builder``); every job takes its input and output locations as
arguments and fails when one is missing.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barworks", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str) -> argparse.ArgumentParser:
        sub = jobs.add_parser(name, help=help_text)
        sub.add_argument("--input", required=True, help="folder holding the landed tables")
        sub.add_argument("--output", required=True, help="folder for the job's outputs; report jobs need a new one, table jobs continue an existing one")
        return sub

    averages = job("yearly-averages", "validate lines and write yearly means and midpoints")
    averages.add_argument("--strict-numbers", action="store_true", help="stop on a Close that is not a number")
    swings = job("swing-report", "parse bars once and write the swing reports")
    swings.add_argument("--strict-values", action="store_true", help="stop on a bad Date, High, Low or Close")
    for report in (averages, swings):
        report.add_argument("--csv-files", action="store_true", help="the input is a folder of CSV files, not of tables")
    job("folder-report", "yearly closes and widest days straight from a folder of CSV files")
    job("ingest", "load landed files into the bar table, skipping loaded files")
    job("upsert", "merge landed files into the current-bar table in landing order").add_argument(
        "--batches", type=int, default=1, help="number of landing-order batches")
    job("merge-profiles", "apply profile updates and write a new profile version")
    job("profile-history", "write every version of each profile with the period it was valid")
    job("join-merge", "write the joins and the merged records of profiles and updates")

    quotes = jobs.add_parser("stream-quotes", help="validate the quote topic into bars and rejects")
    quotes.add_argument("--bootstrap-servers", help="Kafka brokers")
    source = quotes.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic", help="topic to subscribe to; needs --bootstrap-servers")
    source.add_argument("--archive", help="folder of archived messages to replay instead of a topic")
    result = quotes.add_mutually_exclusive_group()
    result.add_argument("--stats", action="store_true", help="keep yearly stats instead of the bars")
    result.add_argument("--alerts", type=float, metavar="RANGE", help="write an alert for each bar whose range reaches this")
    result.add_argument("--history", metavar="FILES", help="merge the bars with those that 'ingest' loaded into this table")

    files = jobs.add_parser("stream-files", help="load price files as they land in a folder")
    files.add_argument("--folder", required=True, help="folder that the files land in")
    files.add_argument("--input", required=True, help="folder holding the landed tables, which name the files")
    for stream in (quotes, files):
        stream.add_argument("--output", required=True)
        stream.add_argument("--checkpoint", required=True)
        stream.add_argument("--once", action="store_true", help="stop when everything there is has been read")
    return parser


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a stream until it is stopped, or until it has caught up."""
    from barworks.sources import quotes, tables
    from barworks.streaming import landing, price_history, quotes as quote_jobs

    trigger = quote_jobs.CATCH_UP if args.once else None
    places = {"checkpoint_dir": args.checkpoint, "trigger": trigger}
    if args.job == "stream-files":
        query = landing.start_landed_files(
            spark, args.folder, lambda: tables.price_files(spark, args.input),
            lambda: tables.price_lines(spark, args.input).select("file_id", "line_no", "line_id"), args.output, **places,
        )
    else:
        messages = quotes.replay_archive(spark, args.archive) if args.archive else quotes.subscribe(
            spark, args.bootstrap_servers, args.topic)
        if args.history:
            query = price_history.start_price_history(messages, args.history, args.output, **places)
        elif args.alerts is not None:
            query = quote_jobs.start_spike_alerts(messages, args.alerts, args.output, **places)
        elif args.stats:
            query = quote_jobs.start_yearly_stats(messages, args.output, **places)
        else:
            query = quote_jobs.start_ingest(messages, args.output, **places)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if getattr(args, "topic", None) and not args.bootstrap_servers:
        parser.error("--topic needs --bootstrap-servers")
    spark = SparkSession.builder.appName(f"barworks {args.job}").getOrCreate()

    if args.job.startswith("stream-"):
        _stream(spark, args)
        return 0

    from barworks.plans import jobs, prices
    from barworks.sources import tables

    if args.job == "yearly-averages":
        result = jobs.run_yearly_averages(spark, args.input, args.output, args.strict_numbers, args.csv_files)
    elif args.job == "swing-report":
        result = jobs.run_swing_report(spark, args.input, args.output, args.strict_values, args.csv_files)
    elif args.job == "folder-report":
        result = jobs.run_folder_report(spark, args.input, args.output)
    elif args.job == "ingest":
        jobs.ingest(spark, prices.lines(spark, args.input), tables.price_files(spark, args.input), args.output,
                    prices.file_headers(spark, args.input))
        result = jobs.committed_bars(spark, args.output)
    elif args.job == "upsert":
        result = jobs.upsert_batches(
            spark, prices.lines(spark, args.input), tables.price_files(spark, args.input), args.output, args.batches,
            prices.file_headers(spark, args.input),
        )
    elif args.job == "merge-profiles":
        result = jobs.run_merge_profile_updates(spark, args.input, args.output)
    elif args.job == "profile-history":
        result = jobs.run_profile_history(spark, args.input, args.output)
    else:
        result, counts = jobs.run_join_merge(spark, args.input, args.output)
        print(json.dumps(counts))
    print(json.dumps({"job": args.job, "rows": result.count(), "output": args.output}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
