"""Command line for the scoring jobs.

    python -m tabscore score --tables DIR --export PATH [--archive DIR] [--table NAME]
    python -m tabscore watch --landed DIR --tables DIR --checkpoint DIR --output DIR

``score`` runs the daily job once over the raw batch in DIR/churn_raw.parquet: it
featurizes, scores with the stored model version and publishes to every sink given,
failing after trying all of them if any failed. A scheduler runs it once the raw
object has landed. ``watch`` scores landed files as they arrive, once per new path,
and resumes from its checkpoint after a stop (``--once`` processes what has landed
and exits).
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from pyspark.sql import SparkSession

from tabscore.operators.fit import load_spec
from tabscore.operators.model import load_linear_model
from tabscore.plans.churn import LANDING_FIELDS, RAW_TEXT_SCHEMA
from tabscore.plans.scoring import PRODUCTION_MODEL, run_scoring, score_raw, score_with_python_model
from tabscore.session import read_table
from tabscore.sinks.files import Sinks
from tabscore.sources.csv_files import file_lines, line_blocks
from tabscore.sources.raw import read_csv_text
from tabscore.streaming.arrival import score_on_arrival
from tabscore.streaming.publishing import score_csv_on_arrival


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m tabscore")
    sub = p.add_subparsers(dest="command", required=True)
    s = sub.add_parser("score", help="score one raw batch and publish")
    s.add_argument("--tables", required=True, help="folder with churn_raw, model_coefficients, feature_spec")
    s.add_argument("--csv", default=None, help="score the landed CSV files at this path instead of churn_raw")
    s.add_argument("--model", default=PRODUCTION_MODEL, help="model_version to score with")
    s.add_argument("--model-pickle", default=None,
                   help="score with the pickled Python model at this path instead")
    s.add_argument("--spec", default=None, help="saved spec_id to apply instead of fitting")
    s.add_argument("--export", required=True, help="CSV export path (replaced)")
    s.add_argument("--archive", default=None, help="archive location (skipped when absent)")
    s.add_argument("--table", default=None, help="SQL table to append to")
    s.add_argument("--jdbc-url", default=None, help="database URL for the table")
    s.add_argument("--run-time", default=None, help="run time, ISO format, UTC (default now)")
    w = sub.add_parser("watch", help="score landed files as they arrive")
    w.add_argument("--landed", required=True, help="folder where raw files land")
    w.add_argument("--tables", required=True, help="folder with model_coefficients (and feature_spec)")
    w.add_argument("--model", default=PRODUCTION_MODEL)
    w.add_argument("--spec", default=None)
    w.add_argument("--checkpoint", required=True)
    w.add_argument("--output", required=True)
    w.add_argument("--archive", default=None)
    w.add_argument("--table", default=None)
    w.add_argument("--csv", action="store_true", help="the landed files are CSV, each with its own header")
    w.add_argument("--export", default=None, help="CSV export path, with a folder for each landed CSV file")
    w.add_argument("--once", action="store_true", help="process what has landed, then stop")
    return p


def _pickle_loader(path: str):
    """A loader for the pickled model at ``path`` (a path the caller named; unpickling
    runs code, so no other source is read)."""

    def load():
        import pickle

        with open(path, "rb") as f:
            return pickle.load(f)

    return load


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"tabscore-{args.command}").getOrCreate()
    spec = load_spec(read_table(spark, args.tables, "feature_spec"), args.spec) if args.spec else None
    pickled = getattr(args, "model_pickle", None)
    model = None if pickled else load_linear_model(
        read_table(spark, args.tables, "model_coefficients"), args.model)
    if args.command == "score":
        run_time = dt.datetime.fromisoformat(args.run_time) if args.run_time else dt.datetime.now(dt.timezone.utc)
        if run_time.tzinfo is None:
            run_time = run_time.replace(tzinfo=dt.timezone.utc)
        sinks = Sinks(export_path=args.export, archive_location=args.archive, table=args.table,
                      jdbc_url=args.jdbc_url)
        raw = (read_csv_text(spark, args.csv, RAW_TEXT_SCHEMA, [name for name, _ in LANDING_FIELDS]) if args.csv
               else read_table(spark, args.tables, "churn_raw"))
        if pickled:
            scored = score_with_python_model(raw, _pickle_loader(pickled), spec)
        else:
            scored = score_raw(raw, model, spec)
        published = run_scoring(scored, sinks, run_time)
        logging.info("scored %d customers", published.count())
    else:
        sinks = Sinks(export_path=args.export, archive_location=args.archive, table=args.table)
        if args.csv:
            landed = file_lines(spark.readStream.option("maxFilesPerTrigger", 1), args.landed)
            score_csv_on_arrival(landed, line_blocks, args.checkpoint, args.output, model, sinks, spec, trigger_once=args.once)
        else:
            score_on_arrival(spark, args.landed, args.checkpoint, args.output, model, sinks, spec,
                             trigger_once=args.once)
        if not args.once:
            spark.streams.awaitAnyTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
