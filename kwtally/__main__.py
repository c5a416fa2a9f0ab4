"""Command-line runs of the report jobs.

    python -m kwtally dominance  CORPUS REPORT [--profiles PATH] [--keywords w1,w2,...]
    python -m kwtally ranking    CORPUS REPORT [--profiles PATH] [--keywords ...]
    python -m kwtally both       CORPUS REPORT_A REPORT_B [--keywords ...]
    python -m kwtally directory  DIRECTORY REPORT_A REPORT_B [--keywords ...]
    python -m kwtally profiles   CORPUS PROFILES [--keywords ...]
    python -m kwtally both-from-profiles      PROFILES REPORT_A REPORT_B
    python -m kwtally dominance-from-profiles SAVED REPORT
    python -m kwtally ranking-from-profiles   SAVED REPORT

CORPUS is a Parquet dataset of landed corpus lines, DIRECTORY a folder of text
files that are each named after their entity, and PROFILES what the job
``profiles`` saved. SAVED is the same, or a Parquet dataset of saved profile
lines from several runs. Report paths must not exist yet; saving profiles again
replaces the earlier ones, which stay beside them under another name.
The session comes from spark-submit or the environment; intermediate data
goes under its spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from kwtally.functions.text import DEFAULT_KEYWORDS
from kwtally.plans import corpus, saved


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kwtally", description="Keyword reports over a landed corpus.")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("dominance", "ranking"):
        p = sub.add_parser(name)
        p.add_argument("corpus")
        p.add_argument("report")
        p.add_argument("--profiles")
        p.add_argument("--keywords", default=",".join(DEFAULT_KEYWORDS))
    for name, source in (("both", "corpus"), ("directory", "directory"), ("both-from-profiles", "profiles")):
        p = sub.add_parser(name)
        p.add_argument(source)
        p.add_argument("report_a")
        p.add_argument("report_b")
        if source != "profiles":
            p.add_argument("--keywords", default=",".join(DEFAULT_KEYWORDS))
    p = sub.add_parser("profiles")
    p.add_argument("corpus")
    p.add_argument("profiles")
    p.add_argument("--keywords", default=",".join(DEFAULT_KEYWORDS))
    for name in ("dominance-from-profiles", "ranking-from-profiles"):
        p = sub.add_parser(name)
        p.add_argument("saved")
        p.add_argument("report")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"kwtally-{args.job}").getOrCreate()
    keywords = args.keywords.split(",") if hasattr(args, "keywords") else DEFAULT_KEYWORDS
    if args.job == "dominance":
        corpus.dominance_report_job(spark, args.corpus, args.report, args.profiles, keywords)
    elif args.job == "ranking":
        corpus.ranking_report_job(spark, args.corpus, args.report, args.profiles, keywords)
    elif args.job == "both":
        corpus.both_reports_job(spark, args.corpus, args.report_a, args.report_b, keywords)
    elif args.job == "directory":
        corpus.text_directory_reports_job(spark, args.directory, args.report_a, args.report_b, keywords)
    elif args.job == "both-from-profiles":
        saved.reports_from_profiles_job(spark, args.profiles, args.report_a, args.report_b)
    elif args.job == "profiles":
        corpus.build_profiles_job(spark, args.corpus, args.profiles, keywords)
    elif args.job == "dominance-from-profiles":
        saved.dominance_from_saved_job(spark, args.saved, args.report)
    else:
        saved.ranking_from_saved_job(spark, args.saved, args.report)


if __name__ == "__main__":
    main()
