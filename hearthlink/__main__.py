"""Command-line entry point for the whole jobs.

    python -m hearthlink <job> --input <folder with the raw tables> --output <folder for results> [options]

Jobs: graph, candidates, candidate-changes, survey-features, login-features, migration, audience, training, scoring, tuning,
viewers, matched-migration, confirmation-survey, households, login-check, ingest, stream-activity, stream-view-time,
stream-arrivals, publish (catalog tables of a finished run; --input is its output folder, --output the database).  Dates are ISO strings (YYYY-MM-DD); nothing reads the clock.
"""

from __future__ import annotations

import argparse
import dataclasses

from pyspark.sql import SparkSession

from hearthlink.config import DEFAULTS, Window, ts
from hearthlink.session import configure


def _params(args: argparse.Namespace):
    p = DEFAULTS
    changes = {}
    if args.as_of:
        changes["as_of"] = ts(args.as_of)
    if args.session_start and args.session_end:
        changes["session_window"] = Window(ts(args.session_start), ts(args.session_end))
    if args.login_start and args.login_end:
        changes["login_window"] = Window(ts(args.login_start), ts(args.login_end))
    if args.audience_start and args.audience_end:
        changes["audience_window"] = Window(ts(args.audience_start), ts(args.audience_end))
    if args.seed:
        changes["cohort_seed"] = args.seed
    return dataclasses.replace(p, **changes) if changes else p


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="hearthlink", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    ap.add_argument("job")
    ap.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    ap.add_argument("--output", required=True, help="folder for this job's stored tables")
    ap.add_argument("--as-of")
    ap.add_argument("--session-start")
    ap.add_argument("--session-end")
    ap.add_argument("--login-start")
    ap.add_argument("--login-end")
    ap.add_argument("--audience-start")
    ap.add_argument("--audience-end")
    ap.add_argument("--seed", help="cohort seed text")
    ap.add_argument("--anonymous", action="store_true", help="candidates: key phones by messaging id")
    args = ap.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"hearthlink-{args.job}").getOrCreate())
    p = _params(args)
    base, out = args.input, args.output.rstrip("/")

    from hearthlink.plans import audience, candidates, features, graph, identities, migration, model, quality
    from hearthlink.streaming import jobs

    if args.job == "graph":
        graph.build_device_ip_graph(spark, base, out + "/graph", p)
    elif args.job == "candidates":
        candidates.build_candidates(spark, base, out, not args.anonymous, p)
    elif args.job == "candidate-changes":
        candidates.build_candidate_snapshot_changes(spark, base, out, p)
    elif args.job == "survey-features":
        features.build_survey_feature_table(spark, base, out, p)
    elif args.job == "login-features":
        features.build_login_feature_table(spark, base, out, p)
    elif args.job == "migration":
        migration.build_monthly_migration(spark, base, out + "/monthly", p)
    elif args.job == "audience":
        audience.build_audience(spark, base, out, p)
    elif args.job == "training":
        model.build_match_model(spark, base, out, p)
    elif args.job == "scoring":
        model.build_match_model(spark, base, out, p)
        frame = spark.read.parquet(out + "/training_frame")
        model.score_frame(spark, out, frame).write.mode("overwrite").parquet(out + "/scores")
    elif args.job == "tuning":
        model.build_tuned_match_models(spark, base, out, p)
    elif args.job == "viewers":
        identities.build_viewer_identities(spark, base, out, p)
    elif args.job == "matched-migration":
        identities.build_matched_migration(spark, base, out, p)
    elif args.job == "confirmation-survey":
        identities.build_confirmation_survey(spark, base, out, p)
    elif args.job == "households":
        identities.build_household_devices(spark, base, out, p=p)
    elif args.job == "login-check":
        model.build_login_model_check(spark, base, out, p)
    elif args.job == "ingest":
        quality.build_impressions_ingest(spark, base, out)
    elif args.job == "stream-activity":
        jobs.stream_device_ip_activity(spark, base, out)
    elif args.job == "stream-view-time":
        jobs.stream_ott_view_time(spark, base, out, p.recent_since)
    elif args.job == "publish":
        identities.publish_device_tables(spark, base, out)
    elif args.job == "stream-arrivals":
        jobs.stream_tv_arrivals(spark, base, out, p.max_devices_per_ip)
    else:
        ap.error(f"unknown job {args.job!r}")


if __name__ == "__main__":
    main()
