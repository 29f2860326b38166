"""Command line for the refresh jobs, for ``spark-submit`` or ``python -m``.

    spark-submit dockflow/cli.py ingest --feed availability --pages /landing/feed_pages --out /raw/availability
    spark-submit dockflow/cli.py clean --landed /landed --out /clean
    spark-submit dockflow/cli.py enrich --landed /landed --out /enriched [--run-ts 2026-04-01T00:00:00]
    spark-submit dockflow/cli.py load-history --enriched /enriched/data --history /history
    spark-submit dockflow/cli.py load-replay-safe --landed /landed --history /history
    spark-submit dockflow/cli.py refresh --landed /landed --out /refresh

Errors are raised, so a failed step fails the submitted application.
"""

from __future__ import annotations

import argparse
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="dockflow")
    sub = p.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="archived feed pages to a raw table")
    ing.add_argument("--feed", choices=["availability", "stations"], required=True)
    ing.add_argument("--pages", required=True, help="folder or file of archived pages")
    ing.add_argument("--out", required=True, help="output folder (raw/ and failed_polls/)")
    cl = sub.add_parser("clean", help="landed tables to clean tables")
    cl.add_argument("--landed", required=True)
    cl.add_argument("--out", required=True)
    en = sub.add_parser("enrich", help="publish enriched availability as Parquet and CSV")
    en.add_argument("--landed", required=True)
    en.add_argument("--out", required=True)
    en.add_argument("--run-ts", default=None, help="processing stamp, UTC ISO text (default: now)")
    lh = sub.add_parser("load-history", help="append an enriched batch to history")
    lh.add_argument("--enriched", required=True)
    lh.add_argument("--history", required=True)
    rs = sub.add_parser("load-replay-safe", help="load every poll, replacing earlier loads of it")
    rs.add_argument("--landed", required=True)
    rs.add_argument("--history", required=True)
    rs.add_argument("--run-ts", default=None)
    rf = sub.add_parser("refresh", help="run archived refresh cycles to history")
    rf.add_argument("--landed", required=True)
    rf.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from dockflow.session import build_session

    spark = build_session(f"dockflow-{args.command}")
    if args.command == "ingest":
        from dockflow.plans.ingest import run_ingest

        run_ingest(spark, args.pages, args.feed, args.out)
    elif args.command == "clean":
        from dockflow.plans import cleaning

        cleaning.clean_availability(spark, args.landed, out_path=f"{args.out}/availability")
        cleaning.clean_stations(spark, args.landed, out_path=f"{args.out}/stations")
    elif args.command == "enrich":
        from dockflow.plans.enrichment import enrich_availability

        enrich_availability(spark, args.landed, run_ts=args.run_ts, out_dir=args.out)
    elif args.command == "load-history":
        from dockflow.plans.history import load_history_job

        load_history_job(spark, args.enriched, args.history)
    elif args.command == "load-replay-safe":
        from dockflow.plans.history import load_history_replay_safe

        load_history_replay_safe(spark, args.landed, run_ts=args.run_ts, history_path=args.history, loads=1)
    elif args.command == "refresh":
        from dockflow.plans.cycle import full_refresh_cycle

        full_refresh_cycle(spark, args.landed, out_dir=args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
