"""Command line: run one job over a folder of tables.

    python -m reviewlens feed_jobs.batch_review_sentiment /data/reviews --output /data/out/sentiment
    python -m reviewlens report_jobs.feed_quality_report /data/reviews --show 20

The job is ``<module>.<function>`` of :mod:`reviewlens.plans`. With
``--output`` the result is written as Parquet (overwriting); otherwise the
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from reviewlens.session import build_session


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="reviewlens")
    ap.add_argument("job", help="<module>.<function> of reviewlens.plans, e.g. feed_jobs.batch_review_sentiment")
    ap.add_argument("folder", help="folder holding one Parquet table per name")
    ap.add_argument("--output", help="write the result here as Parquet, overwriting")
    ap.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    ap.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = ap.parse_args(argv)
    module, func = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"reviewlens.plans.{module}"), func)
    spark = build_session(args.master)
    df = job(spark, args.folder)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
