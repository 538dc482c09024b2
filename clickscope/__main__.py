"""Run one report and write its result.

    spark-submit --py-files clickscope.zip clickscope/__main__.py daily_funnel \\
        --input s3a://shop/tables --output s3a://shop/reports/daily_funnel

``--list`` prints the available reports. The output is written with Spark's
writer in the given format and save mode (Parquet and overwrite by default).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from clickscope import jobs


def available() -> dict:
    """Every report of :mod:`clickscope.jobs`: public functions taking (spark, folder)."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv=None) -> None:
    reports = available()
    p = argparse.ArgumentParser(prog="clickscope", description="Run one clickscope report.")
    p.add_argument("report", nargs="?", choices=sorted(reports))
    p.add_argument("--input", help="folder holding the shop's tables")
    p.add_argument("--output", help="where to write the result")
    p.add_argument("--format", default="parquet")
    p.add_argument("--mode", default="overwrite")
    p.add_argument("--list", action="store_true", help="list the reports and exit")
    a = p.parse_args(argv)
    if a.list or not a.report:
        for name in sorted(reports):
            doc = (reports[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if not a.input or not a.output:
        p.error("--input and --output are required")
    spark = SparkSession.builder.appName(f"clickscope-{a.report}").getOrCreate()
    reports[a.report](spark, a.input).write.format(a.format).mode(a.mode).save(a.output)


if __name__ == "__main__":
    main()
