"""Run one job from the command line.

    python -m tabforge plans.passengers.prepare_survival_training /data/delivery \\
        database=models output=hdfs:///warehouse/survival

The first argument names a job function as ``<module>.<function>`` below ``tabforge``; the
second is the folder holding the delivered ``<table>.parquet`` files. Further
``name=value`` pairs are passed as keyword arguments (text). The job's result is written
with ``--save PATH`` (Parquet) or its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from tabforge.session import build_session


def _job(name: str):
    module, _, function = name.rpartition(".")
    if not module or not function:
        raise SystemExit(f"name a job as <module>.<function>, not {name!r}")
    return getattr(importlib.import_module(f"tabforge.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tabforge", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job function, such as plans.price.predict_house_price")
    parser.add_argument("data_dir", help="folder of the delivered tables")
    parser.add_argument("options", nargs="*", help="keyword arguments as name=value")
    parser.add_argument("--save", help="write the result to this new folder as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --save")
    args = parser.parse_args(argv)

    kwargs = dict(opt.split("=", 1) for opt in args.options)
    spark = build_session()
    result = _job(args.job)(spark, args.data_dir, **kwargs)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
