"""Run one job from the command line.

    python -m cartwheel JOB --root RAW_TABLES [--out FOLDER] [--write PATH] [--show N]

``JOB`` is a function of :mod:`cartwheel.plans.batch`, :mod:`cartwheel.plans.stored`
or :mod:`cartwheel.streaming.streams`.  Batch results are shown or written as
Parquet; storing jobs write below ``--out`` (or below ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import inspect

from cartwheel.plans import batch, stored
from cartwheel.session import session
from cartwheel.streaming import streams


def jobs() -> dict[str, object]:
    found = {}
    for module in (batch, stored, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="cartwheel", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--root", required=True, help="folder of the raw Parquet tables")
    parser.add_argument("--out", help="output folder for jobs that store tables")
    parser.add_argument("--write", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--master", help="Spark master; by default the one spark-submit sets")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and run output")
    args = parser.parse_args(argv)

    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = session(args.master, extra)
    fn = available[args.job]
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.root, **kwargs)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
