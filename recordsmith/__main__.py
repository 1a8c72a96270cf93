"""Command line: run one job over a tables folder and write its output.

    python -m recordsmith <job> --tables DIR --out DIR [--quarantine DIR] [--mode overwrite]

Jobs are the `run_*` functions of recordsmith.plans.jobs, named without the
prefix (for example `word_count`, `monthly_high`, `customer_order_totals`).
The session comes from spark-submit or the local defaults.
"""

from __future__ import annotations

import argparse
import inspect
import json

from recordsmith.operators.lookups import MISSING_POLICIES
from recordsmith.plans import jobs
from recordsmith.session import apply_runtime_conf, build_session


def available_jobs() -> dict:
    return {name[len("run_"):]: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if name.startswith("run_")}


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="recordsmith", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--tables", required=True, help="folder with one Parquet table per landing file (land: folder of raw files)")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--quarantine", help="folder for rows that could not be read (load jobs)")
    parser.add_argument("--mode", help="Spark save mode for jobs that accept one (customer_order_totals: overwrite)")
    parser.add_argument("--on-missing", choices=MISSING_POLICIES, help="what lookup jobs do with an id that the lookup lacks")
    parser.add_argument("--sensor-type", help="sensor type for sensor_type_values (default: temp)")
    parser.add_argument("--table", help="landing table that the job `land` builds (default: text_lines)")
    parser.add_argument("--sep", help="field separator of the raw files that `land` reads (default: a comma)")
    parser.add_argument("--add", action="store_true", help="let `land` add the files that an existing table lacks")
    args = parser.parse_args(argv)
    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    if "quarantine" in params and not args.quarantine:
        parser.error(f"{args.job} needs --quarantine")
    spark = build_session()
    apply_runtime_conf(spark)
    kwargs = {"quarantine": args.quarantine} if "quarantine" in params else {}
    if args.mode and "mode" in params:
        kwargs["mode"] = args.mode
    for name in ("table", "sep", "add"):
        if getattr(args, name) and name in params:
            kwargs[name] = getattr(args, name)
    if args.on_missing and "on_missing" in params:
        kwargs["on_missing"] = args.on_missing
    if args.sensor_type and "sensor_type" in params:
        kwargs["sensor_type"] = args.sensor_type
    result = fn(spark, args.tables, args.out, **kwargs)
    if result is not None:
        print(json.dumps(result))


if __name__ == "__main__":
    main()
