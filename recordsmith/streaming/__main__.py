"""Command line: run a streaming job until stopped, or once over what has landed.

    python -m recordsmith.streaming <job> --source DIR --output DIR --checkpoint DIR [--interval "1 minute"] [--once]

Jobs: word_count, volume_by_symbol, monthly_high, patents_per_year, sensor_values. Restarting
with the same --checkpoint resumes after the last committed micro-batch.
"""

from __future__ import annotations

import argparse

from recordsmith.session import apply_runtime_conf, build_session
from recordsmith.streaming.jobs import RESULT_SHAPES, start

JOBS = sorted([*RESULT_SHAPES, "sensor_values"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="recordsmith.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--source", required=True, help="landing folder the files arrive in")
    parser.add_argument("--output", required=True, help="result folder")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    parser.add_argument("--interval", default="1 minute", help="micro-batch interval when running continuously")
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--sensor-type", default=None, help="sensor type for sensor_values (default: temp)")
    args = parser.parse_args(argv)
    spark = build_session()
    apply_runtime_conf(spark)
    query = start(spark, args.job, args.source, args.output, args.checkpoint, available_now=args.once,
                  max_files_per_trigger=args.max_files_per_trigger, processing_time=args.interval,
                  sensor_type=args.sensor_type)
    query.awaitTermination()


if __name__ == "__main__":
    main()
