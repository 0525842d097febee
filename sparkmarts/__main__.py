"""Run one job: ``python -m sparkmarts <job> <source_dir> [rows_to_show] [name=value ...]``.

``now="2026-07-01 00:00:00"`` sets the clock of jobs that look for future
orders; ``store=<folder>`` lets a job continue from its last run there.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from sparkmarts import jobs


def main(argv: list[str]) -> int:
    if len(argv) < 2 or not hasattr(jobs, argv[0]) or argv[0].startswith("_"):
        print(__doc__)
        return 2
    spark = SparkSession.builder.appName(f"sparkmarts-{argv[0]}").getOrCreate()
    options = dict(option.split("=", 1) for option in argv[3:])
    result = getattr(jobs, argv[0])(spark, argv[1], **options)
    result.show(int(argv[2]) if len(argv) > 2 else 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
