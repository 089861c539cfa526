"""Run a job from a JSON config file: ``python -m vigil <config.json>`` (or via spark-submit).

The config has the shape documented in :mod:`vigil.plans.job`. Functions may be given as
SQL bodies; Python source text runs only with ``"allow_python_source": true`` in the file.
"""

from __future__ import annotations

import json
import sys

from pyspark.sql import SparkSession

from vigil.plans.job import run_job


def main(argv: list[str]) -> int:
    if len(argv) != 1:
        print("usage: python -m vigil <config.json>", file=sys.stderr)
        return 2
    with open(argv[0], encoding="utf-8") as f:
        config = json.load(f)
    spark = SparkSession.builder.appName(config.get("name", "vigil-job")).getOrCreate()
    result = run_job(spark, config)
    print(json.dumps({
        "run_id": result.context.run_id,
        "dead_letter": result.dead_letter_path,
        "sinks": result.sinks_written,
    }))
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
