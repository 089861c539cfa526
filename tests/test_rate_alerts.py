"""Alerts from a stream equal those of a search over all records, however these are split and ordered."""

import datetime as dt
import random
from pathlib import Path

import pytest

from vigil.streaming.rate_alerts import AlertPaths, current_alerts, start_rate_alerts

SCHEMA = "key binary, timestamp timestamp_ntz, topic string, partition int, offset long"


def expected(rows):
    out = []
    for key in {r[0] for r in rows if r[0] is not None}:
        mine, before = sorted(r[1:] for r in rows if r[0] == key), 0
        for i, r in enumerate(mine):
            rate = sum(r[0] - x[0] < dt.timedelta(hours=1) for x in mine[: i + 1])
            if rate >= 3 > before:
                out.append((key.decode(), *r))
            before = rate
    return sorted(out)


@pytest.mark.parametrize("files", [1, 4])
def test_alerts_do_not_depend_on_micro_batches(spark, scratch, files):
    rng = random.Random(7)  # the same records for every number of files
    start = dt.datetime(2024, 1, 30, 22)
    rows = [(rng.choice([b"a", b"b", "é".encode(), None]), start + dt.timedelta(minutes=10 * rng.randint(0, 400)), "t", rng.randint(0, 1), i) for i in range(400)]
    rng.shuffle(rows)
    paths = AlertPaths(f"{scratch}/checkpoint", f"{scratch}/records", f"{scratch}/judged")
    (Path(scratch) / "topic").mkdir()
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/topic")
    for i in range(files):
        spark.createDataFrame(rows[i::files], SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        if i in (1, files - 1):
            start_rate_alerts(stream, paths).awaitTermination()
    assert len(expected(rows)) > 10
    assert sorted(map(tuple, current_alerts(spark, paths).collect())) == expected(rows)
