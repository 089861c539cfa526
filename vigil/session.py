"""Run settings and shared scratch storage.

Intermediates that several actions read (duplicate values, failing identifiers, a result
written to several sinks) are written once as Parquet under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``. That cuts their lineage, so a lost executor costs a re-read
rather than a recomputation, and gives the optimizer real file sizes to plan joins with.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunContext:
    """What identifies one validation run: its id, its clock and the date rules compare with.

    One context is fixed per run, so every check of the run reports the same ``run_time`` and
    judges dates against the same ``as_of`` however many actions evaluate it.
    """

    run_id: str
    run_time: _dt.datetime
    as_of: _dt.date
    date_format: str = "dd/MM/yyyy"

    @staticmethod
    def create(as_of=None, run_id: str | None = None, run_time=None, date_format: str = "dd/MM/yyyy") -> "RunContext":
        # With its offset, so that a session in any time zone reads the same moment.
        now = _dt.datetime.now().astimezone().replace(microsecond=0)
        rt = _to_datetime(run_time) if run_time is not None else now
        day = _to_date(as_of) if as_of is not None else rt.date()
        return RunContext(run_id or str(uuid.uuid4()), rt, day, date_format)

    def run_time_col(self):
        return F.lit(self.run_time.isoformat(sep=" ", timespec="seconds")).cast("timestamp")

    def as_of_col(self):
        return F.lit(self.as_of)


def _to_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def _to_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


@dataclass(frozen=True)
class Tuning:
    """Size limits behind the plan choices.

    A join side is broadcast only if it was counted at or below ``broadcast_rows`` rows and
    Spark's own estimate of its size is at or below ``broadcast_bytes``.
    """

    broadcast_rows: int = 1_000_000
    broadcast_bytes: int = 64 << 20


DEFAULT_TUNING = Tuning()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediates: the session's checkpoint folder.

    It is taken from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``); the library
    never invents a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; it holds intermediates "
            "that several actions of a job read"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


@dataclass
class Workspace:
    """A folder of its own under the checkpoint root for the files of one run."""

    root: str
    _seq: list = field(default_factory=lambda: [0])

    @staticmethod
    def create(spark: SparkSession, label: str = "run") -> "Workspace":
        return Workspace(f"{checkpoint_root(spark).rstrip('/')}/vigil-{label}-{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        self._seq[0] += 1
        return f"{self.root}/{self._seq[0]:03d}-{name}"


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and return the written table.

    Without a checkpoint folder the frame is persisted instead (memory, spilling to disk);
    its lineage is kept, so a lost executor recomputes the lost blocks.
    """
    spark = df.sparkSession
    try:
        path = Workspace.create(spark, "tmp").path(name)
    except RuntimeError:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def materialize_counted(df: DataFrame, name: str, **counts: Column) -> tuple[DataFrame, dict[str, int]]:
    """The table of :func:`materialize` with aggregates over its rows, taken while they are written."""
    seen = Observation()
    kept = materialize(df.observe(seen, *[count.alias(key) for key, count in counts.items()]), name)
    return kept, seen.get
