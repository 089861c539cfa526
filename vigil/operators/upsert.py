"""Keyed merges that keep the latest version of each record, into a table of versions.

``latest_versions`` counts the rows of each key first. Keys that occur once, most of them as
a rule, are taken as they are. Of the others it picks one row per key as the maximum of a
struct (ordering columns first, then the row's columns as text, NULL lowest). ``max`` is an
aggregate, so Spark combines rows on each partition before the shuffle and a hot key never
brings all its rows to one task; it is also commutative and idempotent, which is what makes
a merge independent of the order and repetition of extracts.

``VersionedTable`` stores each merge as a new Parquet layer under its root and then records
the version (its layers and a high-water mark) in a commit entry. Readers follow the highest
commit, so a run that stops midway leaves the previous version in force, and re-running it
merges the same rows again with the same result.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from vigil.operators.joins import checked_broadcast
from vigil.session import DEFAULT_TUNING, Tuning, materialize

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("layers", T.StringType()),
        T.StructField("high_water_mark", T.StringType()),
        T.StructField("committed_at", T.StringType()),
    ]
)

# Layers a table may have before a merge compacts them into one.
MAX_LAYERS = 8


def version_order(df: DataFrame, order_by: list[str]) -> list[Column]:
    """Ordering of competing versions: ``order_by`` as typed, then every other column as
    text in table order (NULL lowest)."""
    rest = [c for c in df.columns if c not in order_by]
    return [F.col(c) for c in order_by] + [F.col(c).cast("string") for c in rest]


def rows_of_repeated_keys(df: DataFrame, key: str, tuning: Tuning = DEFAULT_TUNING) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``key`` occurs once, and rows whose ``key`` occurs more often.

    Rows without a key are in neither.
    """
    present = df.where(F.col(key).isNotNull())
    counts = present.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__rows"))
    repeated = materialize(counts.where(F.col("__rows") > 1).select("__key"), "repeated-keys")
    repeated = checked_broadcast(repeated, repeated.count(), tuning)
    same = F.col(key) == F.col("__key")
    return present.join(repeated, same, "left_anti"), present.join(repeated, same, "left_semi")


def latest_versions(df: DataFrame, key: str, order_by: list[str], tuning: Tuning = DEFAULT_TUNING) -> DataFrame:
    """One row per non-NULL ``key``: the greatest by ``order_by`` then the columns' text.

    ``df`` is read more than once, so it must give the same rows each time.
    """
    once, several = rows_of_repeated_keys(df, key, tuning)
    names = order_by + [c for c in df.columns if c not in order_by]
    # A text column serves as its own text; the others are needed in their own type too.
    typed = [c for c in names if c not in order_by and not isinstance(df.schema[c].dataType, T.StringType)]
    packed = F.struct(
        *[c.alias(f"__o{i}") for i, c in enumerate(version_order(df, order_by))],
        *[F.col(c).alias(f"__t{names.index(c)}") for c in typed],
    )
    best = several.groupBy(key).agg(F.max(packed).alias("__best"))
    picked = [F.col(f"__best.__{'t' if c in typed else 'o'}{names.index(c)}").alias(c) for c in df.columns]
    return once.unionByName(best.select(*picked))


class VersionedTable:
    """A keyed table at ``root`` whose contents change only by committing a new version.

    A version is a list of layers, oldest first. A merge writes one new layer holding only
    the new versions of the keys it touches, so its write is proportional to the change, not
    to the table. Reading resolves the layers: a row of a layer counts unless its key is in a
    newer layer, an anti join against the newer layers' keys whose recorded row counts decide
    whether they are broadcast. After ``max_layers`` layers a merge compacts them into one.
    """

    def __init__(self, spark: SparkSession, root: str, max_layers: int = MAX_LAYERS, tuning: Tuning = DEFAULT_TUNING):
        self.spark = spark
        self.root = root.rstrip("/")
        self.max_layers = max_layers
        self.tuning = tuning
        self._key: str | None = None

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits/*")
        except AnalysisException:
            return None

    def head(self) -> dict | None:
        commits = self._commits()
        if commits is None:
            return None
        row = commits.where(F.col("version").isNotNull()).orderBy(F.col("version").desc()).limit(1).collect()
        return row[0].asDict() if row else None

    def layers(self) -> list[dict]:
        head = self.head()
        return json.loads(head["layers"]) if head else []

    def read(self) -> DataFrame | None:
        head = self.head()
        if not head:
            return None
        layers = json.loads(head["layers"])
        frames = [self.spark.read.parquet(layer["path"]) for layer in layers]
        key = head["key"]
        out = frames[-1]
        newer_keys, newer_rows = frames[-1].select(key), layers[-1]["rows"]
        for layer, frame in zip(reversed(layers[:-1]), reversed(frames[:-1])):
            keys = checked_broadcast(newer_keys, newer_rows, self.tuning)
            out = out.unionByName(frame.join(keys, key, "left_anti"))
            newer_keys, newer_rows = newer_keys.unionByName(frame.select(key)), newer_rows + layer["rows"]
        return out

    def high_water_mark(self):
        head = self.head()
        return head["high_water_mark"] if head else None

    def commit(self, df: DataFrame, high_water_mark=None, replace: bool = False) -> dict:
        """Write ``df`` as a new layer (or as the only layer) and record the new version."""
        head = self.head()
        version = (head["version"] + 1) if head else 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        written = Observation()
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        layers = [] if (replace or not head) else json.loads(head["layers"])
        layers.append({"path": path, "rows": written.get["rows"]})
        mark = high_water_mark if high_water_mark is not None else (head or {}).get("high_water_mark")
        entry = {
            "version": version,
            "key": self._key or (head or {}).get("key"),
            "layers": json.dumps(layers),
            "high_water_mark": None if mark is None else str(mark),
            "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        }
        self.spark.createDataFrame([entry], _COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/_commits/{version:06d}-{uuid.uuid4().hex[:8]}"
        )
        return entry

    def compact(self) -> None:
        """Rewrite the resolved table as a single layer."""
        current = self.read()
        if current is not None:
            self.commit(current, replace=True)

    def merge_latest(self, updates: DataFrame, key: str, order_by: list[str], high_water_mark=None) -> DataFrame:
        """Merge ``updates`` by ``key`` keeping the latest version; returns the new contents.

        Only the current rows of the keys in ``updates`` are read back into the merge, through
        a semi join with those keys (broadcast when counted small).
        """
        self._key = key
        updates = updates.where(F.col(key).isNotNull())
        current = self.read()
        if current is None:
            self.commit(latest_versions(updates, key, order_by, self.tuning), high_water_mark)
            return self.read()
        changed = materialize(updates.select(key).distinct(), "changed-keys")
        touched = current.join(checked_broadcast(changed, changed.count(), self.tuning), key, "left_semi")
        self.commit(latest_versions(touched.unionByName(updates), key, order_by, self.tuning), high_water_mark)
        if len(self.layers()) > self.max_layers:
            self.compact()
        return self.read()


def incremental_merge(
    table: VersionedTable,
    source: DataFrame,
    key: str,
    arrival: str,
    order_by: list[str],
    until=None,
) -> DataFrame:
    """One run of an incremental load: rows that arrived after the stored high-water mark (and
    not after ``until``) are merged by ``key``; the new mark is the latest arrival merged.

    A run that fails before its commit leaves the old mark, so the next run takes the same
    rows again; merging them twice gives the same table, so nothing is lost or doubled.
    ``source`` is read more than once: take a snapshot first of one whose rows change or that
    gains rows with an earlier arrival meanwhile. New, later arrivals do no harm.
    """
    mark = table.high_water_mark()
    batch = source
    if mark is not None:
        batch = batch.where(F.col(arrival) > F.lit(mark).cast(source.schema[arrival].dataType))
    if until is not None:
        batch = batch.where(F.col(arrival) <= F.lit(str(until)).cast(source.schema[arrival].dataType))
    latest = F.max(arrival)
    if isinstance(source.schema[arrival].dataType, T.TimestampType):
        latest = F.date_format(latest, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")  # with its offset, so any session reads the same instant
    newest = batch.agg(latest.cast("string").alias("m")).first()["m"]
    if newest is None:
        current = table.read()
        return current if current is not None else batch
    batch = batch.where(F.col(arrival) <= F.lit(newest).cast(source.schema[arrival].dataType))
    return table.merge_latest(batch, key, order_by, high_water_mark=newest)
