"""Revenue per membership status, kept up to date by changes instead of new totals.

A run takes the records that arrived since the last one. A transaction seen before takes back
what its earlier version counted. Each customer's total is part of the state, so a new status
moves it as one amount, and no old transaction is read for that. What comes out of a run are
signed changes per month and status; adding them up gives the revenue at the end of any month.

Each run writes its part of the state to a folder of its own and marks it as complete at the end.
A run that stopped midway left no mark, so the next one takes the same records again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from vigil.functions import values as V
from vigil.operators.joins import checked_broadcast
from vigil.plans import customer_revenue as cr
from vigil.session import Workspace, materialize

TRANSACTION = "txn_id bigint, customer_id string, transactions bigint, amount decimal(38,10), run int"
CUSTOMER = "customer_id string, transactions bigint, amount decimal(38,10), known boolean, membership_status string, run int"
CHANGE = "month string, known boolean, membership_status string, transactions bigint, amount decimal(38,10), run int"
RUN = "run int, folder string, until timestamp_ntz"
_MONTH = "yyyy-MM"


class RevenueState:
    """The state of all complete runs in ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def runs(self) -> list:
        """Run number, folder and the time up to which records are in, of each complete run."""
        try:
            return sorted(self.spark.read.schema(RUN).json(f"{self.root}/complete/*").where("run IS NOT NULL").collect())
        except AnalysisException:
            return []

    def _read(self, part: str, schema: str) -> DataFrame:
        folders = [f"{r.folder}/{part}" for r in self.runs()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _latest(self, part: str, schema: str, key: str, touched: DataFrame) -> DataFrame:
        """The newest state of the ``touched`` keys only."""
        rows = self._read(part, schema).join(touched, key, "left_semi")
        rest = [c for c in rows.columns if c not in (key, "run")]
        return rows.groupBy(key).agg(F.max_by(F.struct(*rest), "run").alias("s")).select(key, "s.*")

    def add(self, txn: DataFrame, members: DataFrame, until: dt.datetime | None = None) -> None:
        """One run: take in all records that arrived before ``until`` and after those of earlier runs."""
        runs = self.runs()
        number, folder = len(runs), f"{self.root}/run-{uuid.uuid4().hex}"
        since = runs[-1].until if runs else None
        if runs and since is None:
            return
        new = lambda df, at: df.where(F.lit(True) if since is None else F.col(at) >= F.lit(since)).where(F.lit(True) if until is None else F.col(at) < F.lit(until))
        txn, members = new(txn.where("txn_id IS NOT NULL"), "ingested_at"), new(members.where("customer_id IS NOT NULL"), "updated_at")

        # The version of each transaction that counts at the end of each month, and what it takes back.
        positive = F.coalesce(V.number_test("order_amount", txn.schema["order_amount"].dataType, lambda v: v > 0), F.lit(False))
        best = F.max(F.struct("ingested_at", "source_file", "order_amount", "customer_id", positive.alias("counts")))
        versions = txn.groupBy("txn_id", F.date_format("ingested_at", _MONTH).alias("month")).agg(best.alias("v"))
        counts = F.col("v.counts") & F.col("v.customer_id").isNotNull()
        versions = materialize(versions.select("txn_id", "month", "v.customer_id", counts.cast("bigint").alias("transactions"), F.when(counts, V.exact_amount(F.col("v.order_amount"))).otherwise(0).cast("decimal(38,10)").alias("amount")), "versions")
        ids = versions.select("txn_id").distinct()
        old = self._latest("transactions", TRANSACTION, "txn_id", checked_broadcast(ids, versions.count())).withColumn("month", F.lit(""))
        value = F.struct("customer_id", "transactions", "amount")
        steps = versions.unionByName(old).select("txn_id", "month", value.alias("now"), F.lag(value).over(Window.partitionBy("txn_id").orderBy("month")).alias("before")).where("month <> ''")
        signed = F.array(F.struct("now.*"), F.struct(F.col("before.customer_id").alias("customer_id"), (-F.col("before.transactions")).alias("transactions"), (-F.col("before.amount")).cast("decimal(38,10)").alias("amount")))
        moved = steps.select("month", F.explode(signed).alias("c")).select("month", "c.*").where(F.col("transactions") != 0)
        moved = moved.groupBy("customer_id", "month").agg(F.sum("transactions").alias("transactions"), F.sum("amount").cast("decimal(38,10)").alias("amount"))

        # A customer's months in which revenue or status changed, after the state that earlier runs left.
        statuses = members.groupBy("customer_id", F.date_format("updated_at", _MONTH).alias("month")).agg(F.max(F.struct("updated_at", "membership_status")).alias("m"))
        statuses = statuses.select("customer_id", "month", F.struct("m.membership_status").alias("status"))
        events = materialize(moved.join(statuses, ["customer_id", "month"], "full"), "events")
        customers = events.select("customer_id").distinct()
        left = self._latest("customers", CUSTOMER, "customer_id", checked_broadcast(customers, events.count()))
        left = left.select("customer_id", F.lit("").alias("month"), "transactions", "amount", F.when(F.col("known"), F.struct("membership_status")).alias("status"))
        so_far = Window.partitionBy("customer_id").orderBy("month")
        totals = events.unionByName(left).select(
            "customer_id", "month",
            F.coalesce(F.sum("transactions").over(so_far), F.lit(0)).alias("transactions"),
            F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast("decimal(38,10)").alias("amount"),
            F.last("status", ignorenulls=True).over(so_far).alias("status"),
        ).withColumn("known", F.col("status").isNotNull()).withColumn("membership_status", F.col("status.membership_status")).drop("status")
        totals = materialize(totals, "totals")
        state = F.struct("known", "membership_status", "transactions", "amount")
        pairs = totals.select("month", state.alias("now"), F.lag(state).over(so_far).alias("before")).where("month <> ''")
        taken = F.struct("before.known", "before.membership_status", (-F.col("before.transactions")).alias("transactions"), (-F.col("before.amount")).cast("decimal(38,10)").alias("amount"))
        changes = pairs.select("month", F.explode(F.array(F.col("now"), taken)).alias("c")).select("month", "c.*").where("known IS NOT NULL")
        changes = changes.groupBy("month", "known", "membership_status").agg(F.sum("transactions").alias("transactions"), F.sum("amount").cast("decimal(38,10)").alias("amount"))
        # A month in which records arrived has a state, even if nothing counted.
        arrived = versions.select("month").unionByName(statuses.select("month")).distinct()
        empty = arrived.select("month", F.lit(False).alias("known"), F.lit(None).cast("string").alias("membership_status"), F.lit(0).cast("bigint").alias("transactions"), F.lit(0).cast("decimal(38,10)").alias("amount"))

        run = F.lit(number).alias("run")
        last = lambda df, key: df.groupBy(key).agg(F.max_by(F.struct(*[c for c in df.columns if c not in (key, "month")]), "month").alias("s")).select(key, "s.*", run)
        last(versions, "txn_id").write.parquet(f"{folder}/transactions")
        last(totals, "customer_id").write.parquet(f"{folder}/customers")
        changes.unionByName(empty).select("*", run).write.parquet(f"{folder}/changes")
        self.spark.createDataFrame([(number, folder, until)], RUN).coalesce(1).write.json(f"{self.root}/complete/{number}")

    def revenue(self) -> DataFrame:
        """Transactions and amount per membership status at the end of each month with records."""
        changes = materialize(self._read("changes", CHANGE).groupBy("month", "known", "membership_status").agg(F.sum("transactions").alias("transactions"), F.sum("amount").alias("amount")), "changes")
        months = changes.agg(F.array_sort(F.collect_set("month"))).first()[0]
        later = F.filter(F.lit(months).cast("array<string>"), lambda m: m >= F.col("month"))
        each = changes.where("known").select(F.explode(later).alias("month"), "membership_status", "transactions", "amount")
        sums = each.groupBy("month", "membership_status").agg(F.sum("transactions").alias("transactions"), F.sum("amount").cast(V.MONEY).alias("amount"))
        return sums.where(F.col("transactions") > 0)


def revenue_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per membership status and month, from three runs over the records as they arrived."""
    state = RevenueState(spark, Workspace.create(spark, "revenue-changes").root)
    for until in (dt.datetime(2024, 1, 1), dt.datetime(2024, 9, 15, 12), None):
        state.add(cr.transactions(spark, data_dir), cr.members(spark, data_dir), until)
    return state.revenue()
