"""Jobs that follow customers and their records over time.

* ``member_at_purchase`` gives each clean transaction the membership status of its day.
* ``linked_customer_revenue_job`` totals revenue per real customer, who may have several numbers.
* ``dead_letter_comparison_job`` compares the violations of two validation runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions import values as V
from vigil.operators.dead_letter import validate
from vigil.operators.joins import checked_broadcast
from vigil.operators.linking import linked_groups
from vigil.operators.upsert import latest_versions, rows_of_repeated_keys
from vigil.plans import customer_revenue as cr
from vigil.plans.dimensions import TXN_ARRIVAL, TXN_KEY, TXN_ORDER
from vigil.plans.job import run_job, write_dead_letter, write_sinks
from vigil.session import RunContext, Workspace, materialize

TXN_LOOKUPS = ("valid_postcodes", "valid_products", "valid_currencies")
#: A row that shares one of these with another customer number belongs to the same customer.
CONTACTS = ["email", "phone", "account_number"]


def with_status_of_day(txn: DataFrame, members: DataFrame, date_format: str = V.DEFAULT_DATE_FORMAT) -> DataFrame:
    """``txn`` with the newest membership status before the end of the transaction's day, and its time.

    The status is looked up once for each customer and day, however many transactions there
    are. No customer has more such days than the calendar, and a large customer's transactions
    get their status day by day.
    """
    dated = txn.withColumn("__day", V.parsed_date("transaction_date", txn.schema["transaction_date"].dataType, date_format))
    versions = members.where(F.col("customer_id").isNotNull()).groupBy("customer_id", F.to_date("updated_at").alias("__day"))
    versions = versions.agg(F.max(F.struct("updated_at", "membership_status")).alias("version"))
    days = dated.where(F.col("customer_id").isNotNull() & F.col("__day").isNotNull()).select("customer_id", "__day", F.lit(True).alias("asked")).distinct()
    # On the same day, versions count before the transactions.
    so_far = Window.partitionBy("customer_id").orderBy("__day", F.col("asked").asc_nulls_first())
    each = versions.unionByName(days, allowMissingColumns=True)
    known = each.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("asked").drop("asked")
    found = dated.join(known, ["customer_id", "__day"], "left")
    return found.select(*[txn[V.quoted(c)] for c in txn.columns], F.col("version.membership_status").alias("membership_status"), F.col("version.updated_at").alias("status_since"))


def member_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean transaction with the membership status its customer had that day."""
    txn = cr.clean_transactions(spark, data_dir).select("txn_id", "customer_id", "transaction_date", "order_amount")
    return with_status_of_day(txn, cr.members(spark, data_dir))


def revenue_per_linked_customer(txn: DataFrame) -> DataFrame:
    """Revenue per currency of customers, whose numbers are linked by a shared email, phone or account.

    Numbers that share a contact are each linked to the smallest of them, so a contact that very
    many share costs one link for each, and a contact of one number costs none. A group's name is
    its smallest customer number.
    """
    txn = txn.where(F.col("customer_id").isNotNull())
    contacts = F.explode(F.array(*[F.when(F.col(c) != "", F.concat(F.lit(f"contact {c} "), c)) for c in CONTACTS]))
    held = materialize(txn.select("customer_id", contacts.alias("contact")).where(F.col("contact").isNotNull()).distinct(), "contacts")
    shared = held.groupBy("contact").agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("last")).where(F.col("b") != F.col("last"))
    shared = materialize(shared.drop("last"), "shared-contacts")
    links = held.join(checked_broadcast(shared, shared.count()), "contact").select(F.col("customer_id").alias("a"), "b")
    groups = linked_groups(links).withColumnRenamed("id", "customer_id")
    amounts = txn.groupBy("customer_id", "currency_code").agg(F.sum(V.exact_amount("order_amount")).alias("amount"))
    amounts = materialize(amounts.join(groups, "customer_id", "left").withColumn("group_id", F.coalesce("group_id", "customer_id")), "amounts")
    sizes = amounts.groupBy("group_id").agg(F.count_distinct("customer_id").alias("customers"))
    totals = amounts.groupBy("group_id", "currency_code").agg(F.sum("amount").cast(V.MONEY).alias("total_amount"))
    return totals.join(sizes, "group_id").select("group_id", "currency_code", "customers", "total_amount")


def linked_customer_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and quarantine the transactions, then write the revenue per linked customer."""
    ws = Workspace.create(spark, "linked-customers")
    transactions = {**cr.table_entry(data_dir, "txn_records"), "record_id": "txn_id", "mapping": cr.TRANSACTIONS_MAPPING}
    result = run_job(spark, {
        "data_sources": {cr.TRANSACTIONS: transactions},
        "lookups": {name: cr.table_entry(data_dir, name) for name in TXN_LOOKUPS},
        "dead_letter": {"path": ws.path("dead-letter")},
        "as_of": cr.AS_OF,
        "run_id": cr.RUN_ID,
        "run_time": cr.RUN_TIME,
    })
    sink = {"type": "parquet", "path": ws.path("revenue")}
    write_sinks(revenue_per_linked_customer(result.clean[cr.TRANSACTIONS]), {"revenue": sink})
    return spark.read.parquet(sink["path"])


def compare_dead_letters(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Violations per field and check type that are new, resolved or in both dead letters.

    A violation is the same in both if record, field and check type are.
    """
    same = ["record_identifier_value", "field_name", "check_type"]
    each = earlier.select(*same, F.lit(1).alias("run")).unionByName(later.select(*same, F.lit(2).alias("run")))
    seen = each.groupBy(*same).agg(F.bit_or("run").alias("runs"))
    counts = [F.count_if(F.col("runs") == runs).alias(name) for name, runs in (("new_violations", 2), ("resolved_violations", 1), ("remaining_violations", 3))]
    return seen.groupBy("field_name", "check_type").agg(*counts)


def dead_letter_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the transactions as known at the end of November and of December 2024, and compare.

    A transaction that arrived once is the same in every run that knows it, so these are stored
    once for both runs, and only the others have their latest version picked for each run.
    """
    ws = Workspace.create(spark, "compared-runs")
    tables = cr.lookups(spark, data_dir, TXN_LOOKUPS)
    once, several = rows_of_repeated_keys(cr.transactions(spark, data_dir), TXN_KEY)
    once = materialize(once.select(TXN_KEY, TXN_ARRIVAL, *cr.TRANSACTIONS_MAPPING), "single-transactions")
    several = materialize(several, "repeated-transactions")
    written = []
    for run_id, as_of in (("r1", dt.date(2024, 11, 30)), ("r2", cr.AS_OF)):
        single, repeated = once, several
        if as_of != cr.AS_OF:
            known = F.col("ingested_at") < F.lit(str(as_of + dt.timedelta(days=1))).cast("timestamp_ntz")
            single, repeated = single.where(known), repeated.where(known)
        latest = materialize(latest_versions(repeated, TXN_KEY, TXN_ORDER).select(*single.columns), "latest-transactions")
        found = validate(single.unionByName(latest), cr.TRANSACTIONS, TXN_KEY, RunContext.create(as_of, run_id, cr.RUN_TIME), mapping=cr.TRANSACTIONS_MAPPING, lookups=tables)
        written.append(write_dead_letter(found, {"path": ws.path(f"dead-letter-{run_id}")}))
    return compare_dead_letters(*written)
