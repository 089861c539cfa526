"""Landing reports on the transaction exports: unknown customers, resent records, late data.

* ``check_customer_reference`` is referential integrity written as a lookup rule: the member
  table is the list of allowed customer numbers, so it runs through the same counted-
  broadcast-or-shuffle join as every lookup.
* ``transaction_versions`` lists the txn_ids delivered more than once (exact re-deliveries
  and corrected resends) with what changed.
* ``late_arrivals`` measures, per business month, how many rows landed more than 30 days
  after their transaction date.
* ``quality_by_source_file`` scores every landed file: rows, rows failing at least one rule
  of the transaction mapping, and the share that passes, to find bad deliveries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import values as V
from vigil.operators import checks as C
from vigil.operators.checks import LookupTables, checks_from_mapping, flag_failures
from vigil.operators.dead_letter import validate
from vigil.operators.upsert import rows_of_repeated_keys
from vigil.plans import customer_revenue as cr

LATE_AFTER_DAYS = 30


def check_customer_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose non-NULL customer number matches no member row, as dead-letter rows."""
    check = C.in_lookup("customer_id", "member_records", "customer_id", "customer_id is not a known member")
    tables = LookupTables({"member_records": cr.members(spark, data_dir)})
    return validate(cr.transactions(spark, data_dir), cr.TRANSACTIONS, "txn_id", cr.context(), checks=[check], lookups=tables)


def versions(txn: DataFrame) -> DataFrame:
    """Repeated txn_ids with their versions. Only rows of repeated txn_ids are compared, and
    equal rows are combined before they are counted."""
    _, resent = rows_of_repeated_keys(txn, "txn_id")
    content = [c for c in txn.columns if c not in ("source_file", "ingested_at")]
    times = [F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at")]
    return (
        resent.groupBy(*content)
        .agg(F.count(F.lit(1)).alias("deliveries"), *times)
        .groupBy("txn_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count(F.lit(1)).alias("versions"),
            F.coalesce(F.min("order_amount") != F.max("order_amount"), F.lit(False)).alias("amount_changed"),
            F.min("first_ingested_at").alias("first_ingested_at"),
            F.max("last_ingested_at").alias("last_ingested_at"),
        )
    )


def transaction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """txn_ids landed more than once: deliveries, distinct versions, whether the amount changed."""
    return versions(cr.transactions(spark, data_dir))


def lateness(txn: DataFrame, date_format: str = "dd/MM/yyyy") -> DataFrame:
    day = V.parsed_date("transaction_date", txn.schema["transaction_date"].dataType, date_format)
    delay = F.datediff(F.to_date("ingested_at"), day)
    return (
        txn.select(F.date_format(day, "yyyy-MM").alias("month"), delay.alias("delay"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") > LATE_AFTER_DAYS).alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
        )
        .select("month", F.col("rows").cast("bigint"), F.col("late_rows").cast("bigint"), F.col("max_delay_days").cast("int"))
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business month: rows, rows landed more than 30 days late, the longest delay."""
    return lateness(cr.transactions(spark, data_dir))


def quality_by_file(txn: DataFrame, ctx, lookups) -> DataFrame:
    """Rows and failing rows (any rule of the transaction mapping) per landed file."""
    checks = checks_from_mapping(cr.TRANSACTIONS_MAPPING)
    columns = list(dict.fromkeys(["source_file"] + [c.source_column for c in checks]))
    flagged, conditions = flag_failures(txn.select(*columns), checks, ctx, lookups)
    failed = reduce(lambda a, b: a | b, conditions)
    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(failed).alias("failing_rows"),
    ).select(
        "source_file",
        F.col("rows").cast("bigint"),
        F.col("failing_rows").cast("bigint"),
        (F.lit(1.0) - F.col("failing_rows") / F.col("rows")).alias("pass_rate"),
    )


def quality_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed transactions file: rows, rows failing any rule, pass rate."""
    tables = cr.lookups(spark, data_dir, ("valid_postcodes", "valid_products", "valid_currencies"))
    return quality_by_file(cr.transactions(spark, data_dir), cr.context(), tables)
