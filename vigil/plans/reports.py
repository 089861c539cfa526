"""Reports over the customer revenue job: violation counts, column scores, reconciliation,
and revenue of the clean records.

All of them are aggregations Spark runs partially on each partition before its shuffle, so
a source or customer holding a large share of rows is combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import values as V
from vigil.functions.udfs import CUSTOM_LENGTH, register_functions
from vigil.operators.checks import checks_from_mapping, flag_failures
from vigil.plans import customer_revenue as cr


def distinct_with_null(c: Column) -> Column:
    """Number of distinct values, NULL counted as one value."""
    return (F.count_distinct(c) + F.coalesce(F.max(F.when(c.isNull(), 1)), F.lit(0))).cast("bigint")


def summarize_dead_letter(dl: DataFrame) -> DataFrame:
    rid = F.col("record_identifier_value")
    return dl.groupBy("source_name", "field_name", "check_type").agg(
        F.count(F.lit(1)).alias("violations"),
        distinct_with_null(rid).alias("records"),
    )


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations and distinct failing records per source, field and check type."""
    return summarize_dead_letter(cr.dead_letter_all_sources(spark, data_dir))


def score_columns(df: DataFrame, source_name: str, mapping, ctx, lookups) -> DataFrame:
    """Rows, NULLs and failing rows per mapped column, from one pass over the source.

    A row fails a column when it fails any rule of the column's types; each row counts once
    per column, by its own values.
    """
    pairs_checks = checks_from_mapping(mapping)
    columns = list(dict.fromkeys(c.source_column for c in pairs_checks))
    flagged, conditions = flag_failures(df.select(*columns), pairs_checks, ctx, lookups)
    by_column: dict[str, list[Column]] = {c: [] for c in columns}
    for check, cond in zip(pairs_checks, conditions):
        by_column[check.source_column].append(cond)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, column in enumerate(columns):
        aggs.append(F.count_if(F.col(column).isNull()).alias(f"__nulls_{i}"))
        aggs.append(F.count_if(reduce(lambda a, b: a | b, by_column[column])).alias(f"__fails_{i}"))
    totals = flagged.agg(*aggs)
    entries = [
        F.struct(
            F.lit(column).alias("field_name"),
            F.col(f"__nulls_{i}").alias("null_values"),
            F.col(f"__fails_{i}").alias("failing_rows"),
        )
        for i, column in enumerate(columns)
    ]
    rows = F.col("__rows")
    return totals.select(rows, F.explode(F.array(*entries)).alias("s")).select(
        F.lit(source_name).alias("source_name"),
        F.col("s.field_name").alias("field_name"),
        rows.cast("bigint").alias("rows"),
        F.col("s.null_values").cast("bigint").alias("null_values"),
        F.col("s.failing_rows").cast("bigint").alias("failing_rows"),
        F.when(rows > 0, F.lit(1.0) - F.col("s.failing_rows") / rows).alias("pass_rate"),
    )


def column_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = cr.lookups(spark, data_dir)
    ctx = cr.context()
    return score_columns(cr.transactions(spark, data_dir), cr.TRANSACTIONS, cr.TRANSACTIONS_MAPPING, ctx, tables).unionByName(
        score_columns(cr.members(spark, data_dir), cr.MEMBERS, cr.MEMBERS_MAPPING, ctx, tables)
    )


def reconcile(source_name: str, source: DataFrame, clean: DataFrame, dl: DataFrame) -> DataFrame:
    """Input, kept and removed rows, failing identifiers and violations of one source."""
    mine = dl.where(F.col("source_name") == source_name)
    metrics = [
        source.agg(F.count(F.lit(1)).alias("v")).select(F.lit("input_rows").alias("metric"), "v"),
        clean.agg(F.count(F.lit(1)).alias("v")).select(F.lit("clean_rows").alias("metric"), "v"),
        mine.agg(distinct_with_null(F.col("record_identifier_value")).alias("v")).select(
            F.lit("bad_identifiers").alias("metric"), "v"
        ),
        mine.agg(F.count(F.lit(1)).alias("v")).select(F.lit("violations").alias("metric"), "v"),
    ]
    long = reduce(lambda a, b: a.unionByName(b), metrics).withColumn("source_name", F.lit(source_name))
    wide = long.groupBy("source_name").pivot("metric", ["input_rows", "clean_rows", "bad_identifiers", "violations"]).agg(
        F.first("v")
    )
    return wide.select(
        "source_name",
        F.col("input_rows").cast("bigint").alias("input_rows"),
        F.col("clean_rows").cast("bigint").alias("clean_rows"),
        (F.col("input_rows") - F.col("clean_rows")).cast("bigint").alias("removed_rows"),
        F.coalesce(F.col("bad_identifiers"), F.lit(0)).cast("bigint").alias("bad_identifiers"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def quarantine_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    sources, dl, clean = cr.checked_run(spark, data_dir)
    return reconcile(cr.TRANSACTIONS, sources[cr.TRANSACTIONS], clean[cr.TRANSACTIONS], dl).unionByName(
        reconcile(cr.MEMBERS, sources[cr.MEMBERS], clean[cr.MEMBERS], dl)
    )


def monthly_revenue(clean_txn: DataFrame, ctx) -> DataFrame:
    day = V.parsed_date("transaction_date", clean_txn.schema["transaction_date"].dataType, ctx.date_format)
    return (
        clean_txn.select(F.date_format(day, "yyyy-MM").alias("month"), "currency_code", V.exact_amount("order_amount").alias("amount"))
        .groupBy("month", "currency_code")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast(V.MONEY).alias("amount"))
    )


def monthly_clean_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean revenue per month of the transaction date and currency."""
    return monthly_revenue(cr.clean_transactions(spark, data_dir), cr.context())


def revenue_by_tier(clean_txn: DataFrame, clean_members: DataFrame) -> DataFrame:
    """Clean transactions joined to clean members, totalled per membership tier.

    Transactions are first totalled per customer, so each customer enters the join once,
    however many transactions it has; a customer with several member rows counts once per row.
    """
    per_customer = (
        clean_txn.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(V.exact_amount("order_amount")).alias("amount"))
    )
    joined = per_customer.join(clean_members.select("customer_id", "membership_status"), "customer_id")
    return joined.groupBy("membership_status").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.sum("n").cast("bigint").alias("txn_count"),
        F.sum("amount").cast(V.MONEY).alias("amount"),
    )


def revenue_by_membership_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, clean = cr.checked_run(spark, data_dir)
    return revenue_by_tier(clean[cr.TRANSACTIONS], clean[cr.MEMBERS])


def custom_length_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured ``custom_length`` function applied to every member name, through SQL."""
    register_functions(spark, [CUSTOM_LENGTH])
    cr.members(spark, data_dir).createOrReplaceTempView("member_records")
    return spark.sql(
        "SELECT customer_id, customer_name, custom_length(customer_name) AS name_length FROM member_records"
    )
