"""Profiling jobs over the customer revenue sources, and validation driven by the profile.

``auto_mapped_validation`` is the whole flow without a hand-written mapping: suggest a
semantic type for every column from its name and its values, expand the suggestions into
rules, and validate. Only the suggestions (one row per column) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import values as V
from vigil.operators import profile
from vigil.operators.dead_letter import dead_letter, validate
from vigil.plans import customer_revenue as cr

IDENTIFIERS = {cr.TRANSACTIONS: "txn_id", cr.MEMBERS: "customer_id"}


def _sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {cr.TRANSACTIONS: cr.transactions(spark, data_dir), cr.MEMBERS: cr.members(spark, data_dir)}


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical type of every column of both file sources, over all their rows."""
    frames = [profile.infer_column_types(df, name) for name, df in _sources(spark, data_dir).items()]
    return frames[0].unionByName(frames[1])


def suggest_semantic_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested semantic type of every column of both sources ('' when none fits)."""
    tables = cr.lookups(spark, data_dir)
    frames = [
        profile.suggest_semantic_types(df, name, cr.context(), tables)
        for name, df in _sources(spark, data_dir).items()
    ]
    return frames[0].unionByName(frames[1])


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, NULL and approximate distinct counts of every transactions column."""
    return profile.approx_profile(cr.transactions(spark, data_dir))


def amount_quantiles(txn: DataFrame, date_format: str = "dd/MM/yyyy", accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of parseable amounts per transaction month.

    ``percentile_approx`` keeps a mergeable sketch per month on every partition, so the
    shuffle carries sketches, not amounts; its rank error is at most n / ``accuracy``.
    """
    types = txn.schema
    day = V.parsed_date("transaction_date", types["transaction_date"].dataType, date_format)
    value = V.parsed_number("order_amount", types["order_amount"].dataType).cast("double")
    rows = txn.select(F.date_format(day, "yyyy-MM").alias("month"), value.alias("amount")).where(
        F.col("month").isNotNull() & F.col("amount").isNotNull()
    )
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.95], accuracy).alias("q"),
    ).select("month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_quantiles(cr.transactions(spark, data_dir))


def auto_mapped_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter rows of both sources under the suggested mapping, with no manual mapping."""
    sources = _sources(spark, data_dir)
    tables = cr.lookups(spark, data_dir)
    ctx = cr.context()
    suggestions = [profile.suggest_semantic_types(df, name, ctx, tables) for name, df in sources.items()]
    mapping = profile.mapping_from_suggestions(suggestions[0].unionByName(suggestions[1]))
    return dead_letter(*[
        validate(df, name, IDENTIFIERS[name], ctx, mapping=mapping.get(name, {}), lookups=tables)
        for name, df in sources.items()
    ])
