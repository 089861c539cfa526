"""The SQL step operators on their own, each over the clean sources of the customer revenue
job: a projection with computed columns, an inner equi-join, a grouped sum, and the
``custom_upper`` function called from SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.functions.udfs import CUSTOM_LENGTH, CUSTOM_UPPER, register_functions
from vigil.plans import customer_revenue as cr
from vigil.plans.steps import run_steps


def _run(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    register_functions(spark, [CUSTOM_LENGTH, CUSTOM_UPPER])
    _, dl, clean = cr.checked_run(spark, data_dir)
    return run_steps(spark, clean, [{"name": "result", "sql": sql}], dl)


def sql_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected, computed and renamed columns of the clean members."""
    return _run(spark, data_dir,
                "SELECT customer_id AS member, upper(membership_status) AS tier, "
                "custom_length(customer_name) AS name_length FROM filtered_members")


def sql_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions joined to clean members on the customer number."""
    return _run(spark, data_dir,
                "SELECT t.txn_id, t.customer_id, m.customer_name, m.membership_status "
                "FROM transactions AS t JOIN members AS m ON t.customer_id = m.customer_id")


def sql_group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean order amounts summed per customer number."""
    return _run(spark, data_dir,
                "SELECT customer_id, CAST(SUM(CAST(trim(order_amount) AS DECIMAL(38, 10))) AS DECIMAL(38, 2)) AS amount "
                "FROM transactions GROUP BY customer_id")


def custom_upper_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured ``custom_upper`` function applied to every member name, through SQL."""
    register_functions(spark, [CUSTOM_UPPER])
    cr.members(spark, data_dir).createOrReplaceTempView("member_records")
    return spark.sql("SELECT customer_id, customer_name, custom_upper(customer_name) AS upper_name FROM member_records")
