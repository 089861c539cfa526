"""The customer revenue job: validate transactions and members, quarantine, total revenue.

Transactions are the landed purchase records (identifier ``txn_id``); members are the
customer master (identifier ``customer_id``). Each mapped column gets its semantic type's
rules; every violation goes to the dead letter; every record with a violation is held back;
the clean records are joined on ``customer_id`` and order amounts are totalled per
upper-cased customer name.

The functions taking ``(spark, data_dir)`` read the tables ``<data_dir>/<name>.parquet`` and
run one part of this job; outputs go to a fresh folder under the checkpoint root.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vigil.functions.udfs import CUSTOM_LENGTH, CUSTOM_UPPER
from vigil.operators.checks import LookupTables
from vigil.operators.dead_letter import dead_letter, validate
from vigil.operators.quarantine import quarantine, quarantine_sources
from vigil.plans.job import JobResult, run_job
from vigil.session import RunContext, Workspace, materialize
from vigil.sources.files import read_table

TRANSACTIONS = "transactions"
MEMBERS = "members"

# Semantic type of each checked column.
TRANSACTIONS_MAPPING = {
    "email": "Email Address",
    "phone": "Phone Number",
    "date_of_birth": "Date of Birth",
    "postal_code": "Postal Code",
    "transaction_date": "Transaction Date",
    "order_amount": "Order Amount",
    "product_code": "Product Code",
    "quantity": "Quantity",
    "currency_code": "Currency Code",
    "tax_rate": "Tax Rate",
}
MEMBERS_MAPPING = {
    "customer_id": "Customer ID",
    "customer_name": "Customer Name",
    "join_date": "Hire Date",
    "last_purchase_date": "Transaction Date",
    "country_code": "Country Code",
    "age": "Age",
}
LOOKUP_TABLES = ("valid_postcodes", "valid_products", "valid_countries", "valid_currencies")

# The run the job's reports are pinned to.
AS_OF = dt.date(2024, 12, 31)
RUN_ID = "r1"
RUN_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)

# The job's SQL steps. Amounts are totalled per customer before the join, so a customer with
# a large share of all transactions reaches the join (and its shuffle) as a single row; a
# transaction still counts once per matching member row, as in a plain join-then-sum.
REVENUE_STEPS = [
    {
        "name": "customer_amounts",
        "sql": "SELECT customer_id, SUM(CAST(trim(order_amount) AS DECIMAL(38, 10))) AS amount "
               "FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id",
    },
    {
        "name": "join_result",
        "sql": "SELECT custom_upper(m.customer_name) AS customer_name, a.amount "
               "FROM customer_amounts AS a JOIN members AS m ON a.customer_id = m.customer_id",
    },
    {
        "name": "revenue",
        "sql": "SELECT customer_name, CAST(SUM(amount) AS DECIMAL(38, 2)) AS total_amount "
               "FROM join_result GROUP BY customer_name",
    },
]


def context() -> RunContext:
    return RunContext.create(AS_OF, RUN_ID, RUN_TIME)


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_records")


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_records")


def lookups(spark: SparkSession, data_dir: str, names=LOOKUP_TABLES) -> LookupTables:
    return LookupTables({name: read_table(spark, data_dir, name) for name in names})


def transaction_violations(spark: SparkSession, data_dir: str, lookup_tables=None) -> DataFrame:
    return validate(
        transactions(spark, data_dir), TRANSACTIONS, "txn_id", context(),
        mapping=TRANSACTIONS_MAPPING,
        lookups=lookup_tables or lookups(spark, data_dir, ("valid_postcodes", "valid_products", "valid_currencies")),
    )


def member_violations(spark: SparkSession, data_dir: str, lookup_tables=None) -> DataFrame:
    return validate(
        members(spark, data_dir), MEMBERS, "customer_id", context(),
        mapping=MEMBERS_MAPPING,
        lookups=lookup_tables or lookups(spark, data_dir, ("valid_countries",)),
    )


def dead_letter_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation of both sources, one row per input row per failed rule."""
    tables = lookups(spark, data_dir)
    return dead_letter(
        transaction_violations(spark, data_dir, tables),
        member_violations(spark, data_dir, tables),
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions without any record (txn_id) that has a transactions violation."""
    return quarantine(transactions(spark, data_dir), transaction_violations(spark, data_dir), TRANSACTIONS, "txn_id")


def clean_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members without any record (customer_id) that has a members violation."""
    return quarantine(members(spark, data_dir), member_violations(spark, data_dir), MEMBERS, "customer_id")


def checked_run(spark: SparkSession, data_dir: str) -> tuple[dict, DataFrame, dict]:
    """Sources, the dead letter written once to shared storage, and the clean sources."""
    sources = {TRANSACTIONS: transactions(spark, data_dir), MEMBERS: members(spark, data_dir)}
    dl = materialize(dead_letter_all_sources(spark, data_dir), "dead-letter")
    clean = quarantine_sources(
        {TRANSACTIONS: (sources[TRANSACTIONS], "txn_id"), MEMBERS: (sources[MEMBERS], "customer_id")}, dl
    )
    return sources, dl, clean


def table_entry(data_dir: str, name: str) -> dict:
    """The source entry of a table in ``data_dir``."""
    return {"type": "parquet", "path": f"{data_dir.rstrip('/')}/{name}.parquet"}


def job_config(data_dir: str, workspace: Workspace, sinks: dict | None = None) -> dict:
    """The job as a config: Parquet sources, the lookups, both functions, the steps, one
    Parquet sink and a dead-letter path, all under ``workspace``."""
    table = partial(table_entry, data_dir)
    return {
        "data_sources": {
            TRANSACTIONS: {**table("txn_records"), "record_id": "txn_id", "mapping": TRANSACTIONS_MAPPING},
            MEMBERS: {**table("member_records"), "record_id": "customer_id", "mapping": MEMBERS_MAPPING},
        },
        "lookups": {name: table(name) for name in LOOKUP_TABLES},
        "custom_functions": [CUSTOM_LENGTH, CUSTOM_UPPER],
        "steps": REVENUE_STEPS,
        "data_sink": sinks if sinks is not None else {
            "revenue_parquet": {"type": "parquet", "path": workspace.path("revenue-parquet")},
        },
        "dead_letter": {"path": workspace.path("dead-letter"), "format": "parquet"},
        "as_of": AS_OF,
        "run_id": RUN_ID,
        "run_time": RUN_TIME,
    }


def run(spark: SparkSession, data_dir: str, sinks: dict | None = None) -> tuple[JobResult, dict]:
    ws = Workspace.create(spark, "customer-revenue")
    config = job_config(data_dir, ws, sinks)
    return run_job(spark, config), config


def customer_revenue_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job and return the revenue per customer name as written to the sink."""
    result, config = run(spark, data_dir)
    sink = next(iter(config["data_sink"].values()))
    return spark.read.parquet(sink["path"])


def write_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job and return the dead-letter rows read back from the configured path."""
    result, config = run(spark, data_dir)
    return spark.read.parquet(config["dead_letter"]["path"])


def write_result_to_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with a Parquet sink and then a CSV sink; return the Parquet sink's rows."""
    ws = Workspace.create(spark, "customer-revenue-sinks")
    sinks = {
        "revenue_parquet": {"type": "parquet", "path": ws.path("revenue-parquet")},
        "revenue_csv": {"type": "csv", "path": ws.path("revenue-csv")},
    }
    config = job_config(data_dir, ws, sinks)
    run_job(spark, config)
    return spark.read.parquet(sinks["revenue_parquet"]["path"])
