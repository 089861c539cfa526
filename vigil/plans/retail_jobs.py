"""Further retail jobs over the same sources, mappings and rules as the customer revenue job.

Each function taking ``(spark, data_dir)`` reads the tables ``<data_dir>/<name>.parquet``,
writes its dead letter and its result to a fresh folder under the checkpoint root, and
returns the result as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions import values as V
from vigil.operators.dead_letter import dead_letter, failing_rows, validate
from vigil.operators.quarantine import failing_records, quarantine_sources, released
from vigil.plans import customer_revenue as cr
from vigil.plans import dimensions, feed, invoices
from vigil.plans.job import run_job, write_dead_letter, write_sinks
from vigil.session import Workspace, materialize
from vigil.sources.files import read_table

# A purchase before its customer joined. Members are reduced to the last day that each joined,
# so a transaction meets one row, however many a member has.
PURCHASE_BEFORE_JOIN = r"""
WITH joined AS (
  SELECT customer_id, MAX(try_to_date(join_date, 'dd/MM/yyyy')) AS join_day
  FROM members WHERE join_date RLIKE r'^[0-9]{2}/[0-9]{2}/[0-9]{4}\z' GROUP BY customer_id
)
SELECT t.txn_id, t.transaction_date
FROM transactions AS t JOIN joined AS j ON t.customer_id = j.customer_id
WHERE t.transaction_date RLIKE r'^[0-9]{2}/[0-9]{2}/[0-9]{4}\z'
  AND j.join_day > try_to_date(t.transaction_date, 'dd/MM/yyyy')
"""


def _run(spark: SparkSession, data_dir: str, workspace: Workspace, sources: dict, lookups: tuple, sinks: dict) -> None:
    """Run a job without SQL steps: its last clean source goes to all sinks."""
    run_job(spark, {
        "data_sources": sources,
        "lookups": {name: cr.table_entry(data_dir, name) for name in lookups},
        "data_sink": sinks,
        "dead_letter": {"path": workspace.path("dead-letter")},
        "as_of": cr.AS_OF,
        "run_id": cr.RUN_ID,
        "run_time": cr.RUN_TIME,
    })


def edited_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions under checks that a user edited.

    Old transactions pass, nine characters are enough for a phone number, and a purchase before
    the customer joined fails.
    """
    ws = Workspace.create(spark, "edited-checks")
    sinks = {"clean": {"type": "parquet", "path": ws.path("clean")}}
    transactions = {
        **cr.table_entry(data_dir, "txn_records"),
        "record_id": "txn_id",
        "mapping": cr.TRANSACTIONS_MAPPING,
        "remove_checks": [("transaction_date", "Timeliness"), ("phone", "Validity")],
        "checks": [
            {"field": "phone", "predicate": "length(phone) < 9", "details": "phone has fewer than 9 characters"},
            {"field": "transaction_date", "query": PURCHASE_BEFORE_JOIN, "details": "purchase before the customer joined"},
        ],
    }
    sources = {cr.MEMBERS: cr.table_entry(data_dir, "member_records"), cr.TRANSACTIONS: transactions}
    _run(spark, data_dir, ws, sources, ("valid_postcodes", "valid_products", "valid_currencies"), sinks)
    return spark.read.parquet(sinks["clean"]["path"])


def save_clean_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check members and invoice headers, and save the clean invoices as Parquet and as JSON Lines."""
    ws = Workspace.create(spark, "save-clean")
    sinks = {kind: {"type": kind, "path": ws.path(f"invoices-{kind}")} for kind in ("parquet", "json")}
    sources = {
        cr.MEMBERS: {**cr.table_entry(data_dir, "member_records"), "record_id": "customer_id", "mapping": cr.MEMBERS_MAPPING},
        invoices.SOURCE_NAME: {**cr.table_entry(data_dir, "invoice_docs"), "record_id": invoices.RECORD_ID, "mapping": invoices.HEADER_MAPPING},
    }
    _run(spark, data_dir, ws, sources, ("valid_countries", "valid_currencies"), sinks)
    return spark.read.parquet(sinks["parquet"]["path"])


def repaired(transactions: DataFrame) -> DataFrame:
    """Transactions without common format faults: commas in amounts, codes in lower case, ISO dates."""
    def day_first(column: str):
        c = F.col(column)
        day = F.concat_ws("/", F.substring(c, 9, 2), F.substring(c, 6, 2), F.substring(c, 1, 4))
        return F.when(V.parsed_date(c, T.StringType(), "yyyy-MM-dd").isNotNull(), day).otherwise(c)

    return transactions.withColumns({
        "order_amount": F.replace("order_amount", F.lit(","), F.lit("")),
        "product_code": F.upper("product_code"),
        "currency_code": F.upper("currency_code"),
        "transaction_date": day_first("transaction_date"),
        "date_of_birth": day_first("date_of_birth"),
    })


def transaction_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the transactions in quarantine, check them again and release those that now pass."""
    ws = Workspace.create(spark, "repair")
    tables = cr.lookups(spark, data_dir, ("valid_postcodes", "valid_products", "valid_currencies"))
    transactions = cr.transactions(spark, data_dir)
    failing = materialize(failing_rows(transactions, cr.context(), mapping=cr.TRANSACTIONS_MAPPING, lookups=tables), "failing")
    mended = repaired(failing_records(transactions, failing, "txn_id"))
    left = validate(mended, cr.TRANSACTIONS, "txn_id", cr.context(), mapping=cr.TRANSACTIONS_MAPPING, lookups=tables)
    left = write_dead_letter(left, ws.path("dead-letter"))
    sink = {"type": "parquet", "path": ws.path("released")}
    write_sinks(released(mended, left, cr.TRANSACTIONS, "txn_id"), {"released": sink})
    return spark.read.parquet(sink["path"])


def channel_revenue(members: DataFrame, transactions: DataFrame, messages: DataFrame, docs: DataFrame) -> DataFrame:
    """Revenue of clean records per customer, currency and channel, for the customers in ``members``.

    All channels are added up in one pass before the join, so a customer with very many records
    reaches it as one row per currency.
    """
    key = ["customer_id", "currency_code"]
    last = feed.last_messages(messages, *key, "order_amount")
    records = (
        transactions.select(*key, V.exact_amount("order_amount").alias("file_amount"))
        .unionByName(last.select(*key, V.exact_amount("order_amount").alias("feed_amount")), allowMissingColumns=True)
        .unionByName(docs.select(F.col("customer_id").cast("string"), "currency_code", invoices.net_amount().alias("invoice_amount")), allowMissingColumns=True)
    )
    totals = records.where(F.col("customer_id").isNotNull()).groupBy(*key).agg(
        *[F.coalesce(F.sum(c).cast(V.MONEY), F.lit(0).cast(V.MONEY)).alias(c) for c in ("file_amount", "feed_amount")],
        F.coalesce(F.sum("invoice_amount"), F.lit(0.0)).alias("invoice_amount"),
    )
    return totals.join(members.select("customer_id"), "customer_id", "left_semi")


def customer_channel_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the current records of files, topic and invoice documents, and total their revenue."""
    ws = Workspace.create(spark, "channel-revenue")
    ctx, tables = cr.context(), cr.lookups(spark, data_dir)
    members = dimensions.member_dimension_upsert(spark, data_dir)
    transactions = dimensions.incremental_transaction_load(spark, data_dir)
    docs = read_table(spark, data_dir, "invoice_docs")
    messages = materialize(feed.parse_messages(read_table(spark, data_dir, "feed_messages")), "messages")
    violations = write_dead_letter(
        dead_letter(
            validate(members, cr.MEMBERS, "customer_id", ctx, mapping=cr.MEMBERS_MAPPING, lookups=tables),
            validate(transactions, cr.TRANSACTIONS, "txn_id", ctx, mapping=cr.TRANSACTIONS_MAPPING, lookups=tables),
            feed.feed_violations(messages, ctx, tables),
            invoices.invoice_violations(docs, ctx, tables),
        ),
        ws.path("dead-letter"),
    )
    clean = quarantine_sources({
        cr.MEMBERS: (members, "customer_id"),
        cr.TRANSACTIONS: (transactions, "txn_id"),
        feed.SOURCE_NAME: (feed.well_formed(messages), feed.RECORD_ID),
        invoices.SOURCE_NAME: (docs, invoices.RECORD_ID),
    }, violations)
    sink = {"type": "parquet", "path": ws.path("revenue")}
    write_sinks(channel_revenue(*clean.values()), {"revenue": sink})
    return spark.read.parquet(sink["path"])
