"""Dimension tables and incremental loads kept at the latest version of each key.

* member table: one row per ``customer_id`` text, latest ``updated_at``; ties go to the
  greatest ``membership_status``, then ``customer_name``, then the other columns as text.
* employee table: one row per ``employee_id``, latest ``updated_at``; ties go to the greatest
  ``department``, then ``full_name``, then the other columns as text.
* transactions: loaded by arrival time (``ingested_at``) after the stored high-water mark,
  one row per ``txn_id``; ties go to the greatest ``source_file``, then ``order_amount``.

Each target is a :class:`vigil.operators.upsert.VersionedTable` under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators.upsert import VersionedTable, incremental_merge
from vigil.session import Workspace
from vigil.sources.files import read_table

MEMBER_KEY, MEMBER_ORDER = "customer_id", ["updated_at", "membership_status", "customer_name"]
STAFF_KEY, STAFF_ORDER = "employee_id", ["updated_at", "department", "full_name"]
TXN_KEY, TXN_ARRIVAL, TXN_ORDER = "txn_id", "ingested_at", ["ingested_at", "source_file", "order_amount"]


def merge_members(table: VersionedTable, extract: DataFrame) -> DataFrame:
    return table.merge_latest(extract, MEMBER_KEY, MEMBER_ORDER)


def merge_staff(table: VersionedTable, extract: DataFrame) -> DataFrame:
    return table.merge_latest(extract, STAFF_KEY, STAFF_ORDER)


def load_transactions(table: VersionedTable, source: DataFrame, until=None) -> DataFrame:
    return incremental_merge(table, source, TXN_KEY, TXN_ARRIVAL, TXN_ORDER, until)


def member_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member extract merged into a new member table."""
    table = VersionedTable(spark, Workspace.create(spark, "members-dim").root)
    return merge_members(table, read_table(spark, data_dir, "member_records"))


def staff_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The HR extract merged into a new employee table."""
    table = VersionedTable(spark, Workspace.create(spark, "staff-dim").root)
    return merge_staff(table, read_table(spark, data_dir, "staff_records"))


def incremental_transaction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One incremental run over the transactions into a new target: everything that arrived
    after the (empty) high-water mark."""
    table = VersionedTable(spark, Workspace.create(spark, "txn-load").root)
    return load_transactions(table, read_table(spark, data_dir, "txn_records"))
