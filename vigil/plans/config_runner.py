"""A whole retail quality run described only by config, executed by the job runner.

Five sources (transactions, members, the HR extract, invoice headers and the readable messages
of the feed) with their
semantic mappings, one user-written check, the two example functions, SQL steps that use
the clean views, ``DeadLetterTable`` and the functions, and one Parquet sink.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vigil.functions.udfs import CUSTOM_LENGTH, CUSTOM_UPPER
from vigil.plans import customer_revenue as cr
from vigil.plans import feed
from vigil.plans.invoices import HEADER_MAPPING
from vigil.plans.job import run_job
from vigil.plans.rule_checks import LAST_PURCHASE_BEFORE_JOIN
from vigil.plans.staff import STAFF_MAPPING
from vigil.session import Workspace
from vigil.sources.files import read_table

# Violations and clean rows per source and check type, and clean revenue per tier.
QUALITY_STEPS = [
    {
        "name": "violations",
        "sql": "SELECT source_name, check_type, COUNT(*) AS violations, "
               "COUNT(DISTINCT record_identifier_value) AS failing_records "
               "FROM DeadLetterTable GROUP BY source_name, check_type",
    },
    {
        "name": "clean_counts",
        "sql": "SELECT 'transactions' AS source_name, COUNT(*) AS clean_rows FROM filtered_transactions "
               "UNION ALL SELECT 'members', COUNT(*) FROM filtered_members "
               "UNION ALL SELECT 'staff', COUNT(*) FROM filtered_staff "
               "UNION ALL SELECT 'invoices', COUNT(*) FROM filtered_invoices "
               "UNION ALL SELECT 'feed', COUNT(*) FROM filtered_feed",
    },
    {
        "name": "summary",
        "sql": "SELECT c.source_name, v.check_type, COALESCE(v.violations, 0) AS violations, "
               "COALESCE(v.failing_records, 0) AS failing_records, c.clean_rows "
               "FROM clean_counts AS c LEFT JOIN violations AS v ON c.source_name = v.source_name",
    },
]


def retail_config(data_dir: str, workspace: Workspace, messages: DataFrame) -> dict:
    table = partial(cr.table_entry, data_dir)
    return {
        "data_sources": {
            "transactions": {**table("txn_records"), "record_id": "txn_id", "mapping": cr.TRANSACTIONS_MAPPING},
            "members": {
                **table("member_records"), "record_id": "customer_id", "mapping": cr.MEMBERS_MAPPING,
                "checks": [{"field": "last_purchase_date", "check_type": "Validity",
                            "predicate": LAST_PURCHASE_BEFORE_JOIN,
                            "details": "last purchase is before the member joined"}],
            },
            "staff": {**table("staff_records"), "record_id": "employee_id", "mapping": STAFF_MAPPING},
            "invoices": {**table("invoice_docs"), "record_id": "invoice_number", "mapping": HEADER_MAPPING},
            "feed": {"type": "dataframe", "dataframe": messages, "record_id": feed.RECORD_ID, "mapping": feed.FEED_MAPPING},
        },
        "lookups": {name: table(name) for name in cr.LOOKUP_TABLES},
        "custom_functions": [CUSTOM_LENGTH, CUSTOM_UPPER],
        "steps": QUALITY_STEPS,
        "data_sink": {"summary": {"type": "parquet", "path": workspace.path("summary")}},
        "dead_letter": {"path": workspace.path("dead-letter")},
        "as_of": cr.AS_OF,
        "run_id": cr.RUN_ID,
        "run_time": cr.RUN_TIME,
    }


def config_driven_job_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retail quality config; returns the summary as written to its sink."""
    messages = feed.well_formed(feed.parse_messages(read_table(spark, data_dir, "feed_messages")))
    config = retail_config(data_dir, Workspace.create(spark, "retail-run"), messages)
    run_job(spark, config)
    return spark.read.parquet(config["data_sink"]["summary"]["path"])
