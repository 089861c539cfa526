"""HR extract: validate employees from the HR database and keep those without violations.

The source is read over JDBC (in parallel ranges of ``employee_id`` when bounds are given)
and, as a database can change between two reads, snapshotted once to shared storage before
checks and quarantine run over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.plans import customer_revenue as cr
from vigil.plans.job import JobResult, run_job
from vigil.session import Workspace

SOURCE_NAME = "staff"
RECORD_ID = "employee_id"
STAFF_MAPPING = {
    "employee_id": "Employee ID",
    "full_name": "Customer Name",
    "ssn": "SSN",
    "salary": "Salary",
    "hire_date": "Hire Date",
    "age": "Age",
    "zip_code": "ZIP Code",
    "country_code": "Country Code",
}


def staff_job_config(source: dict, lookups: dict, workspace: Workspace, sink: dict | None = None) -> dict:
    """The staff job: one database source, its rule packs, the clean rows as the result."""
    return {
        "data_sources": {SOURCE_NAME: {**source, "record_id": RECORD_ID, "mapping": STAFF_MAPPING}},
        "lookups": lookups,
        "steps": [{"name": "clean_staff", "sql": f"SELECT * FROM {SOURCE_NAME}"}],
        "data_sink": {"clean_staff": sink or {"type": "parquet", "path": workspace.path("clean-staff")}},
        "dead_letter": {"path": workspace.path("staff-dead-letter"), "format": "parquet"},
        "as_of": cr.AS_OF,
        "run_id": cr.RUN_ID,
        "run_time": cr.RUN_TIME,
    }


def run_staff_quality(spark: SparkSession, source: dict, lookups: dict, workspace: Workspace | None = None) -> tuple[JobResult, DataFrame]:
    """Run the job; returns its result and the clean rows read back from the sink."""
    ws = workspace or Workspace.create(spark, "staff")
    config = staff_job_config(source, lookups, ws)
    result = run_job(spark, config)
    return result, spark.read.parquet(config["data_sink"]["clean_staff"]["path"])
