"""Azure Data Lake and Amazon S3 file sources and sinks.

Credentials are passed as options of the one read or write, keyed by the storage account host
or the bucket, so they never become session-wide settings and never reach a log line. The
file format is checked before anything is read or written.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from vigil.sources.files import check_format, read_file, write_file

_ABFSS = re.compile(r"^abfss?://(?P<container>[^@/]+)@(?P<host>[^/]+)(?P<path>/.*)?$")


@dataclass(frozen=True)
class AdlsLocation:
    """A path in Azure Data Lake Storage Gen2 with the key of its storage account."""

    abfss_path: str
    format: str = "csv"
    access_key: str | None = field(default=None, repr=False)

    @property
    def account_host(self) -> str:
        m = _ABFSS.match(self.abfss_path)
        if not m:
            raise ValueError("an ADLS path looks like abfss://container@account.dfs.core.windows.net/path")
        return m.group("host")

    def options(self) -> dict[str, str]:
        """Reader and writer options: the account key, for this account host only."""
        host = self.account_host
        return {f"fs.azure.account.key.{host}": self.access_key} if self.access_key else {}

    @staticmethod
    def from_config(config: dict) -> "AdlsLocation":
        return AdlsLocation(config["abfss_path"], config.get("format", "csv"), config.get("access_key"))


@dataclass(frozen=True)
class S3Location:
    """An object in an S3 bucket with credentials and region for that bucket only."""

    bucket: str
    file_path: str
    format: str = "csv"
    access_key_id: str | None = field(default=None, repr=False)
    secret_access_key: str | None = field(default=None, repr=False)
    region: str | None = None

    @property
    def uri(self) -> str:
        return f"s3a://{self.bucket}/{self.file_path.lstrip('/')}"

    def options(self) -> dict[str, str]:
        """Per-bucket options: Hadoop's S3A reads ``fs.s3a.bucket.<bucket>.*`` before the
        global keys, so other buckets of the same job keep their own credentials."""
        prefix = f"fs.s3a.bucket.{self.bucket}."
        out: dict[str, str] = {}
        if self.access_key_id:
            out[prefix + "access.key"] = self.access_key_id
        if self.secret_access_key:
            out[prefix + "secret.key"] = self.secret_access_key
        if self.region:
            out[prefix + "endpoint.region"] = self.region
            out[prefix + "endpoint"] = f"s3.{self.region}.amazonaws.com"
        return out

    @staticmethod
    def from_config(config: dict) -> "S3Location":
        return S3Location(
            config["bucket"],
            config["file_path"],
            config.get("format", "csv"),
            config.get("access_key_id"),
            config.get("secret_access_key"),
            config.get("region"),
        )


def read_adls(spark: SparkSession, location: AdlsLocation, schema=None, options=None) -> DataFrame:
    fmt = check_format(location.format)
    return read_file(spark, location.abfss_path, fmt, schema, {**location.options(), **(options or {})})


def write_adls(df: DataFrame, location: AdlsLocation, options=None) -> None:
    fmt = check_format(location.format)
    write_file(df, location.abfss_path, fmt, options={**location.options(), **(options or {})})


def read_s3(spark: SparkSession, location: S3Location, schema=None, options=None) -> DataFrame:
    fmt = check_format(location.format)
    return read_file(spark, location.uri, fmt, schema, {**location.options(), **(options or {})})


def write_s3(df: DataFrame, location: S3Location, options=None) -> None:
    fmt = check_format(location.format)
    write_file(df, location.uri, fmt, options={**location.options(), **(options or {})})
