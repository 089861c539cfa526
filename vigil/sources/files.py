"""File sources and sinks: headered CSV and TSV, Parquet and JSON Lines.

Delimited text is read with every column as a string, exactly as the file has it: no type is
inferred, surrounding spaces and leading zeros stay, an empty unquoted field is NULL and a
quoted empty field is the empty string. Writers mirror that, so a write and a read give back
the same text. Quotes are escaped by doubling them, as most CSV producers do.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("csv", "tsv", "parquet", "json")

# Spark's CSV reader turns both an unquoted empty field and a quoted "" into its NULL text.
# The reader is told to read "" as this private-use character instead, and a projection maps
# it back to the empty string, so NULL and "" stay distinct.
_EMPTY_MARK = "\ue000"

# Text layout of timestamps in delimited files, and in JSON (ISO), with microseconds.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_DELIMITED_READ = {
    "header": "true",
    "inferSchema": "false",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "emptyValue": _EMPTY_MARK,
}

_DELIMITED_WRITE = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TEXT_TIMESTAMP_FORMAT,
    "timestampNTZFormat": TEXT_TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def check_format(fmt: str | None) -> str:
    """The lower-cased format name; anything but the four file formats is an error."""
    name = (fmt or "csv").lower()
    if name not in FORMATS:
        raise ValueError(f"unsupported file format {fmt!r}; use one of {', '.join(FORMATS)}")
    return name


def _separator(fmt: str) -> str:
    return "\t" if fmt == "tsv" else ","


def read_file(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "csv",
    schema: T.StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read files of one format. ``options`` pass through to the reader, for example storage
    credentials scoped to this read, or ``multiLine=false`` to split very large text files
    when no field holds a line break."""
    fmt = check_format(fmt)
    reader = spark.read
    if fmt in ("csv", "tsv"):
        reader = reader.options(**_DELIMITED_READ).option("sep", _separator(fmt))
    elif fmt == "json":
        reader = reader.option("allowNonNumericNumbers", "true")
    if options:
        reader = reader.options(**dict(options))
    if schema is not None:
        reader = reader.schema(schema)
    paths = path if isinstance(path, list) else [path]
    if fmt in ("csv", "tsv"):
        return _restore_empty(reader.csv(paths))
    if fmt == "parquet":
        return reader.parquet(*paths)
    return reader.json(paths)


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_file(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` to a folder, replacing its contents by default."""
    fmt = check_format(fmt)
    writer = df.write.mode(mode)
    if fmt in ("csv", "tsv"):
        writer = writer.options(**_DELIMITED_WRITE).option("sep", _separator(fmt))
    elif fmt == "json":
        writer = writer.options(
            ignoreNullFields="false",
            timestampNTZFormat=JSON_TIMESTAMP_FORMAT,
            timestampFormat=JSON_TIMESTAMP_FORMAT + "XXX",
        )
    if options:
        writer = writer.options(**dict(options))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt in ("csv", "tsv"):
        writer.csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        writer.json(path)


def read_csv(spark: SparkSession, path, options=None) -> DataFrame:
    return read_file(spark, path, "csv", options=options)


def read_tsv(spark: SparkSession, path, options=None) -> DataFrame:
    return read_file(spark, path, "tsv", options=options)


def read_parquet(spark: SparkSession, path, options=None) -> DataFrame:
    return read_file(spark, path, "parquet", options=options)


def read_json(spark: SparkSession, path, schema=None, options=None) -> DataFrame:
    return read_file(spark, path, "json", schema=schema, options=options)


def write_csv(df: DataFrame, path: str, options=None) -> None:
    write_file(df, path, "csv", options=options)


def write_tsv(df: DataFrame, path: str, options=None) -> None:
    write_file(df, path, "tsv", options=options)


def write_parquet(df: DataFrame, path: str, options=None) -> None:
    write_file(df, path, "parquet", options=options)


def write_json(df: DataFrame, path: str, options=None) -> None:
    write_file(df, path, "json", options=options)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
