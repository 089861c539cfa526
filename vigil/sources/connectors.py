"""Read a source or write a sink from its config entry, chosen by the entry's ``type``.

Types: ``csv``, ``tsv``, ``parquet``, ``json`` (key ``path``), ``file`` (``path`` and
``format``), ``adls``, ``s3``, ``mysql``, ``postgres``, ``jdbc``, ``mongodb``, ``kafka``,
``table`` (a catalog table) and ``dataframe`` (a DataFrame given in the entry). Every entry
may add ``options`` for the reader or writer and, for reads, a ``schema``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.sources import files, jdbc, kafka, mongodb, object_store

SOURCE_TYPES = (
    "csv", "tsv", "parquet", "json", "file", "adls", "s3", "mysql", "postgres", "jdbc",
    "mongodb", "kafka", "table", "dataframe",
)

# Sources that may change between two reads of the same job; the job reads them once.
VOLATILE_TYPES = frozenset({"mysql", "postgres", "jdbc", "mongodb", "kafka"})


def _type(config: dict) -> str:
    kind = str(config.get("type", "")).lower()
    if kind not in SOURCE_TYPES:
        raise ValueError(f"unknown source or sink type {config.get('type')!r}")
    return kind


def _jdbc_table(kind: str, config: dict) -> jdbc.JdbcTable:
    if kind == "jdbc":
        return jdbc.JdbcTable(
            url=config["url"],
            table=config["table"],
            user=config.get("user", config.get("username")),
            password=config.get("password"),
            driver=config.get("driver"),
            partition_column=config.get("partition_column"),
            lower_bound=config.get("lower_bound"),
            upper_bound=config.get("upper_bound"),
            num_partitions=config.get("num_partitions"),
            extra=tuple(sorted((config.get("options") or {}).items())),
        )
    return jdbc.JdbcTable.for_database(kind, config)


def read_source(spark: SparkSession, config: dict) -> DataFrame:
    kind = _type(config)
    options = config.get("options")
    schema = config.get("schema")
    if kind in ("csv", "tsv", "parquet", "json"):
        return files.read_file(spark, config["path"], kind, schema, options)
    if kind == "file":
        return files.read_file(spark, config["path"], config.get("format", "csv"), schema, options)
    if kind == "adls":
        return object_store.read_adls(spark, object_store.AdlsLocation.from_config(config), schema, options)
    if kind == "s3":
        return object_store.read_s3(spark, object_store.S3Location.from_config(config), schema, options)
    if kind in ("mysql", "postgres", "jdbc"):
        return jdbc.read_jdbc(spark, _jdbc_table(kind, config))
    if kind == "mongodb":
        return mongodb.read_mongodb(spark, mongodb.MongoCollection.from_config(config), schema)
    if kind == "kafka":
        return kafka.read_kafka(spark, kafka.KafkaTopic.from_config(config))
    if kind == "table":
        return spark.read.table(config["table"])
    return config["dataframe"]


def write_sink(df: DataFrame, config: dict) -> None:
    kind = _type(config)
    options = config.get("options")
    if kind in ("csv", "tsv", "parquet", "json"):
        files.write_file(df, config["path"], kind, config.get("mode", "overwrite"), options)
    elif kind == "file":
        files.write_file(df, config["path"], config.get("format", "parquet"), config.get("mode", "overwrite"), options)
    elif kind == "adls":
        object_store.write_adls(df, object_store.AdlsLocation.from_config(config), options)
    elif kind == "s3":
        object_store.write_s3(df, object_store.S3Location.from_config(config), options)
    elif kind in ("mysql", "postgres", "jdbc"):
        jdbc.write_jdbc(df, _jdbc_table(kind, config), config.get("mode", "overwrite"), None)
    elif kind == "mongodb":
        mongodb.write_mongodb(df, mongodb.MongoCollection.from_config(config))
    elif kind == "kafka":
        kafka.write_kafka(df, kafka.KafkaTopic.from_config(config))
    elif kind == "table":
        df.write.mode(config.get("mode", "overwrite")).saveAsTable(config["table"])
    else:
        raise ValueError("a DataFrame is not a sink")


def check_config(config: dict, sink: bool = False) -> None:
    """Validate an entry without touching storage: known type, known file format."""
    kind = _type(config)
    if kind in ("file", "adls", "s3"):
        files.check_format(config.get("format", "parquet" if sink and kind == "file" else "csv"))
    if sink and kind == "dataframe":
        raise ValueError("a DataFrame is not a sink")
