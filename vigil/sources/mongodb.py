"""MongoDB collections through the MongoDB Spark connector (format ``mongodb``).

The collection defaults to the database's name. Reads take a declared schema, so documents
are typed the same way on every run and the store's own ``_id`` is left out.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class MongoCollection:
    uri: str = field(repr=False)
    database: str
    collection: str | None = None
    extra: tuple = ()

    @property
    def collection_name(self) -> str:
        return self.collection or self.database

    def options(self) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection_name,
            **dict(self.extra),
        }

    @staticmethod
    def from_config(config: dict) -> "MongoCollection":
        return MongoCollection(config["uri"], config["database"], config.get("collection"), tuple(sorted((config.get("options") or {}).items())))


def read_mongodb(spark: SparkSession, collection: MongoCollection, schema=None) -> DataFrame:
    reader = spark.read.format("mongodb").options(**collection.options())
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load()
    return df.drop("_id") if "_id" in df.columns and (schema is None or "_id" not in schema) else df


def write_mongodb(df: DataFrame, collection: MongoCollection) -> None:
    """Replace the collection's documents with the rows of ``df``."""
    df.write.format("mongodb").options(**collection.options()).mode("overwrite").save()
