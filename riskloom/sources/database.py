"""JDBC readers for a decision log or case table stored in a relational database.

The database's JDBC driver must be on the classpath. Both tables are read in parallel, partitioned
by primary key range.
"""

import uuid
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.json_values import string_list
from riskloom.schemas import CASE_SCHEMA, DECISION_SCHEMA
from riskloom.sources.tables import conform_to_schema


def build_uuid_range_predicates(column: str, num_partitions: int) -> list[str]:
    """Build SQL predicates that split the UUID key space into ``num_partitions`` equal ranges."""
    bounds = [
        f"'{uuid.UUID(int=i * 2**128 // num_partitions)}'"
        for i in range(num_partitions)
    ]
    bounded_predicates = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [*bounded_predicates, f"{column} >= {bounds[-1]}"]


def to_decision_schema(df: DataFrame) -> DataFrame:
    """Conform database rows to the decision log schema, renaming the serial key ``id``."""
    return conform_to_schema(df.withColumnRenamed("id", "decision_id"), DECISION_SCHEMA)


def to_case_schema(df: DataFrame) -> DataFrame:
    """Conform database rows to the case schema, parsing ``rules_triggered`` from JSON."""
    return conform_to_schema(
        df.withColumn("rules_triggered", string_list("rules_triggered")), CASE_SCHEMA
    )


def read_decisions(
    spark: SparkSession, url: str, table: str, num_partitions: int = 16
) -> DataFrame:
    """Read the decision log from a database table over ``num_partitions`` JDBC connections."""
    bounds_query = (
        f"(SELECT min(id) AS lowest, max(id) AS highest FROM {table}) AS span"
    )
    min_id, max_id = spark.read.jdbc(url, bounds_query).first()
    return to_decision_schema(
        spark.read.jdbc(url, table, "id", min_id or 0, max_id or 0, num_partitions)
    )


def read_cases(
    spark: SparkSession, url: str, table: str, num_partitions: int = 16
) -> DataFrame:
    """Read cases from a database table over ``num_partitions`` JDBC connections."""
    return to_case_schema(
        spark.read.jdbc(
            url,
            table,
            predicates=build_uuid_range_predicates("case_id", num_partitions),
        )
    )
