"""Import and export tables as plain Parquet."""

from pyspark.sql import SparkSession

from riskloom.sources import database
from riskloom.sources.inputs import load


def export(spark: SparkSession, data_dir: str, name: str, output: str) -> None:
    """Export the current rows of a job's table, such as fraud_cases, as plain Parquet.

    The export can be read by external tools or used to seed a new output directory.
    """
    load(spark, data_dir, name).write.parquet(f"{output}/{name}.parquet")


def import_database(
    spark: SparkSession,
    url: str,
    output: str,
    decisions_table: str = "fraud_decisions",
    cases_table: str = "cases",
) -> None:
    """Import the decision log and the case table from the database at a JDBC URL."""
    decisions_df = database.read_decisions(spark, url, decisions_table)
    decisions_df.write.parquet(f"{output}/fraud_decisions.parquet")
    database.read_cases(spark, url, cases_table).write.parquet(
        f"{output}/fraud_cases.parquet"
    )
