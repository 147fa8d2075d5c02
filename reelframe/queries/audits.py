"""Data integrity checks for the catalog and the pending ``change_requests``."""

from pyspark.sql import DataFrame, SparkSession

from reelframe.catalog import Catalog
from reelframe.operators import audits
from reelframe.sources.tables import read_table


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find write requests whose required fields are missing or have the wrong type."""
    return audits.check_required(read_table(spark, data_dir, "change_requests"))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and requested values that exceed their column's maximum length."""
    requests_df = read_table(spark, data_dir, "change_requests")
    return audits.check_lengths(Catalog.from_folder(spark, data_dir), requests_df)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate titles and song names, including those that pending creates would add."""
    requests_df = read_table(spark, data_dir, "change_requests")
    return audits.check_unique(Catalog.from_folder(spark, data_dir), requests_df)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys and commentaries that reference another movie's song."""
    return audits.check_references(Catalog.from_folder(spark, data_dir))


def audit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each integrity rule in the stored catalog."""
    return audits.audit_catalog(Catalog.from_folder(spark, data_dir))
