"""Incremental upserts into a table that holds the latest version of each campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.operators import cleaning
from pledgecast.operators.ranking import top_k_per_group
from pledgecast.sources.stored_tables import KeyedTable


def current_versions(records: DataFrame) -> DataFrame:
    """Return each campaign's latest record by ``exported_at``, then by highest ``record_id``."""
    keyed_records = records.filter(F.col("project_id").isNotNull())
    newest_first = [F.desc("exported_at"), F.desc("record_id")]
    return top_k_per_group(keyed_records, "project_id", 1, newest_first, "_age").drop(
        "_age"
    )


def upsert_campaigns(batch: DataFrame, table_dir: str) -> None:
    """Clean a batch of raw records and upsert it into the table in ``table_dir``.

    Invalid versions are stored too but filtered on read, so a late-arriving older valid version
    cannot reappear. Upserts are therefore idempotent and independent of batch order.
    """
    _campaign_table(table_dir).apply(cleaning.prepare(current_versions(batch)))


def read_campaigns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the campaigns in ``table_dir`` whose latest version passes the cleaning rules."""
    return _campaign_table(table_dir).read(spark).filter(cleaning.passes_rules())


def _campaign_table(table_dir: str) -> KeyedTable:
    return KeyedTable(table_dir, "upserted campaigns", "project_id", current_versions)
