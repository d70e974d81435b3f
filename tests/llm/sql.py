"""Run DuckDB queries against a corpus directory."""

import duckdb
import pyarrow.parquet as pq

from pledgecast.sources.tables import table_path

_COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source"],
    "benchmark": ["item_id", "text"],
}


def run_corpus_sql(sql, corpus_dir):
    """Run a query against the corpus tables and return its column names and rows."""
    with duckdb.connect() as conn:
        for name, columns in _COLUMNS.items():
            conn.register(
                name, pq.read_table(table_path(corpus_dir, name), columns=columns)
            )
        result = conn.sql(sql)
        return result.columns, result.fetchall()
