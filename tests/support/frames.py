"""Helpers for building DataFrames, writing test tables and inspecting query plans."""

import io
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import functions as F

from pledgecast.schemas import TABLE_SCHEMAS
from pledgecast.sources.tables import create_small_dataframe, table_path


def table(spark, name, rows):
    return create_small_dataframe(spark, TABLE_SCHEMAS[name], rows)


def write_tables(spark, data_dir, **tables):
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(2).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


def evaluate_column_function(spark, function, schema, rows):
    """Apply a column function to each row of arguments and return the results in order."""
    df = create_small_dataframe(spark, schema, rows)
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffled_rows(df):
    """Return the total number of shuffle records written by the executed plan.

    The DataFrame must already have been collected with adaptive query execution (AQE) disabled.
    """

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
