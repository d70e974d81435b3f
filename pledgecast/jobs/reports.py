"""Job run reports: scalar values and small tables, keyed by title."""

import json
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from pledgecast.sources import folders, outputs
from pledgecast.sources.files import resolve_data_paths

Report = dict[str, Any]

# Spark's readers skip files whose names start with an underscore.
_REPORT_FILE = "_report.json"


def collect_rows(df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows to the driver as dicts. Use only for small results like summaries or top-k."""
    return [row.asDict() for row in df.collect()]


def write_report(spark: SparkSession, report: Report, path: str) -> None:
    """Write the report as JSON in ``path``, alongside the output it describes."""
    folders.write_text(spark, f"{path}/{_REPORT_FILE}", json.dumps(report, indent=1))


def read_report(spark: SparkSession, output_dir: str) -> Report:
    """Read the report of the run that produced the current contents of ``output_dir``."""
    path = (
        outputs.find_latest_run(spark, output_dir)
        or resolve_data_paths(spark, output_dir)[-1]
    )
    return json.loads(folders.read_text(spark, f"{path}/{_REPORT_FILE}"))


def render_report(report: Report) -> str:
    """Format the report for terminal output."""
    return "\n".join(
        f"{title}:{_render_value(value)}" for title, value in report.items()
    )


def _render_value(value: Any) -> str:
    if value and isinstance(value, list) and isinstance(value[0], dict):
        return f"\n{pd.DataFrame(value, dtype=object).to_string(index=False)}\n"
    return f" {value}"
