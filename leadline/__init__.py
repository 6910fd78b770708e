"""leadline: lead attribution, customer journeys and data-quality jobs on Spark.

The package turns two dirty text exports of an insurance comparison site (leads and
signed contracts) into typed tables, credits contracts to earlier leads, derives
journeys, monthly KPIs and customer lifecycles, profiles the raw text, and gates
publication with data-quality checks. Every job is a function from DataFrames to a
DataFrame, so Spark plans, partitions and shuffles the work.
"""

ATTRIBUTION_WINDOW_DAYS = 40

__all__ = ["ATTRIBUTION_WINDOW_DAYS"]
