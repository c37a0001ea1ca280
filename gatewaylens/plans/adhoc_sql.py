"""Ad-hoc SQL over the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame

# An example analyst query: spend, requests and sessions per client source and
# model, biggest spend first.
EXAMPLE_QUERY = """
SELECT source, model,
       CAST(SUM(CAST(cost_usd AS DECIMAL(38,18))) AS DOUBLE) AS cost_usd,
       COUNT(*) AS requests,
       COUNT(DISTINCT session_id) AS sessions
FROM usage_requests
GROUP BY source, model
ORDER BY cost_usd DESC, source, model
"""


def sql_over_clean(clean: DataFrame, query: str = EXAMPLE_QUERY, view: str = "usage_requests") -> DataFrame:
    """Run ``query`` with the clean table registered as the temporary view
    ``view``; Catalyst plans it like any DataFrame query."""
    clean.createOrReplaceTempView(view)
    return clean.sparkSession.sql(query)
