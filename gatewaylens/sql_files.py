"""Reading the SQL statements kept beside the operators.

Several queries carry a plain SQL statement of the same result over the input
tables (``usage_requests``, ``gateway_log_lines``, ``extract_runs``,
``source_rules``), with the query's default parameters.  The statements
document the semantics in a second, declarative form and serve as independent
checks of the DataFrame code in the test suite.
"""

from __future__ import annotations

from importlib import resources


def sql_text(package: str, name: str) -> str:
    """The statement ``<name>.sql`` stored in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
