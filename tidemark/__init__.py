"""tidemark: composable PySpark operators for keyed time-series forecasting,
nested-document flattening, text and log analytics.

Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function built on Spark's public DataFrame, SQL and Structured Streaming APIs,
so it composes with ``df.transform`` and is planned by Catalyst.
"""

__all__ = ["session", "sources", "operators", "functions", "plans", "streaming"]
