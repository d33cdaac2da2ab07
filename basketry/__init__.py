"""Retail warehouse analytics on Spark.

The package turns raw shop data (customer and store snapshots, sales and
review logs, a chat-message export) into a clean fact layer, summaries,
store and loyalty scores, review analytics and small ranked reports.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans, prunes and pushes down the
whole chain. Only the modules in ``basketry.sources`` and
``basketry.plans`` write tables or trigger jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
