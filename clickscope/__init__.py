"""clickscope: e-commerce clickstream analytics as composable PySpark DataFrame jobs.

Sessions, funnels, attribution, anomaly flags, KPIs, data-quality reports,
loaders for raw tab-separated drops, table sinks, incremental refreshes and
Structured Streaming jobs, all expressed with Spark's built-in operators so
that Catalyst plans them and they scale out with the cluster.
"""

__version__ = "0.1.0"
