"""keelson: keep related account and device tables correct under batches and streams of changes.

The library is a set of Spark DataFrame operators (constraint checks, surrogate keys,
referential actions, writes through joined views, per-owner quotas, fragmented tables,
snapshot comparison, reports) and the jobs that compose them over a smart-home schema of
accounts, members, devices and groups.  Every job is a declarative Spark plan; none pulls
data through the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
