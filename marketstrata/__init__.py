"""A medallion data lake of daily price bars and company news, built with Spark.

Landed provider responses are appended to raw tables, decoded (bronze), deduplicated and
validated (silver) and aggregated (gold). Data quality checks, dashboard queries, audits, analytics
and ML models run on those layers. See the README for an overview.
"""

__version__ = "0.1.0"
