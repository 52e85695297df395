"""wellspring: monthly crude-oil production and price analytics on Apache Spark.

The package reads raw field reports, quota reports, delivered series files and
landed API payloads; cleans them with an audit of what was dropped; merges
revisions into keyed snapshot tables; and computes the analytic views
(year-on-year change, quota compliance, top fields, offline capacity, rolling
price/production correlation and headline indicators) as lazy DataFrame plans.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
