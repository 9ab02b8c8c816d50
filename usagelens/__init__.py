"""usagelens: application-usage analytics on Spark.

Hourly activity records (who used which application, for how long, in which
UTC hour) are cleaned, averaged per hour and segment, enriched with an
application-category lookup, and turned into daily time series per audience
segment (exact age / age band, gender, category) in a chosen time zone, with a
lagged value and a moving average. Around that job sit audits of the raw
deliveries, report tables, streaming variants and a few statistical extras.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark
SQL built-ins, so Catalyst can prune, push down and fuse the whole plan.
"""

from usagelens.schemas import ACTIVITY_SCHEMA, CATEGORIES_SCHEMA, RESULT_SCHEMA

__all__ = ["ACTIVITY_SCHEMA", "CATEGORIES_SCHEMA", "RESULT_SCHEMA"]
