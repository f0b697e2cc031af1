"""Commuter-flow and transit-coverage analytics on Spark.

The package rolls block-level home-to-work counts up to tract flows, matches
transit stops and route lines to tracts with distributed distance joins, and
reports which routes serve the busiest commutes and how many residents and jobs
each route reaches.  Every job is a DataFrame plan; see ``commutegrid.jobs`` for
ready-made entry points that take ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
