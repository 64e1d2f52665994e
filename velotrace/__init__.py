"""velotrace: trip inference and fleet reporting for shared bikes and scooters on Spark.

Vehicle position feeds (GBFS snapshots polled every few minutes) are turned into
observations, observations into trips, and trips into enriched tables and reports.
Every step is a DataFrame transformation, so Catalyst plans the work and the same
code runs on a laptop or on a cluster.
"""

__version__ = "0.1.0"
