"""wayfarer: behavioural customer segmentation for a travel-booking site, on Spark.

From raw session, hotel booking, flight booking and user tables the library
builds per-user behaviour features, blanks out interquartile-range outliers,
scales the features into five perk affinity scores, ranks every active user on
each score and assigns each user the reward perk on which they rank best.

Layout:

* ``sources``    - declared table schemas, checked reads, clean writes.
* ``functions``  - Column builders (great-circle distance, min-max scaling,
                   exact decimal rounding, input rules).
* ``operators``  - reusable DataFrame -> DataFrame operators (booking joins,
                   whole-table bounds, distributed exact ranks and quantiles,
                   interquartile masking, hot-key lookup joins).
* ``plans``      - the jobs: features, segmentation, reports, data quality,
                   ingest, history, approximate variants.
* ``streaming``  - Structured Streaming versions of the ingest and activity jobs.
"""

__version__ = "0.1.0"
