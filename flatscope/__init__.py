"""flatscope: apartment-listing analytics on Apache Spark.

The library turns four listing tables (flats, advertisement, settlement_type,
city) and an ad change feed (ad_snapshots) into market reports: outlier
trimming by exact percentiles, segment profiles by region and time on market,
publication and removal seasonality, locality rankings, data-quality checks,
feed ingestion and upserts (batch and streaming), and many derived market
aggregates. Every step is a lazy DataFrame transformation built from native
Spark expressions, so Catalyst plans it and executors run it in parallel.
"""

__version__ = "0.1.0"
