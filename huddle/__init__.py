"""huddle: a Spark-native football data lake.

Raw feeds land as Parquet tables (and HTML/CSV exports); jobs stage them into
typed tables, build master records, link player identities across sources,
score players against their peers, and serve lookups, leaderboards, profiling,
cleaning and graph traversals -- all as DataFrame plans that Spark optimises
and distributes.
"""

__version__ = "0.1.0"
