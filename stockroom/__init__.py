"""stockroom: a retail analytics pipeline on Apache Spark.

Bronze feeds (customers, products, suppliers, sales) are cleaned into silver
tables, kept as type 1 and type 2 slowly changing dimensions, and summarised
into gold reports and masked views. Every step is a DataFrame function; jobs
that read and write tables live in :mod:`stockroom.plans` and
:mod:`stockroom.streaming`.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
