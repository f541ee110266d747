"""motorstar: a PySpark engine that turns raw vehicle-safety sources into a star schema.

Sources (zipped delimited text, paged JSON API responses, CSV, XML) are landed
into a raw layer, profiled, cleaned with declarative rules, modelled into
shared dimensions and aggregated facts with dense surrogate keys, and published
as CSV exports and relational tables.  Every operator is a DataFrame function
that Spark plans and distributes.
"""

__version__ = "0.1.0"
