"""deedlake: Spark jobs that clean quarterly property-deed extracts into a partitioned sales lake
and compute the seasonal, growth and deal-size marts and their report tables."""

__version__ = "0.1.0"
