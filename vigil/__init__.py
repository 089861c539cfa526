"""vigil: quality-gated data jobs on Spark.

Read sources, check every mapped column against the rules of its semantic type, collect the
violations in one dead-letter table, hold back the failing records, run SQL steps over the
clean data and write the result to one or more sinks, all as DataFrame and Spark SQL work.
"""

__version__ = "0.1.0"
