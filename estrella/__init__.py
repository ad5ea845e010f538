"""estrella: a Spark-native dimensional warehouse for a courier service.

The package turns operational courier tables (customers, branches, couriers,
services, a status log and an incident log) into a star schema of seven
dimensions and four facts, and answers business reports over it.

Layout
------
sources     explicit source schemas, readers (Parquet, JDBC) and table sinks
functions   column-expression helpers: event times, durations, exact rounding, text
operators   generic DataFrame -> DataFrame operators (keys, lookups, lifecycle
            folds, analytics, data-quality profiles)
plans       the courier model: dimensions, facts, reports, checks and refresh jobs
streaming   Structured Streaming versions of the log ingest and the snapshot
"""

__version__ = "0.1.0"
