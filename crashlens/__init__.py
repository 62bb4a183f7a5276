"""crashlens: road-crash record analytics on Apache Spark.

The package loads the seven tables of a state crash-records extract (reports,
units, persons, charges, licence endorsements, licence restrictions and damaged
property) and answers questions about them as lazy Spark DataFrames: fatality
counts, hit-and-run and alcohol involvement, speeding, damage and insurance,
data-quality profiles, current-version merges, time series, streaming upserts,
approximate sketches, vehicle-linked crash groups and a fatality-risk model.

Layout:

- ``schema``: declared column names and types of the seven tables.
- ``sources``: table readers, per-environment location maps, typed ingest.
- ``functions``: column expressions for the label sets and text clean-up.
- ``operators``: reusable DataFrame compositions (ranking, pair counting,
  latest version per key, skew-safe joins, connected components).
- ``plans``: the analyses and jobs, each a function from DataFrames to a DataFrame.
- ``streaming``: Structured Streaming jobs with checkpointed, restartable state.
- ``jobs``: one runnable function per job taking ``(spark, data_dir)``.
"""

__version__ = "0.3.0"
