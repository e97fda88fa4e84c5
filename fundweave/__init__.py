"""fundweave: fundraising CRM, team-skills and account-import analytics on Apache Spark.

Every job is a function from DataFrames to DataFrames built with the DataFrame API, so
Catalyst plans it, pushes filters and column pruning into the Parquet scans, and runs it
in whole-stage generated code.  Only the modules in ``sources`` and ``sinks`` touch storage.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
