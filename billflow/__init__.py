"""billflow: billing analytics and data quality on Spark.

Builds an invoice fact and an organization dimension from raw billing tables,
flags significant balance changes, runs data-quality checks, publishes tables
only when the checks pass, loads staged invoice files incrementally, and reports
project hours and revenue by fiscal quarter.
"""

__version__ = "0.1.0"
