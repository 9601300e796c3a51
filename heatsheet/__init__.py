"""heatsheet: analytics for competition results on Spark.

Raw season tables are cleaned, checked, published as reporting views and
queried by reports, all as lazy Spark DataFrames.
"""

__version__ = "0.1.0"
