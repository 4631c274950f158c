"""kestrel: Spark-native analytics jobs over retail, film, clinical, news, image,
catalogue and chat tables.

Every job is a plain function that takes DataFrames (or a SparkSession and the
folder holding the raw tables) and returns a DataFrame, so the work stays lazy
and Catalyst plans it as a whole.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
