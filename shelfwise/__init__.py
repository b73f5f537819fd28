"""shelfwise: retail ratings analytics and product recommendation on Spark.

Every public function takes and returns DataFrames (or a small model object
holding DataFrames). Nothing here creates or stops a SparkSession; callers own
the session and its settings.
"""

__version__ = "0.1.0"
