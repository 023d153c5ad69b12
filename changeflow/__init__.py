"""changeflow: change-log analytics on Spark.

Turns JSON insert/update/delete feeds into current-state tables, keeps per-agent
insurance sales reports over them and publishes every change as withdraw/add
messages, validates and republishes JSON records, and counts words in stored or
streaming text.  Everything is written with DataFrames, Spark SQL and Structured
Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
