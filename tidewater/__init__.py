"""tidewater: the real-time and offline pipelines of a shop's data warehouse on Spark.

The offline side builds raw (ods), detail (dwd), summary (dws) and report (ads) layers
from the shop's raw logs with batch DataFrames; the real-time side runs the same logic as
Structured Streaming queries over arriving files; the repair side compares and merges the
two. Generic building blocks live in ``operators``, column expressions in ``functions``,
readers and writers in ``sources``, batch jobs in ``plans`` and streaming jobs in
``streaming``.
"""

__version__ = "0.1.0"
