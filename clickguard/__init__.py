"""clickguard: clickstream bot detection on Spark.

Reads click and view events from landed tables, broker records or collector
log files, flags addresses by request rate, by the number of content
categories they visit and by their click-to-view timing, and keeps the
result in a keyed block list whose entries expire.

Layout:

* ``functions`` - column expressions (text cleanup, JSON parsing, windows,
  address checks).
* ``sources`` - readers and writers for tables, broker records and log files.
* ``operators`` - DataFrame -> DataFrame building blocks (event cleanup, the
  three rules, gaps, block-list maintenance, sketches, rankings).
* ``plans`` - whole jobs over the stored tables, one per report or check.
* ``streaming`` - Structured Streaming jobs with checkpoints.
"""

from clickguard.config import DEFAULTS, Defaults

__all__ = ["DEFAULTS", "Defaults"]
