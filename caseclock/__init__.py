"""caseclock: business-time analytics for case workflows on Spark.

From a task log of permit cases and a calendar of non-working days the library
computes business hours per task, decides which tasks count towards a case's
processing time, rolls tasks up into geolocated cases, assigns work groups from
rule tables, checks data quality and produces dashboard feeds and map layers.
Every operator is a DataFrame -> DataFrame function or a Column expression, so
Catalyst plans the whole chain and nothing passes through the driver.
"""

__version__ = "0.1.0"
