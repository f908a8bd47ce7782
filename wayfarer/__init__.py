"""wayfarer: a Spark pipeline for monthly traveller-arrival records.

It cleans, deduplicates and validates raw monthly arrival extracts, loads them into a
fact table partitioned by arrival month beside five code tables and a city temperature
history, checks the loaded tables, and writes monthly reports and analyses. Every step is
a DataFrame transformation, so Catalyst plans it and any cluster size runs it.
"""

from wayfarer.period import Period

__all__ = ["Period"]
__version__ = "0.1.0"
