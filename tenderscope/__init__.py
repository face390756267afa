"""Spark analytics for public-procurement award notices.

Reads the raw award export, profiles and cleans it, reduces award rows to one
row per notice, checks data quality and publishes marts and reports on spend,
competition, SME participation, vendor concentration and trends over time.
"""

__version__ = "0.1.0"
