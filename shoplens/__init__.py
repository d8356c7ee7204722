"""Clickstream and ad-click analytics for an online shop, on Spark DataFrames and Structured Streaming.

Batch jobs select user cohorts, rank categories and their sessions, measure
page-to-page conversion and rank products per area. Streaming jobs gate ad
clicks through a click-fraud blacklist and keep daily totals, top ads per area
and a per-minute click trend.
"""

__version__ = "0.1.0"
