"""Spark analytics for tagged video metadata.

The library reads landed search pages and video detail responses, cleans
and flattens them, groups tag words into named categories (stemming, TF-IDF
and k-means) and reports video counts, durations and engagement per tag and
per (category, tag).  Every step is a DataFrame transformation; nothing is
collected to the driver except a handful of bounded control rows.
"""

__all__ = ["session", "schemas", "errors"]
