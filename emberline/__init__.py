"""Layered batch and streaming pipeline for fire-incident deliveries on Spark.

Raw CSV deliveries are loaded once into an all-text raw table, cleaned and
typed into one row per incident id, and summarized into stored totals by
month, district and battalion.  Every step is a DataFrame transformation so
Catalyst plans it and the work spreads over the cluster.
"""

__all__ = ["spec"]
