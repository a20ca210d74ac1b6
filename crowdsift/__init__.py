"""crowdsift: find automated and coordinated commenting accounts with Spark.

The library loads crawled comment data into keyed tables, derives per-account
timing, text, reply and graph features, assembles them into a scaled feature
matrix, and ranks, groups and embeds accounts. Every operator takes and
returns Spark DataFrames; nothing is collected to the driver except bounded
per-column statistics.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
