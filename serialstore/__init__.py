"""serialstore: keyed, append-only tables with serial ids, loaded and read with Spark.

Load incoming arrivals into typed Parquet tables (serial ids, load-time
defaults, required-column, length, range and uniqueness rules, insert-if-absent
on a key, whole-run rejection, restartable commits), read them back (counts,
ordered listings, latest-N, pages) and render them (fixed-width text, HTML rows,
receipt and log lines).  Everything runs as DataFrame jobs.
"""

__version__ = "0.1.0"
