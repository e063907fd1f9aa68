"""Category sales share reporting for a marketplace, built on Spark.

Raw exports -> cleaned order-line detail -> category summary -> share report,
with dashboard views, exports, stored warehouse layers, audits, delivery
landing and streaming jobs.  See ``salesmix.jobs`` for one function per job.
"""

__version__ = "0.1.0"
