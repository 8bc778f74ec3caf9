"""Retail sales analytics on Spark.

Cleans raw point-of-sale feeds into typed tables, reports on purchases,
bills orders with sales tax, exports nested documents, and keeps prices,
stock, totals and stored reports current from batch or streaming change
feeds. Every job is a DataFrame plan; see the README for the job list.
"""

__all__ = ["session"]
