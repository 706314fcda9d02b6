"""Parcel delivery-promise analytics on Spark.

Combines booking, billing and scan data into a fact table with each shipment's delivery-promise
outcome and credit liability, and builds reports and forecasts from that table.
"""

__version__ = "0.1.0"
