"""marketstar: a Spark-native star warehouse and analytics library for marketplace order data.

Raw buyer, product, location and order files are loaded into a five-table star schema
(customers, products, geography, calendar, sales fact).  Reports, KPIs, retention and RFM
segmentation are plain functions from DataFrames to DataFrames, so Catalyst plans each of
them end to end and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
