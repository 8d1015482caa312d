"""marketlens: app-marketplace analytics on Spark.

Raw store listings and user reviews go in; typed clean tables, five marts,
dashboard panels, history trends, data-quality reports, streaming upkeep of
the same tables and a few learned models come out. Every operator is a
``DataFrame -> DataFrame`` function built from Spark built-ins, so Catalyst
plans it and it runs on any cluster size.
"""

__version__ = "0.1.0"
