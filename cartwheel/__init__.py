"""cartwheel: retail purchase analytics and product recommendations on Spark.

Order headers, order lines, a product catalog and two clickstreams become a
customer / product / category graph held as plain DataFrames.  From that graph
the library finds similar customers by the Jaccard overlap of their purchases
and ranks landing-page, product-view and add-to-cart recommendations for whole
tables of requests at once, using Spark joins, aggregates and windows.
"""

__version__ = "0.1.0"
