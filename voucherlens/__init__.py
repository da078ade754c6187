"""Customer segmentation and voucher recommendation on Spark.

The package cleans voucher-assignment history, labels every assignment with an
order-frequency band and a recency band, finds the most-used voucher amount per
country and band, publishes those winners, and scores whole tables of
recommendation requests against them.  Every step is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so Catalyst
plans the work and it scales with the cluster.
"""

__all__ = ["schemas"]
