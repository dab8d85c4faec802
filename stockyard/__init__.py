"""stockyard: asset and inventory analytics on Apache Spark.

Reports over equipment units, stock, requests, bookings and work orders, and jobs
that apply batches or streams of workflow commands to those tables. See
``stockyard.plans`` for runnable ``(spark, folder)`` jobs and ``stockyard.operators``
for the DataFrame-to-DataFrame building blocks.
"""

__version__ = "0.1.0"
