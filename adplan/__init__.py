"""adplan: plan advertising line items with Spark.

The library answers three questions about an advertising line item, over whole
tables and on a Spark cluster:

* which keywords or audience segments it should add to reach an impression
  goal (collaborative filtering with ALS, then a reach-ordered running total
  cut at the goal; new line items fall back to their advertiser);
* which frequency cap it should carry (min-max scaling and least squares);
* whether its delivery should be front-loaded (min-max scaling and penalised
  logistic regression).

Every step takes and returns DataFrames. Modules:

``sources``    declared schemas, checked readers and table writers
``functions``  column expressions: keyword cleaning and stable hash splits
``operators``  DataFrame-to-DataFrame building blocks
``plans``      whole jobs over stored tables, one function per job
``streaming``  Structured Streaming ingestion and serving jobs
"""

__version__ = "0.1.0"
