"""memberlens: customer segmentation, segment history, CRM sync and churn modelling on Spark.

The package is organised by role:

* ``sources``   readers and writers with declared schemas (Parquet tables, CSV, JSON Lines,
                raw CSV upload lines, spreadsheet workbooks).
* ``functions`` column expressions shared by many jobs (segment code map, date helpers).
* ``operators`` DataFrame-in, DataFrame-out building blocks (eligibility, RFM metrics, exact and
                approximate cut points, scoring, history ranking, sync batching, churn features
                and models).
* ``plans``     complete jobs over a folder of tables, each a function of ``(spark, root)``.
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
