"""cxlens: customer-experience analytics for mobile operators, written for Spark.

The library turns six raw subscriber-experience sources (subscriber base
snapshots, device locations, 2G voice KPIs, data KPIs, complaint tickets and
churn labels) into KPI marts, data-quality reports, complaint and churn
analyses, site analytics and streaming aggregates.  Every job is a lazy
Spark DataFrame plan, so the same code runs on a laptop and on a cluster.

Layout:

* ``cxlens.sources``   - reading and writing tables (parquet, CSV, catalog layers)
* ``cxlens.functions`` - column expressions (site fallback, tenure, units, hashing)
* ``cxlens.operators`` - DataFrame -> DataFrame building blocks
* ``cxlens.plans``     - jobs that read a data folder and return a result
* ``cxlens.streaming`` - Structured Streaming jobs over arriving tickets
"""

__version__ = "0.1.0"
