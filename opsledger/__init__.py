"""opsledger: weekly operations and finance KPIs as Spark DataFrame transformations.

The library turns raw weekly P&L reports and category lines from operating units into
current facts, week-by-region tables, plans, variance, rolling trends, rankings,
scorecards, return-risk views, headline cards and rule-based commentary.

Layout:

* ``sources``   – declared schemas, readers and writers (Parquet, CSV, named tables, views)
* ``functions`` – column expressions shared by the operators (safe ratios, rounding,
  display text, trailing windows, skew-safe ranking)
* ``operators`` – pure ``DataFrame -> DataFrame`` transformations
* ``plans``     – end-to-end jobs that read a data folder and run one operator or publish
  a set of tables
* ``streaming`` – Structured Streaming maintenance of the current facts
"""

__version__ = "0.1.0"
