"""tablelens: exploratory analysis and binary classification of tabular data on Spark.

The library is organised by what each layer returns:

* ``tablelens.functions`` builds ``Column`` expressions (binning, cleaning, derived features).
* ``tablelens.operators`` turns DataFrames into DataFrames (profiles, aggregates, quantiles,
  histograms, splits, metrics, models).
* ``tablelens.sources`` reads tables and delivered CSV files and writes results.
* ``tablelens.streaming`` keeps the intake and its summaries up to date as lines land.
* ``tablelens.plans`` holds the passenger-manifest analysis: one function per report, each taking
  ``(spark, folder)`` and returning a lazy DataFrame.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
