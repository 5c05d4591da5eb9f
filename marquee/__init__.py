"""marquee: movie-rating analytics as Spark DataFrame jobs.

The package loads raw rating events and a ``::``-delimited movie catalog,
validates and de-duplicates them, derives time and genre features, profiles
and explores the data, makes exact seeded stratified holdouts, and fits,
tunes and scores sequential additive-effects rating predictors.  A second,
smaller workflow tunes a one-feature cutoff classifier on a labeled height
survey.

Subpackages:

* ``sources``   -- readers, parsers, validators and table sinks.
* ``functions`` -- reusable Column expressions (parsing, calendar, scales).
* ``operators`` -- DataFrame -> DataFrame building blocks (features, splits,
  effects, statistics, smoothers, classifiers).
* ``plans``     -- whole jobs that read the raw tables from a folder and
  compose the operators.
* ``streaming`` -- Structured Streaming ingestion of rating deliveries.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
