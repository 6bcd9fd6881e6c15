"""sluice: batch and streaming data jobs written as plain Spark DataFrame functions.

The library covers five families of work:

* relational jobs over text files: word counts, global numbering, two-hop
  self-joins, a two-table join over a mixed scan, and filtered maxima from
  fixed-width weather records;
* per-sensor time series: daily maxima, seasonal differencing, correlations
  and an ARMA model chosen by AIC that backtests or forecasts every sensor
  at once;
* a hashed-feature L1 logistic classifier with its evaluation metrics;
* Slope One recommendations;
* a wide-column cell table with row counting.

Everything is a ``DataFrame -> DataFrame`` function (``sluice.operators``),
bound to concrete tables by the jobs in ``sluice.plans`` and
``sluice.streaming``.
"""

__version__ = "0.1.0"
