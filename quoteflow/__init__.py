"""quoteflow: a Spark library for hourly stock-quote pipelines.

Captured web pages become raw rows, then validated quotes, then per-symbol
feature rows carrying split-adjusted running indicators.  On top of those
rows sit return binning, look-ahead labels, MLlib models, a many-run
backtest and the monitoring reports the pipeline needs.  Every operator is
a ``DataFrame -> DataFrame`` function; ``quoteflow.plans.runs`` wires them
to stored tables.
"""

__all__ = ["session", "schemas"]
