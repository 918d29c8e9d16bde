"""Statistical models of trades and candles.

Features are computed and aggregated in Spark. Only summaries and samples of bounded size are
collected to the driver. Models with a ``holdout_from`` date train on the data before that date and
score the rest.
"""
