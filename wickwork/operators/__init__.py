"""DataFrame-to-DataFrame transformations.

Two rules protect against data skew, where one symbol accounts for a large share of all trades:

* Operations on *candles* may use a window partitioned by symbol. Candles are already aggregated, so
  their count is bounded by the date range rather than by the symbol's trading activity.
* Order-dependent operations on *trades* go through `wickwork.operators.slicing`, which splits
  skewed groups into slices of bounded size.
"""
