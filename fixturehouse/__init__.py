"""fixturehouse: a Spark warehouse for football prediction-market feeds.

Captured lookups of an event API (events with nested markets and series,
plus a second detail pass for market volumes) are landed in bronze, typed
and merged into silver, gated on data quality and published as gold marts.
Every step is a DataFrame transformation so Catalyst plans it and the work
spreads over the cluster.
"""

__version__ = "0.1.0"
