"""Spark jobs for ranking boards that change every day and the outcomes they try to predict.

The worked domain is fantasy-football drafts: daily average-draft-position (ADP) boards,
the raw draft picks behind them, and play-by-play events that become box scores, fantasy
points and season finishes. Every job is a ``DataFrame -> DataFrame`` function; the
``draftlens.jobs`` module wires them to tables stored as Parquet under one folder.
"""

__version__ = "0.1.0"
