"""Headline sentiment on Spark.

Train a TF-IDF and logistic-regression classifier on labelled lines, land
headlines from polled news-feed responses, score tables and streams, and
report totals, class shares, a gap-filled per-minute net score with its
moving trend, the top words and phrases of each class and the newest
headlines. Every function takes and returns DataFrames; the caller owns the
SparkSession.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
