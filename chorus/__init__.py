"""chorus: social-content analytics on Spark DataFrames.

Trending hashtags over sliding windows, topic classification and sentiment
scoring of posts, collaborative-filtering recommendations, mutual friends and
sparse-matrix arithmetic, clustering, and bag-of-visual-words image
classification, written as functions that take and return DataFrames.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
