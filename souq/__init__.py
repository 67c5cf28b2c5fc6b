"""souq: Spark jobs for an online shop's data.

Operators (``souq.operators``) are functions from DataFrames to DataFrames;
jobs (``souq.plans``) apply them to the tables of a data folder; streaming
jobs (``souq.streaming``) run the feed-driven ones continuously.
"""
