"""Operators that prepare text corpora for training language models, each a job over Spark tables."""
