"""Operators that turn a raw text corpus into training data for language models.

They extract, score, deduplicate, decontaminate, redact and tokenize whole documents. Each takes
DataFrames and returns a DataFrame. Spark handles partitioning and shuffling, and tasks process a
few megabytes at a time with NumPy and Arrow. Nothing else in the library imports this package.
"""

from parcelpledge.session import register_pickle_by_value

register_pickle_by_value(__name__)
