"""Operators and queries that prepare text corpora for language-model training.

Functions that run inside Spark tasks travel by value, so executors need the third-party
libraries but not this package.
"""

from adrank.shipping import ship_by_value

ship_by_value(__name__)
