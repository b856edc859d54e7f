"""adrank: a Spark-native engine that ranks crawled job ads for a user's labelling queue.

The engine reads dated crawl snapshots of job ads, keeps the last line of every ad,
links near-duplicate ads by an exact TF-IDF trigram cosine join, parses salary, age and
experience out of free text, scores user keywords by percentile rank, learns salary and
relevance models from the user's labels, measures every ranker on held-out labels, and
serves the best ranking as a labelling queue. Every operator is a lazy
``DataFrame -> DataFrame`` function on the public Spark API.
"""

__version__ = "0.1.0"
