"""Review analytics on Spark.

Ingest product reviews from feed records, stored rating-API pages and crawler
CSV exports; normalize noisy short text with composable column expressions;
score it with a keyword rule or MLlib text classifiers; and report quality and
evaluation figures as distributed aggregations. The same transforms serve batch
tables and Structured Streaming queries.
"""

__version__ = "0.1.0"
