"""skein: social-post analytics on Spark.

Reads posts as collected from a search API and a live filtered stream, keeps the
newest stored copy of each post, attaches authors, and produces count, ranking,
graph, sketch and classifier reports. Every report is a plain
``DataFrame -> DataFrame`` function so batch jobs and Structured Streaming share
one definition.
"""

__all__ = ["schemas"]
