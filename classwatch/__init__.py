"""classwatch: monitor a classifier on tables and streams with Spark.

Feature records are scored by a model, joined to true labels that arrive
later, counted into confusion-matrix cells per event-time window, rolled up
into longer windows and turned into per-class and overall quality metrics.
Every step is a DataFrame -> DataFrame function, so the same operators serve
batch jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
