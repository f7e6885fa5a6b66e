"""textmod: toxicity classification and comment moderation on Spark.

The library turns labelled comment tables into reproducible datasets, builds
hashed TF-IDF features, trains and evaluates a random-forest classifier, scores
tables and streams with a saved model, and keeps training runs and scoring
traffic as queryable tables.  Every function takes and returns DataFrames (or
paths) and leaves the SparkSession to the caller.
"""

__version__ = "0.1.0"
