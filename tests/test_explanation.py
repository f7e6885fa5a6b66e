"""Explanations of the stored feed's verdicts."""

from pyspark.sql import functions as F

from textmod.operators import explanation
from textmod.operators.features import term_frequencies
from textmod.plans import scoring


def test_contributions_add_up_to_the_probability(spark, sf001):
    rows = scoring.verdict_explanation(spark, sf001).cache()
    totals = rows.groupBy("comment_id").agg(F.sum("contribution").alias("total"), F.count_if(F.col("bucket") == explanation.REST).alias("rests"))
    flagged = scoring.scored_feed(spark, sf001).where("hate_probability > 0.5005")
    both = flagged.join(totals, "comment_id", "full").cache()
    assert both.count() == flagged.count() > 0
    assert both.where("abs(total - hate_probability) > 1e-6 OR total IS NULL OR hate_probability IS NULL OR rests <> 1").count() == 0
    feed = spark.read.parquet(f"{sf001}/comment_feed.parquet").dropDuplicates(["comment_id"]).join(flagged.select("comment_id"), "comment_id")
    buckets = term_frequencies(feed, "comment_id", "content").select("comment_id", "bucket")
    words = rows.where(F.col("bucket") != explanation.REST)
    assert words.select("comment_id", "bucket").exceptAll(buckets).count() == buckets.exceptAll(words.select("comment_id", "bucket")).count() == 0
    assert words.where(F.size("tokens") == 0).count() == 0
    per_token = words.select(F.explode("tokens").alias("token"), "contribution").groupBy("token").agg(F.avg("contribution").alias("c"), F.count("*").alias("n"))
    assert per_token.where("n > 5").agg(F.max("c")).first()[0] > 0.01
