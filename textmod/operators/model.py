"""The toxicity classifier: a Spark ML pipeline, its training and its scoring.

Stages: StringIndexer (label -> index by descending frequency), Tokenizer,
StopWordsRemover, HashingTF (20,000 buckets), IDF and a random forest of 100
trees of depth 15.  All stages are stock Spark ML, so a saved model loads with
``PipelineModel.load`` anywhere.

The label index is not the label: the most frequent label gets index 0.  Scoring
therefore looks up the index of each original label in the fitted indexer and
reports probabilities by label value (label 0, then label 1).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import IDF, StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmod.functions.numeric import round_half_up
from textmod.operators.features import NUM_FEATURES, hashing_tf, stop_words_remover, tokenizer
from textmod.operators.sparse_forest import fit_sparse_forest
from textmod.session import fresh_path

TEXT_COL = "Content"
INDEXED_LABEL = "indexedLabel"
TOXIC_LABEL = "Toxic comment"
NORMAL_LABEL = "Normal comment"
# Python's round(p, 3) > 0.5 on doubles is the same as p > 0.5005.
VERDICT_THRESHOLD = 0.5005
SAMPLE_COMMENT = "This is a good comment!"


@dataclass(frozen=True)
class ForestParams:
    num_features: int = NUM_FEATURES
    num_trees: int = 100
    max_depth: int = 15
    seed: int = 42

    def as_dict(self) -> dict[str, int]:
        return {"num_features": self.num_features, "num_trees": self.num_trees, "max_depth": self.max_depth}


def classifier_pipeline(label: str = "label", text: str = TEXT_COL, params: ForestParams = ForestParams()) -> Pipeline:
    """The unfitted pipeline; every stage is fitted on whatever ``fit`` receives."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol=label, outputCol=INDEXED_LABEL),
            tokenizer(text, "words"),
            stop_words_remover("words", "filtered_words"),
            hashing_tf("filtered_words", "raw_features", params.num_features),
            IDF(inputCol="raw_features", outputCol="features"),
            RandomForestClassifier(
                labelCol=INDEXED_LABEL,
                featuresCol="features",
                numTrees=params.num_trees,
                maxDepth=params.max_depth,
                seed=params.seed,
            ),
        ]
    )


# Bagging depends on the partitioning, so its width belongs to the model and not to the session.
TRAIN_PARTITIONS = 16
# The forest holds about 80 KB a row, and each of its tasks one partition: about 210 MB.  Smaller
# ones cost more than they save: every task sends its share of all node statistics to every other.
ROWS_PER_PARTITION = 2_500
# More rows than these are dealt into shares, which are fitted one after the other: 16 GB at a time.
ROWS_PER_SHARE = 200_000
# Every share costs about as much as 25 trees.  With more of them the trees grow side by side instead.
MAX_SHARES = 3


def fit_classifier(train: DataFrame, key: str, text: str, label: str,
                   params: ForestParams = ForestParams(), num_partitions: int | None = None,
                   rows_per_share: int = ROWS_PER_SHARE, max_shares: int = MAX_SHARES) -> PipelineModel:
    """Fit the pipeline on the training rows only, and on all of them.

    Bagging draws per partition, so rows are hash-partitioned on the key and
    sorted within each partition.  Unless ``num_partitions`` is given, the
    number of rows alone decides how many there are: TRAIN_PARTITIONS, or as
    many as hold ROWS_PER_PARTITION rows each.  So the same rows and parameters
    always give the same forest.  The prepared input is persisted for the
    passes of the fit and released afterwards.

    The forest bins every feature of every row (about 80 KB a row).  More than
    ``rows_per_share`` rows are therefore dealt into shares by a hash of the
    key, and the trees are dealt over the shares: each tree learns from one
    share, and the forest from every row.  All other stages are fitted on all
    rows at once.  With more than ``max_shares`` shares the trees are grown from
    the filled buckets only, all at the same time.
    """
    rows = train.select(key, F.col(text).alias(TEXT_COL), F.col(label).alias("label"))
    n_rows = rows.count()
    if n_rows == 0:
        raise ValueError("no training rows: the classifier needs labelled comments with text")
    shares = min(params.num_trees, math.ceil(n_rows / rows_per_share))
    partitions = num_partitions or max(TRAIN_PARTITIONS, math.ceil(n_rows / shares / ROWS_PER_PARTITION))
    pipeline = classifier_pipeline("label", TEXT_COL, params)
    if shares == 1:
        return _fit_on_keyed(pipeline, rows, key, partitions)

    *stages, trees = pipeline.getStages()
    dealt = rows.withColumn("share", F.pmod(F.xxhash64(F.lit("fit"), F.col(key)), F.lit(shares))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        features = Pipeline(stages=stages).fit(dealt)
        if shares > max_shares:
            vectors = features.transform(dealt).select(key, INDEXED_LABEL, "features")
            return PipelineModel([*features.stages, fit_sparse_forest(trees, vectors, key, shares, fresh_path(rows.sparkSession, "forests"))])
        forests = []
        for share in range(shares):
            own = {trees.numTrees: params.num_trees // shares + (share < params.num_trees % shares), trees.seed: params.seed + share}
            vectors = features.transform(dealt.where(F.col("share") == share)).select(key, INDEXED_LABEL, "features")
            forests.append(_fit_on_keyed(trees.copy(own), vectors, key, partitions))
    finally:
        dealt.unpersist()
    return PipelineModel([*features.stages, join_forests(forests)])


def _fit_on_keyed(estimator: Estimator, rows: DataFrame, key: str, partitions: int) -> Model:
    prepared = rows.repartition(partitions, key).sortWithinPartitions(key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(prepared)
    finally:
        prepared.unpersist()


def join_forests(forests: list[RandomForestClassificationModel]) -> RandomForestClassificationModel:
    """One forest with the trees of several that were fitted on the same features and classes."""
    # Spark's Python API cannot build a forest from trees; its JVM class can.
    first, classes = forests[0], SparkSession.active().sparkContext._jvm.org.apache.spark.ml.classification
    trees = [tree._java_obj for forest in forests for tree in forest.trees]
    joined = RandomForestClassificationModel(classes.RandomForestClassificationModel(
        JavaWrapper._new_java_array(trees, classes.DecisionTreeClassificationModel), first.numFeatures, first.numClasses))
    return first._copyValues(joined, {first.numTrees: len(trees)})


def label_indexer(model: PipelineModel) -> StringIndexerModel:
    return next(s for s in model.stages if isinstance(s, StringIndexerModel))


def forest(model: PipelineModel) -> RandomForestClassificationModel:
    return next(s for s in model.stages if isinstance(s, RandomForestClassificationModel))


def label_positions(model: PipelineModel, labels: tuple[int, ...] = (0, 1)) -> list[int | None]:
    """Index of each original label value in the fitted label stage (None if unseen)."""
    fitted = list(label_indexer(model).labelsArray[0])
    return [fitted.index(str(v)) if str(v) in fitted else None for v in labels]


def score(model: PipelineModel, df: DataFrame, text: str = TEXT_COL, keep: list[str] | None = None,
          votes: bool = False) -> DataFrame:
    """Score rows with a fitted classifier.

    Adds ``normal_probability`` and ``hate_probability`` (the probabilities of
    label 0 and label 1), ``probability`` (both, in that order) and
    ``predicted_label`` (original label value of the larger probability, 0 on
    a tie); with ``votes`` also ``votes_0`` and ``votes_1``, the summed
    per-tree class distributions.  Only ``keep`` columns and the text go
    through the model, so a label column in the input never reaches the label
    stage.  The model is a fixed-size object shipped once to each executor;
    scoring is a narrow per-row map.
    """
    keep = [c for c in (keep or []) if c != text]
    scored = model.transform(df.select(*keep, F.col(text).alias(TEXT_COL)))
    i0, i1 = label_positions(model)
    prob = vector_to_array(F.col("probability"))
    raw = vector_to_array(F.col("rawPrediction"))
    pick = lambda arr, i: arr[i] if i is not None else F.lit(0.0)
    extra = [pick(raw, i0).alias("votes_0"), pick(raw, i1).alias("votes_1")] if votes else []
    return scored.select(
        *keep,
        F.col(TEXT_COL).alias(text),
        pick(prob, i0).alias("normal_probability"),
        pick(prob, i1).alias("hate_probability"),
        *extra,
    ).withColumn(
        "probability", F.array(F.col("normal_probability"), F.col("hate_probability"))
    ).withColumn(
        "predicted_label", F.when(F.col("hate_probability") > F.col("normal_probability"), 1).otherwise(0)
    )


def verdict(df: DataFrame, hate: str = "hate_probability", normal: str | None = "normal_probability",
            threshold: float = VERDICT_THRESHOLD, toxic_name: str = TOXIC_LABEL,
            normal_name: str = NORMAL_LABEL) -> DataFrame:
    """The service's response fields: probabilities rounded half up to 3 places and a verdict.

    Replaces the probability columns by ``normal_probability`` and
    ``hate_probability`` rounded to 3 places, and adds ``label``: the toxic
    name when the unrounded hate probability exceeds ``threshold`` (0.5005,
    the service's "rounded value above 0.5"), else the normal name; and
    ``argmax_label``: 1 only when the hate probability exceeds the normal one.
    When ``normal`` is None the normal probability is 1 - hate.
    """
    p = F.col(hate)
    q = F.col(normal) if normal else (F.lit(1.0) - p)
    out = df.select(
        "*",
        round_half_up(q, 3).alias("_normal"),
        round_half_up(p, 3).alias("_hate"),
        F.when(p > F.lit(threshold), F.lit(toxic_name)).otherwise(F.lit(normal_name)).alias("_label"),
        F.when(p > q, 1).otherwise(0).alias("_argmax"),
    )
    drop = [c for c in {hate, normal, "normal_probability", "hate_probability", "label", "argmax_label"} if c]
    return (
        out.drop(*drop)
        .withColumnRenamed("_normal", "normal_probability")
        .withColumnRenamed("_hate", "hate_probability")
        .withColumnRenamed("_label", "label")
        .withColumnRenamed("_argmax", "argmax_label")
    )


def is_flagged(hate: str = "hate_probability", threshold: float = VERDICT_THRESHOLD):
    return F.col(hate) > F.lit(threshold)


def filter_flagged(df: DataFrame, predicted: str = "predicted", positive: int = 1) -> DataFrame:
    """Rows predicted toxic, kept whole for inspection."""
    return df.where(F.col(predicted) == F.lit(positive))


def preview_flagged(df: DataFrame, key: str, predicted: str = "predicted", positive: int = 1, n: int = 20) -> DataFrame:
    """The first ``n`` flagged rows by key, untruncated (a top-n report)."""
    return filter_flagged(df, predicted, positive).orderBy(key).limit(n)


def feature_importances(model: PipelineModel, corpus: DataFrame, text: str, top: int | None = None,
                        examples: int = 5) -> DataFrame:
    """Hash buckets ranked by forest importance, with the corpus tokens that fall in them.

    The importance vector has one entry per bucket (a size fixed by the model);
    example tokens are the most frequent corpus tokens of each bucket.
    """
    from textmod.operators.features import filtered_tokens, token_buckets

    spark = corpus.sparkSession
    imp = forest(model).featureImportances
    entries = sorted(zip(imp.indices.tolist(), imp.values.tolist()), key=lambda e: (-e[1], e[0]))[:top]  # stored sparse: non-zero only
    ranked = spark.createDataFrame(
        [(i + 1, int(b), float(v)) for i, (b, v) in enumerate(entries)], "rank int, bucket int, importance double"
    )
    toks = filtered_tokens(corpus.select(text), text, "_ft").select(F.explode("_ft").alias("token"))
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    bucketed = token_buckets(counts, "token").join(F.broadcast(ranked.select("bucket")), "bucket")
    w = Window.partitionBy("bucket").orderBy(F.desc("occurrences"), F.asc("token"))
    ex = (
        bucketed.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= examples)
        .groupBy("bucket")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("_r"), F.col("token")))).alias("_ex"))
        .select("bucket", F.transform("_ex", lambda e: e["token"]).alias("example_tokens"))
    )
    return ranked.join(ex, "bucket", "left").select("rank", "bucket", "importance", "example_tokens")
