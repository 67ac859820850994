"""Text classifiers trained on the posts' own labels with Spark ML.

Features are hashed character 1- to 3-grams and word unigrams of the post text
with links, mentions and the retweet prefix removed. They are built with
built-in array functions, hashed with ``HashingTF`` (no vocabulary pass, so no
driver-side dictionary that grows with the data) and fed to a distributed
learner: multinomial Naive Bayes (a single aggregation pass) or logistic
regression. Training and prediction are ordinary DataFrame stages.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions import cast_long

NUM_FEATURES = 1 << 18
#: Logistic regression keeps the terms of its posts, several KB each, for all its passes.
POSTS_PER_TASK = 50_000


def normalized_text(text: Column) -> Column:
    """Lower-cased text without the retweet prefix, links and @mentions."""
    t = F.regexp_replace(text, r"^RT @\w+: ", "")
    t = F.regexp_replace(t, r"https?://\S+", " ")
    t = F.regexp_replace(t, r"@\w+", " ")
    return F.lower(F.trim(t))


def _grams(text: Column, n: int) -> Column:
    # A zero-width lookahead captures the n characters starting at every
    # position, so overlapping n-grams come out of one native regex scan.
    return F.regexp_extract_all(text, F.lit("(?s)(?=(.{%d}))" % n), 1)


def text_terms(text: Column) -> Column:
    """Character 1-, 2- and 3-grams (padded with spaces) and words of a text."""
    t = F.concat(F.lit(" "), F.coalesce(normalized_text(text), F.lit("")), F.lit(" "))
    words = F.transform(F.regexp_extract_all(t, F.lit(r"(\S+)"), 1), lambda w: F.concat(F.lit("w:"), w))
    return F.concat(_grams(t, 1), _grams(t, 2), _grams(t, 3), words)


class TextModel:
    """A fitted text classifier: hashed terms -> learner -> label string."""

    def __init__(self, train: DataFrame, label: str, learner) -> None:
        self.hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES)
        indexer = StringIndexer(inputCol=label, outputCol="label", stringOrderType="alphabetAsc").fit(train)
        self.labels = list(indexer.labelsArray[0])
        self.model = learner.fit(self.hashing.transform(indexer.transform(train))) if self.labels else None

    def predict(self, df: DataFrame, out: str) -> DataFrame:
        """Score every row of ``df`` (which has ``terms``); adds ``out`` and ``probability``.

        If there was nothing to learn from, ``out`` is null.
        """
        if self.model is None:
            return df.withColumn(out, F.lit(None).cast("string"))
        scored = self.model.transform(self.hashing.transform(df))
        return IndexToString(inputCol="prediction", outputCol=out, labels=self.labels).transform(scored)


def held_out(id_col: Column, every: int = 10) -> Column:
    """Deterministic evaluation split: numeric ids divisible by ``every``."""
    return F.coalesce(F.pmod(cast_long(id_col), F.lit(every)) == 0, F.lit(False))


def language_identifier(posts: DataFrame, languages: list[str]) -> DataFrame:
    """Predict each post's language from its text; trained on labelled non-held-out posts.

    ``posts`` holds one row per id with ``text`` and ``lang``. Returns id, lang
    and the predicted code (one of ``languages``).
    """
    featured = posts.withColumn("terms", text_terms(F.col("text")))
    train = featured.where(F.col("lang").isin(languages) & ~held_out(F.col("id")))
    model = TextModel(train, "lang", NaiveBayes(modelType="multinomial", smoothing=0.1))
    return model.predict(featured, "predicted").select("id", "lang", "predicted")


def sensitive_classifier(posts: DataFrame) -> DataFrame:
    """Flag posts as possibly sensitive from text and entities; trained on the source flag.

    Features add hashtags, link hosts and whether media is attached to the text
    terms. Returns id, possibly_sensitive (the source flag), predicted and the
    model's probability, for every post.
    """
    extra = F.concat(
        F.coalesce(F.transform("entities.hashtags", lambda h: F.concat(F.lit("h:"), F.lower(h["tag"]))), F.array().cast("array<string>")),
        F.array(F.when(F.size("attachments.media_keys") > 0, F.lit("has_media")).otherwise(F.lit("no_media"))),
    )
    terms = F.concat(text_terms(F.col("text")), extra)
    featured = posts.withColumn("terms", terms)
    known = posts.withColumn("flag", F.col("possibly_sensitive").cast("string")).where(
        F.col("flag").isNotNull() & ~held_out(F.col("id"))
    )
    # Stored posts are small: a task that reads a usual share of a file would hold gigabytes of terms.
    tasks = known.count() // POSTS_PER_TASK + 1
    if tasks > posts.sparkSession.sparkContext.defaultParallelism:
        known = known.repartition(tasks, "id")
    train = known.withColumn("terms", terms)
    model = TextModel(train, "flag", LogisticRegression(maxIter=50, regParam=0.01))
    scored = model.predict(featured, "predicted_flag")
    positive = model.labels.index("true") if "true" in model.labels else None
    score = vector_to_array("probability")[positive] if positive is not None else F.lit(0.0)
    return scored.select(
        "id",
        "possibly_sensitive",
        (F.col("predicted_flag") == "true").alias("predicted"),
        score.alias("probability"),
    )


def topic_domain_classifier(posts: DataFrame) -> DataFrame:
    """Assign a context-annotation domain to posts that carry none.

    Annotated posts are labelled with their most frequent domain name (ties by
    name); the model learns it from the text and predicts it for every post
    without annotations. Returns id and predicted_domain for those posts.
    """
    featured = posts.withColumn("terms", text_terms(F.col("text")))
    domains = F.filter(F.col("context_annotations.domain.name"), lambda d: d.isNotNull())
    counted = F.aggregate(
        F.array_distinct(domains),
        F.array().cast("array<struct<n:int,name:string>>"),
        lambda acc, d: F.array_union(
            acc, F.array(F.struct(F.size(F.filter(domains, lambda x: x == d)).alias("n"), d.alias("name")))
        ),
    )
    # Most frequent domain first, ties by name.
    best = F.array_min(F.transform(counted, lambda s: F.struct((-s["n"]).alias("neg"), s["name"].alias("name"))))
    labelled = featured.withColumn("domain", F.when(F.size(domains) > 0, best["name"]))
    train = labelled.where(F.col("domain").isNotNull())
    model = TextModel(train, "domain", NaiveBayes(modelType="multinomial", smoothing=0.5))
    unlabelled = labelled.where(F.coalesce(F.size("context_annotations"), F.lit(0)) == 0)
    return model.predict(unlabelled, "predicted_domain").select("id", "predicted_domain")
