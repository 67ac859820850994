"""Stream filter rules applied to posts.

A rule is a set of terms that must all hold: words (whole words, any case),
hashtags (any case), has-geo and has-images. Each rule is filed under one of its
terms, and a post meets only the rules filed under a term it has; the other terms
are then checked on the same post row. Any number of rules can be matched, and the
work follows the likely matches, not posts times rules. Spark broadcasts the rules
while their table is small and sorts both sides beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions import contains_word, day_of, parse_instant

_BETWEEN_WORDS = r"[^\p{L}\p{N}_]+"


def _terms(array: Column) -> Column:
    """The non-null texts of an array; a null array has none."""
    return F.coalesce(F.array_compact(array), F.array().cast("array<string>"))


def _words(text: Column) -> Column:
    """The words of a text in one casing; the dot that lower-casing adds to an i is dropped."""

    def folded(word: Column) -> Column:
        return F.replace(F.lower(F.upper(word)), F.lit("\u0307"), F.lit(""))

    return _terms(F.transform(F.split(text, _BETWEEN_WORDS), folded))


def _hashtags(tags: Column) -> Column:
    return F.transform(_terms(tags), lambda tag: F.concat(F.lit("#"), F.lower(tag)))


def _filed(rules: DataFrame) -> DataFrame:
    """Rules with the term they are filed under: the longest word, as the rarest, if any."""
    words = F.filter(F.flatten(F.transform(_terms(F.col("words")), _words)), lambda w: w != "")
    longest = F.array_max(F.transform(words, lambda w: F.struct(F.length(w).alias("length"), w.alias("word"))))
    term = F.coalesce(
        longest["word"],
        F.get(_hashtags(F.col("hashtags")), 0),
        F.when(F.col("has_images"), F.lit("has:images")),
        F.when(F.col("has_geo"), F.lit("has:geo")),
        F.lit(""),
    )
    return rules.select(
        term.alias("_term"),
        "rule_id",
        "tag",
        _terms(F.col("words")).alias("_rule_words"),
        _hashtags(F.col("hashtags")).alias("_rule_hashtags"),
        F.coalesce("has_geo", F.lit(False)).alias("_needs_geo"),
        F.coalesce("has_images", F.lit(False)).alias("_needs_photo"),
    )


def tag_posts(posts: DataFrame, rules: DataFrame, media: DataFrame, keep: list[str]) -> DataFrame:
    """Distinct ``keep`` columns, rule_id and tag for every post row and rule it satisfies.

    All terms are checked on one row, so two copies of a post never match together
    what neither matches alone. A null or false flag is no test, and a rule without
    any term matches every post.
    """
    located = F.col("geo.coordinates.coordinates").isNotNull() | F.col("geo.place_id").isNotNull()
    hashtags = _hashtags(F.col("entities.hashtags.tag"))
    flags = F.array(
        F.lit(""),
        F.when(F.size("attachments.media_keys") > 0, F.lit("has:images")),
        F.when(located, F.lit("has:geo")),
    )
    filed_under = F.array_distinct(F.concat(_words(F.col("text")), hashtags, F.array_compact(flags)))
    likely = posts.select(
        *keep,
        F.col("text").alias("_text"),
        hashtags.alias("_hashtags"),
        located.alias("_located"),
        F.col("attachments.media_keys").alias("_media_keys"),
        F.explode(filed_under).alias("_term"),
    ).join(_filed(rules), "_term")
    matching = likely.where(
        F.forall("_rule_words", lambda word: contains_word("_text", word))
        & (F.size(F.array_except("_rule_hashtags", "_hashtags")) == 0)
        & (~F.col("_needs_geo") | F.col("_located"))
    )
    photos = media.where(F.col("type") == "photo").select(F.col("media_key").alias("_key"), F.lit(True).alias("_photo"))
    return (
        matching.withColumn("_key", F.explode_outer(F.when(F.col("_needs_photo"), F.col("_media_keys"))))
        .join(photos.distinct(), "_key", "left")
        .where(~F.col("_needs_photo") | F.col("_photo"))
        .select(*keep, "rule_id", "tag")
        .distinct()
    )


def match_rules(posts: DataFrame, rules: DataFrame, media: DataFrame) -> DataFrame:
    """Distinct (post id, rule_id, tag) for every rule each post satisfies."""
    return tag_posts(posts, rules, media, ["id"])


def within_days(created_at: Column, as_of: str, days: int) -> Column:
    """Creation instant in ``(as_of - days, as_of]``; unparsable instants are out."""
    ts = parse_instant(created_at)
    end = F.lit(as_of).cast("timestamp")
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(days * 86_400_000_000))
    return F.coalesce((ts > start) & (ts <= end), F.lit(False))


def rule_periods(changes: DataFrame) -> DataFrame:
    """When each version of a rule was in force, from a log of its changes.

    A change has ``rule_id``, ``changed_at``, ``is_deleted`` and the rule's terms. Adding a rule
    begins its next ``version``, from 1; the rule's next change ends it. ``until`` is null while
    it is in force.
    """
    of_rule = Window.partitionBy("rule_id").orderBy("changed_at", F.desc("is_deleted"))
    added = F.sum(F.when(F.col("is_deleted"), 0).otherwise(1)).over(of_rule)
    dated = changes.withColumns(
        {"version": added.cast("int"), "since": F.col("changed_at"), "until": F.lead("changed_at").over(of_rule)}
    )
    return dated.where(~F.col("is_deleted")).drop("is_deleted", "changed_at")


def backfill(stored: DataFrame, rules: DataFrame, media: DataFrame, days: int = 7) -> DataFrame:
    """Stored posts of the ``days`` before each rule's ``starts_at`` that match it.

    ``stored`` is partitioned by ``created_date``, and only the dates that a rule needs are
    read. Returns distinct ``id``, ``rule_id``, ``tag`` with the earliest ``created_date``.
    """
    back = F.timestamp_micros(F.unix_micros("starts_at") - F.lit(days * 86_400_000_000))
    needed = rules.select(F.explode(F.sequence(day_of(back), day_of("starts_at"))).alias("day")).distinct()
    # One date for each day that a rule looks back to.
    recent = stored.where(F.col("created_date").isin([row["day"] for row in needed.collect()]))
    starting = rules.withColumn("rule_id", F.struct("rule_id", F.col("starts_at").alias("at"), back.alias("after")))
    found = tag_posts(recent, starting, media, ["id", "created_at", "created_date"])
    created = parse_instant("created_at")
    in_time = (created > F.col("rule_id.after")) & (created <= F.col("rule_id.at"))
    return found.where(in_time).groupBy("id", "rule_id.rule_id", "tag").agg(F.min("created_date").alias("created_date"))
