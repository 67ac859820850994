"""Delete runs of lines that an earlier document, or the same one, already has.

Lines are winnowed: of every run that would count if it were repeated, the line with the
least hash is a fingerprint. A repeated run has the same fingerprints wherever it occurs. Each is
joined with the first place that has it, and the match is extended line by line in both
directions. As fingerprints lie close together, a few lines on each side carry a match
from one to the next, however long it is.

The first place of a common line may have other lines around it. Runs that differ there are
matched among themselves by the hash of the whole run, so none is lost.

All steps are built-in Spark functions. Occurrences are matched with the first one
only, so a line that a third of all documents hold costs one row each, spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.first_places import join_first
from skein.session import checkpoint_root

#: Consecutive lines, blank ones not counted, that make a repeated run.
WINDOW = 3
#: Words that make a repeated run of fewer lines.
LEAST_WORDS = 8
#: Texts written without spaces count a word for so many characters.
_WORD_CHARS = 8


def _words(line: Column) -> Column:
    """About how many words a trimmed line holds."""
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return F.greatest(spaces + 1, F.floor(F.length(line) / _WORD_CHARS).cast("int"))


def _fingerprints(lines: Column, size: int, least_words: int) -> Column:
    """The lines chosen by the runs around them: ``at``, ``line``, ``before``, ``after``, ``runs``.

    Runs are those of ``size`` lines with words, and shorter ones of ``least_words`` words. One
    whose lines all count by themselves is left out. Each chooses its line with the least
    hash. ``runs`` tells how many lines of a run precede the chosen one, and its length;
    ``before`` and ``after`` are the hashes of the lines that these runs reach, nearest first.
    """
    worded = F.transform(
        F.filter(lines, lambda line: F.trim(line) != ""),
        lambda line: F.struct(
            F.xxhash64(F.trim(line)).alias("hash"), _words(F.trim(line)).alias("words")
        ),
    )
    shapes = [(before, length) for length in range(1, size + 1) for before in range(length)]

    def chooses(held: Column, at: Column, before: int, length: int) -> Column:
        run = F.slice(held, at - before + 1, length)
        hashes = run.getField("hash")
        chosen = F.array_position(hashes, F.array_min(hashes)) == before + 1
        if length < size:
            total = F.aggregate(run, F.lit(0), lambda words, line: words + line.words)
            chosen = (total >= least_words) & chosen
        if length > 1:
            chosen = F.exists(run, lambda line: line.words < least_words) & chosen
        return F.when((at >= before) & (at - before + length <= F.size(held)), chosen)

    def choice(held: Column, at: Column) -> Column:
        runs = F.array(
            *(
                F.when(
                    chooses(held, at, before, length),
                    F.struct(F.lit(before).alias("before"), F.lit(length).alias("length")),
                )
                for before, length in shapes
            )
        )
        return F.struct(at.alias("at"), F.array_compact(runs).alias("runs"))

    def with_reach(held: Column, chosen: Column) -> Column:
        before = F.array_max(chosen.runs.getField("before"))
        after = F.array_max(F.transform(chosen.runs, lambda run: run.length - run.before - 1))
        return F.struct(
            chosen.at.alias("at"),
            F.element_at(held, chosen.at + 1).getField("hash").alias("line"),
            F.reverse(F.slice(held, chosen.at - before + 1, before)).getField("hash").alias("before"),
            F.slice(held, chosen.at + 2, after).getField("hash").alias("after"),
            chosen.runs.alias("runs"),
        )

    def all_chosen(held: Column) -> Column:
        places = F.slice(F.sequence(F.lit(0), F.size(held)), F.lit(1), F.size(held))
        chosen = F.filter(
            F.transform(places, lambda at: choice(held, at)), lambda c: F.size(c.runs) > 0
        )
        return F.transform(chosen, lambda c: with_reach(held, c))

    # A one-element array names the hashes, so that they are computed once.
    return F.flatten(F.transform(F.array(worded), all_chosen))


def _agreeing(lines: Column, others: Column) -> Column:
    """How many lines agree before the first that doesn't."""
    agree = F.zip_with(lines, others, lambda a, b: a.eqNullSafe(b))
    first_other = F.array_position(agree, False)
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(lines)).cast("int")


def _matches(documents: DataFrame, size: int, least_words: int) -> DataFrame:
    """Fingerprints that occur earlier, with how many lines agree on both sides: ``back``, ``on``."""
    chosen = _fingerprints(F.split("text", "\n"), size, least_words)
    fingerprints = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.explode(chosen).alias("f")
    ).select("doc_id", "text_hash", "f.*")
    place = F.struct("doc_id", "text_hash", "at", "before", "after")
    return (
        join_first(fingerprints, "line", place)
        .where(~place.eqNullSafe(F.col("first")))
        .withColumn("back", _agreeing(F.col("before"), F.col("first.before")))
        .withColumn("on", _agreeing(F.col("after"), F.col("first.after")))
        .drop("first")
    )


def repeated_runs(
    documents: DataFrame, size: int = WINDOW, least_words: int = LEAST_WORDS
) -> DataFrame:
    """Where lines repeat earlier ones: ``doc_id``, ``text_hash`` and ``runs``, start and length.

    Earlier is by ``doc_id`` (null first), then text hash, then line.
    """
    checkpoint_root(documents.sparkSession)
    matches = _matches(documents, size, least_words).checkpoint()

    def agrees(run: Column) -> Column:
        return (run.before <= F.col("back")) & (run.length - run.before - 1 <= F.col("on"))

    extended = matches.where(F.exists("runs", agrees)).select(
        "doc_id",
        "text_hash",
        (F.col("at") - F.col("back")).alias("start"),
        (F.col("back") + F.col("on") + 1).alias("length"),
    )
    around = F.concat(F.reverse("before"), F.array("line"), "after")
    others = (
        matches.withColumn("run", F.explode(F.filter("runs", lambda run: ~agrees(run))))
        .select(
            "doc_id",
            "text_hash",
            (F.col("at") - F.col("run.before")).alias("start"),
            F.col("run.length").alias("length"),
            F.xxhash64(
                F.slice(around, F.size("before") - F.col("run.before") + 1, F.col("run.length"))
            ).alias("run"),
        )
    )
    spot = F.struct("doc_id", "text_hash", "start")
    later = join_first(others, "run", spot).where(~spot.eqNullSafe(F.col("first")))
    return (
        extended.union(later.select(*extended.columns))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("start", "length")).alias("runs"))
    )


def _without_runs(text: Column, runs: Column) -> Column:
    """The text without the lines of these runs."""
    lines = F.split(text, "\n")

    def rest(held: Column) -> Column:
        worded = F.filter(
            F.sequence(F.lit(1), F.size(held)), lambda i: F.trim(F.element_at(held, i)) != ""
        )
        gone = F.flatten(F.transform(runs, lambda run: F.slice(worded, run.start + 1, run.length)))
        kept = F.array_except(F.sequence(F.lit(1), F.size(held)), gone)
        return F.array_join(F.transform(kept, lambda i: F.element_at(held, i)), "\n")

    return F.element_at(F.transform(F.array(lines), rest), 1)


def dedup_lines(
    documents: DataFrame, size: int = WINDOW, least_words: int = LEAST_WORDS
) -> DataFrame:
    """The documents without runs of lines that occur earlier.

    A run has ``size`` lines or ``least_words`` words, or more. Lines are compared without the
    spaces around them. Every column stays; ``text`` is shortened and ``n_removed_lines`` is
    added. A null text stays null, one whose lines all occur earlier becomes empty. Rows alike
    in id and text are one document: what repeats between them stays in both.
    """
    marks = repeated_runs(documents, size, least_words).select(
        F.col("doc_id").alias("marked_id"), F.col("text_hash").alias("marked_hash"), "runs"
    )
    # The row is kept in a struct, whatever its other columns are called.
    rows = documents.select(F.struct("*").alias("document"))
    same = F.xxhash64("document.text") == F.col("marked_hash")
    joined = rows.join(
        marks, same & F.col("document.doc_id").eqNullSafe(F.col("marked_id")), "left"
    )
    before = F.col("document.text")
    after = F.when(F.col("runs").isNull(), before).otherwise(
        _without_runs(before, F.col("runs"))
    )
    lines = F.size(F.split(before, "\n")) - F.when(after == "", 0).otherwise(
        F.size(F.split(after, "\n"))
    )
    kept = [c for c in documents.columns if c != "n_removed_lines"]
    return joined.select(
        *(after.alias(c) if c == "text" else F.col("document").getField(c).alias(c) for c in kept),
        F.when(F.col("runs").isNull(), 0).otherwise(lines).alias("n_removed_lines"),
    )
