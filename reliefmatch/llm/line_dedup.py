"""Delete repeated runs of lines, by prefix doubling over the sequence of line ids.

All texts form one long sequence of lines. Lines are numbered, equal lines alike, and
the numbers of runs of 1, 2, 4, ... lines follow from pairs of numbers of half the
length: the doubling that builds a suffix array. Runs with the same number are an
interval of suffixes with a common prefix of that length; the number itself is the
place of the interval's first run in the corpus, so a run is a later copy exactly if
its number is not its own place.

A run counts as repeated if it holds enough words. Any long repeated run is covered by
the shortest such runs that start or end in it, and those have at most as many lines
as the word limit, so doubling stops there however long the repeats are. A run of any
length in between is named by the two overlapping runs of a power of two that cover it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def _numbered_lines(docs: DataFrame) -> DataFrame:
    """Every line that has words, with its place in the corpus.

    ``at`` rises by one from line to line of a text and keeps the order of
    ``(id, check, line)``, so the smallest ``at`` is the first copy.
    """
    line = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"),
                       lambda x, i: F.struct(i.alias("line"), F.regexp_count(x, F.lit(WORD)).alias("words"),
                                             F.xxhash64(x).alias("hash_1"), F.xxhash64(x, F.lit(1)).alias("hash_2")))
    lines = (docs.select("id", F.xxhash64("text").alias("check"), F.inline(F.filter(line, lambda x: x["words"] > 0)))
             .repartitionByRange("id", "check").dropDuplicates(["id", "check", "line"])
             .sortWithinPartitions("id", "check", "line"))
    return stored(lines.withColumn("at", F.monotonically_increasing_id()), "lines")


def _run_lengths(lines: DataFrame, min_words: int) -> DataFrame:
    """The fewest lines from each line on, and up to it, that hold ``min_words`` words; null if the text has fewer."""
    text = Window.partitionBy("id", "check").orderBy("line")

    def fewest(neighbour) -> Column:
        total, tests = F.col("words"), []
        for n in range(1, min_words + 1):
            tests.append(F.when(total >= min_words, n))
            total = total + neighbour("words", n).over(text)
        return F.coalesce(*tests)

    return lines.withColumn("ahead", fewest(F.lead)).withColumn("back", fewest(F.lag))


def _first_places(runs: DataFrame, names: list[str]) -> DataFrame:
    """The runs ``at`` that occur more than once, with ``first``, the place of the first equal one."""
    runs = stored(runs, "runs")
    repeated = stored(runs.groupBy(*names).agg(F.min("at").alias("first"), F.max("at").alias("last"))
                      .filter("first != last").drop("last"), "intervals")
    return stored(runs.join(repeated, names).drop(*names), "suffixes")


def repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """The lines to delete, as ``(id, check, line)``."""
    lines = _numbered_lines(docs)
    lengths = stored(_run_lengths(lines, min_words).select("id", "check", "line", "at", "ahead", "back"), "run-lengths")

    # levels[h]: place -> number of the run of h lines from there, for runs that occur again.
    levels = {1: _first_places(lines.select("at", "hash_1", "hash_2"), ["hash_1", "hash_2"])}
    while 2 * max(levels) <= min_words:
        half = max(levels)
        left = levels[half].withColumnRenamed("first", "left")
        right = levels[half].select((F.col("at") - half).alias("at"), F.col("first").alias("right"))
        levels[2 * half] = _first_places(left.join(right, "at"), ["left", "right"])

    def covered(length: str, start: Column) -> DataFrame:
        """First and last place of each later copy among the shortest runs of one direction."""
        runs = lengths.filter(F.col(length).isNotNull()).select(start.alias("at"), F.col(length).alias("n"))
        named = []
        for height, numbers in levels.items():
            ours = runs.filter((F.col("n") >= height) & (F.col("n") < 2 * height))
            left = ours.join(numbers.withColumnRenamed("first", "left"), "at")
            right = numbers.select(F.col("at").alias("tail"), F.col("first").alias("right"))
            named.append(left.withColumn("tail", F.col("at") + F.col("n") - height).join(right, "tail")
                         .select("at", "n", F.col("at").alias("start"), F.col("n").alias("length"), "left", "right"))
        runs = _first_places(reduce(DataFrame.unionByName, named), ["n", "left", "right"])
        return runs.filter("at != first").select("start", "length")

    later = covered("ahead", F.col("at")).unionByName(covered("back", F.col("at") - F.col("back") + 1))
    places = later.select(F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct()
    return lengths.join(places, "at").select("id", "check", "line")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_words: int = 5) -> DataFrame:
    """All rows and columns of ``docs``, with later copies of repeated line runs deleted from the text.

    A run of lines is deleted where an equal run of at least ``min_words``
    words occurs earlier: in a text with a smaller id, or further up in the same
    text. The first copy stays, but for what repeats something within it: of three
    equal lines in a row the first is left. Adds ``lines_removed``.

    - Lines are compared as they are; lines without words neither count nor
      go. A null text stays null and an empty one empty.
    - Rows that repeat both id and text are one document and are treated alike.
      Null ids come first.
    - A column of the input named ``lines_removed`` is replaced.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gone = (repeated_lines(own, min_words).groupBy("id", "check")
            .agg(F.collect_set("line").alias("gone")))
    # The row travels as one column, so that none of its names can clash with those used here.
    columns = [c for c in docs.columns if c != "lines_removed"]
    rows = docs.select(F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_check"),
                       F.struct(*columns).alias("row"))
    joined = rows.join(gone, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_check") == F.col("check")), "left")
    whole = F.col("row")[text_col]
    kept = F.filter(F.split(whole, "\n"), lambda _, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), whole).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in columns],
                         F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))
