"""Removal of runs of text units (lines, sentences) that occur again.

Every run of ``width`` consecutive units is hashed.  Of the places where a run
occurs, the first in the order of (document id, text hash, position) keeps it;
the units that any other occurrence covers are removed, if the stretch of such units
that follow each other is long enough.  Runs are compared as 64-bit hashes, so among n runs
about n^2 / 2^65 pairs are taken for equal wrongly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.tables import join_counted, quoted, unused, written

#: Characters of scripts that put no blanks between words, with their punctuation.  Two count as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}\u3001-\u303F\uFF01-\uFF65"


def has_words(text: Column, least: int) -> Column:
    """Whether ``text`` has at least so many words, in any script."""
    return text.rlike(rf"(?:(?:[{UNSPACED}]{{1,2}}+|[^\s{UNSPACED}]++)\s*+){{{least}}}")


def drop_repeated_runs(docs: DataFrame, units: Callable[[Column], Column], width: int,
                       comparable: Callable[[Column], Column], separator: str,
                       least_words: int = 0, id_column: str = "doc_id",
                       text_column: str = "text", short_texts: bool = False) -> DataFrame:
    """``docs`` with repeated runs cut from the text, and two new columns.

    ``units`` splits a text, ``separator`` joins what is kept, ``comparable`` gives the
    form in which units are compared.  Runs whose units are all blank are never removed,
    nor are stretches of repeated units that hold fewer than ``least_words`` words in
    all.  Texts of fewer than ``width`` units stay as they are; with ``short_texts``, all
    the units of such a text are one run, which equals those of its copies.  ``n_units`` and ``n_removed`` count units before the cut and removed ones;
    columns of those names in ``docs`` are replaced.

    Rows that share id and text are one document and get one result.  A null text
    stays null and counts no units; a null id sorts before all others.
    """
    id_, text = quoted(id_column), quoted(text_column)
    # One row of narrow columns for each run; the texts themselves are not shuffled here.
    forms = F.transform(units(text), comparable)
    split = docs.filter(text.isNotNull()).select(
        id_.alias("id"), F.xxhash64(text).alias("digest"), forms.alias("forms"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("forms") - F.lit(width), F.lit(0)))
    run = [F.get("forms", F.col("start") + F.lit(k)) for k in range(width)]
    runs = (split.filter(F.size("forms") >= (1 if short_texts else width))
            .select("id", "digest", "forms", F.explode(starts).alias("start"))
            .select("id", "digest", "start", F.concat_ws(" ", *run).alias("content"), F.xxhash64(*run).alias("run"))
            .filter(F.trim("content") != ""))
    runs = written(runs.select("id", "digest", "start", "run"), "runs")

    place = F.struct("id", "digest", "start")
    firsts = (runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n"))
              .filter(~F.col("first").eqNullSafe(F.col("last"))).select("run", "first", "n"))
    later = join_counted(runs, written(firsts, "repeated-runs"), ["run"], runs.count()).filter(~place.eqNullSafe(F.col("first")))
    covered = later.groupBy("id", "digest").agg(F.sort_array(F.collect_set("start")).alias("starts"))

    names = {name: unused(docs.columns, name) for name in ("digest", "id_", "starts", "units", "kept")}
    covered = covered.select(F.col("id").alias(names["id_"]), F.col("digest").alias(f"{names['digest']}_"),
                             F.col("starts").alias(names["starts"]))
    joined = docs.withColumn(names["digest"], F.xxhash64(text)).join(
        covered, id_.eqNullSafe(F.col(names["id_"]))
        & (F.col(names["digest"]) == F.col(f"{names['digest']}_")), "left")
    parts = joined.withColumn(names["units"], units(text))
    every = F.sequence(F.lit(0), F.size(names["units"]) - 1)
    # A stretch goes from a run that touches none before it to the next run that touches none after it.
    begins = F.filter(names["starts"], lambda s, i: (i == 0) | (s - F.get(names["starts"], i - 1) > width))
    ends = F.filter(names["starts"], lambda s, i: (i == F.size(names["starts"]) - 1)
                    | (F.get(names["starts"], i + 1) - s > width))
    stretches = F.zip_with(begins, ends, lambda a, b: F.sequence(a, b + F.lit(width - 1)))
    if least_words:
        stretches = F.filter(stretches, lambda stretch: has_words(
            F.array_join(F.transform(stretch, lambda i: F.get(names["units"], i)), " "), least_words))
    gone = F.flatten(stretches)
    parts = parts.withColumn(names["kept"], F.when(F.col(names["starts"]).isNotNull(),
                                                   F.array_except(every, gone)))
    pieces = F.transform(names["kept"], lambda i: F.get(names["units"], i))
    total = F.when(text.isNull(), F.lit(0)).otherwise(F.size(names["units"]))
    result = parts.select(
        *[(F.when(F.col(names["kept"]).isNull(), text).otherwise(F.array_join(pieces, separator)).alias(c)
           if c == text_column else quoted(c))
          for c in docs.columns if c not in ("n_units", "n_removed")],
        total.cast("long").alias("n_units"),
        F.when(F.col(names["kept"]).isNull(), F.lit(0))
        .otherwise(F.size(names["units"]) - F.size(names["kept"])).cast("long").alias("n_removed"))
    return result
