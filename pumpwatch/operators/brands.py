"""Find the known name meant by a misspelt or oddly spaced one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of the longer name for each edit that two names of one company may differ by.
CHARACTERS_PER_EDIT = 5


def plain_name(name: Column) -> Column:
    """Lower case, without outer white space and with single spaces inside."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def closest_names(names: DataFrame, known: DataFrame, name: str, target: str) -> DataFrame:
    """Add the known ``target`` closest to each ``name``, and ``score``, 1 − edits / length of the longer name.

    A name is close if it differs by at most one edit for each ``CHARACTERS_PER_EDIT``
    characters; ties go to the smallest target. Both are null without a close one.

    Names are not compared with all targets. So few edits leave one of the name's
    pieces whole, if it is cut into one piece more than there may be edits; the
    target then holds that piece, and only such targets are compared.
    """
    texts = names.select(name, plain_name(F.col(name)).alias("_a")).where("_a != ''").distinct()
    # An edit may also lengthen the other name, so it is worth one character less of this one.
    pieces = F.floor(F.length("_a") / (CHARACTERS_PER_EDIT - 1)).cast("int") + 1

    def start(i: Column) -> Column:
        return F.floor(i * F.length("_a") / pieces).cast("int")

    cut = F.transform(F.sequence(F.lit(0), pieces - 1), lambda i: F.substring(
        F.col("_a"), start(i) + 1, start(i + 1) - start(i)))
    whole = known.select(target, plain_name(F.col(target)).alias("_b")).where("_b != ''").distinct()
    sizes = F.explode(F.sequence(F.lit(1), F.least(F.length("_b"), F.lit(CHARACTERS_PER_EDIT))))
    held = whole.select("*", sizes.alias("_n")).select(target, "_b", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("_b") - F.col("_n") + 1), lambda at: F.substring(F.col("_b"), at, F.col("_n"))
    )).alias("_piece")).distinct()
    longer = F.greatest(F.length("_a"), F.length("_b"))
    pairs = (texts.select(name, "_a", F.explode(F.array_distinct(cut)).alias("_piece")).join(held, "_piece")
             .select(name, target, F.levenshtein("_a", "_b").alias("_edits"), longer.alias("_length"))
             .where(F.col("_edits") * CHARACTERS_PER_EDIT <= F.col("_length")))
    score = 1 - F.col("_edits") / F.col("_length")
    best = pairs.groupBy(name).agg(F.min(F.struct((-score).alias("_rank"), F.col(target))).alias("_best"))
    return names.join(best.select(name, F.col(f"_best.{target}").alias(target), (-F.col("_best._rank")).alias("score")),
                      name, "left")


def match_brands(stations: DataFrame, companies: DataFrame) -> DataFrame:
    """The company meant by each station brand that is no company's exact name, with the brand's ``stations``."""
    brands = stations.where(F.col("Brand").isNotNull()).groupBy("Brand").agg(F.count(F.lit(1)).alias("stations"))
    unknown = brands.join(companies.select(F.col("Company").alias("Brand")), "Brand", "left_anti")
    return closest_names(unknown, companies.select("Company"), "Brand", "Company")
