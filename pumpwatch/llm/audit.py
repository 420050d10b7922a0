"""Interaction of document filters: what each one removes at each place in the order.

Five filters are judged on whole texts. A document's failures don't depend on the
order, so documents are counted once for every set of failed filters, and all
orders are read off these few counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpwatch.llm.terms import row_totals, term_matrix
from pumpwatch.session import cut_lineage
from pumpwatch.sources.tables import table_path

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: part (its lang), failed (a bit for each filter, A lowest), good and toxic.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic. A
    fails with under 100 words, B with under 80% different words, C with over 10%
    capitals A-Z, D with a symbol of ``#$%&*|`` and E if a smaller doc_id has the
    same text. Null texts count as empty and a null lang as an empty part. A null
    doc_id is neither smaller than another nor labelled, and repeated rows each
    count. A document is good or toxic if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    rows = docs.select(text.alias("text"), F.struct(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
        (capitals * 100 > F.length(text) * MOST_CAPITALS_PERCENT).alias("C"),
        text.rlike(SYMBOLS).alias("D")).alias("row"))
    totals = cut_lineage(row_totals(term_matrix(rows)).select("row.*", "words", "distinct_words"))
    # The first document of each text is one row, so joining on it never meets a hot text.
    first = totals.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = (totals.join(first.withColumn("first", F.lit(True)), ["doc_id", "digest"], "left")
              .join(marks, "doc_id", "left"))
    fails = {"A": F.col("words") < LEAST_WORDS,
             "B": F.col("distinct_words") * 100 < F.col("words") * LEAST_DISTINCT_PERCENT,
             "C": F.col("C"), "D": F.col("D"), "E": F.col("first").isNull() & F.col("doc_id").isNotNull()}
    failed = sum((fails[name].cast("int") * (1 << k) for k, name in enumerate(FILTERS)), F.lit(0))
    return judged.select("part", failed.alias("failed"), F.coalesce("good", F.lit(0)).alias("good"),
                         F.coalesce("toxic", F.lit(0)).alias("toxic"))


def filter_steps() -> Iterator[str]:
    """Each step of each order, as an SQL struct: the order, the step, its filter's bit and those of earlier ones."""
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            yield f"struct('{''.join(order)}', {step}, {own}, {before})"
            before |= own


def order_effects(judged: DataFrame) -> DataFrame:
    """For every part, order of the filters and step: how many documents its filter removes, and which.

    ``shapley`` sums what the filter removes over all orders, wherever it stands.
    """
    counts = judged.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"),
                                                  F.sum("toxic").alias("toxic"))
    steps = F.expr(f"inline(array({', '.join(filter_steps())}))").alias("filter_order", "step", "own", "before")
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(when: Column, what: str = "n") -> Column:
        return F.sum(F.when(when, F.col(what)).otherwise(0))

    found = counts.select("*", steps).groupBy("part", "filter_order", "step", "own").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"), total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost"))
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The effects of all filter orders on the document table, for each language."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return order_effects(judge_documents(docs, spark.read.parquet(table_path(root, "labels"))))
