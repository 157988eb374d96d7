"""Mixing sources to target weights by hierarchical budgeting.

Documents hang on a tree, by default domain, language, source. The token budget flows from the root
down: children share their parent's budget by weight, and what a child can't supply, even by repeating
its documents up to ``max_epochs`` times, goes to its siblings. Only what a whole subtree lacks reaches
its parent's siblings. Each leaf then supplies whole epochs of its documents and, of one more epoch in
its own seeded order, the documents that begin within the rest of its budget.

Only sums are gathered per leaf. To find where the last epoch ends, each leaf is cut into slices of its
seeded order; a running sum is needed in one slice alone, so a source with a third of all documents
never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialized

SLICES = 4096


def words(text: str = "text") -> Column:
    """The number of white-space separated words: a tokenizer-free measure of a text's tokens."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def shared_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split ``budget`` among the rows of each parent by ``weight``, none above its ``supply``: adds
    ``given``. Shortages go to the siblings by weight.

    With the children in order of supply per weight, each gives a candidate for the level of tokens per
    weight at which all later ones are filled; the highest is the true one.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("weight"), *nodes.columns)
    level = ((F.col("budget") - F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    return (nodes.withColumn("level", level)
            .withColumn("given", F.least("supply", F.col("weight") * F.greatest(F.max("level").over(Window.partitionBy(*parent)), F.lit(0))))
            .drop("level"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, str], total: float, max_epochs: int) -> DataFrame:
    """The token budget of each leaf: ``leaves`` (the levels, tokens) with ``budget`` added. A leaf that has weight 0
    itself or lies under such a node can't be drawn, so it adds nothing to its parents' supplies and is left out."""
    for level in levels:
        leaves = leaves.where(F.expr(weights.get(level, "1")) > 0)
    budgets = None
    for depth, level in enumerate(levels, start=1):
        nodes = (leaves.groupBy(*levels[:depth]).agg((F.sum("tokens") * max_epochs).cast("double").alias("supply"))
                 .withColumn("weight", F.expr(weights.get(level, "1")).cast("double")))
        nodes = nodes.withColumn("budget", F.lit(float(total))) if budgets is None else nodes.join(budgets, levels[:depth - 1])
        budgets = shared_out(nodes, levels[:depth - 1]).select(*levels[:depth], F.col("given").alias("budget"))
    return leaves.join(budgets, levels)


def mix(docs: DataFrame, levels: dict[str, str], weights: dict[str, str], total_tokens: float | None = None,
        max_epochs: int = 4, seed: int = 42, tokens: Column | None = None) -> DataFrame:
    """Draw a mixture from ``docs``: its rows with ``epoch`` added (from 1), once for each epoch drawn.

    ``levels`` names the tree's levels from the root, each with SQL over the columns of ``docs``; null is a
    value of its own. ``weights`` gives each level's weight as SQL over the levels so far, under their names
    with ``mix_`` before (1 if not given; nothing is drawn at 0 or null). ``total_tokens`` is the mixture's size, by default that of
    ``docs``; ``tokens`` measures a row, by default in words. Rows without tokens belong to each whole epoch.
    """
    names = [f"mix_{name}" for name in levels]
    weights = {f"mix_{name}": weight for name, weight in weights.items()}
    measured = docs.withColumns({f"mix_{name}": F.coalesce(F.expr(column).cast("string"), F.lit("")) for name, column in levels.items()})
    measured = measured.withColumn("mix_tokens", words() if tokens is None else tokens)
    leaves = materialized(measured.groupBy(*names).agg(F.sum("mix_tokens").alias("tokens")), "mixing", "leaves")
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("tokens")).first()[0] or 0
    budget, epochs = F.col("budget"), F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + 1e-9).cast("int")
    leaves = materialized(leaf_budgets(leaves, names, weights, total_tokens, max_epochs).select(
        *names, epochs.alias("mix_epochs"), (budget - epochs * F.col("tokens")).alias("mix_rest")), "mixing", "budgets")

    place = F.xxhash64(F.lit(seed), F.col("mix_epochs"), F.col("doc_id"), F.col("mix_tokens"))  # ids may repeat or be null
    drawn = (measured.join(leaves, names).withColumn("mix_place", place)
             .withColumn("mix_slice", F.shiftrightunsigned("mix_place", 52).cast("int")))
    before = F.coalesce(F.sum("sum").over(Window.partitionBy(*names).orderBy("mix_slice")
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = (drawn.groupBy(*names, "mix_slice").agg(F.sum("mix_tokens").alias("sum"), F.first("mix_rest").alias("rest"))
            .withColumn("before", before).where("before < rest")
            .groupBy(*names).agg(F.max("mix_slice").alias("mix_last"), F.max("before").alias("mix_before")))
    last = materialized(last, "mixing", "last_slices")

    ended = drawn.join(last, names, "left")
    whole = ended.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("mix_epochs") + F.when(
        F.col("mix_slice") < F.col("mix_last"), 1).otherwise(0), F.lit(1)))).where("mix_epochs + int(coalesce(mix_slice < mix_last, false)) > 0")
    running = Window.partitionBy(*names).orderBy("mix_place", "mix_tokens").rowsBetween(Window.unboundedPreceding, -1)
    edge = (ended.where("mix_slice = mix_last")
            .withColumn("mix_before", F.col("mix_before") + F.coalesce(F.sum("mix_tokens").over(running), F.lit(0)))
            .where("mix_before < mix_rest").withColumn("epoch", F.col("mix_epochs") + 1))
    kept = [*(c for c in docs.columns if c != "epoch"), "epoch"]
    return whole.select(kept).union(edge.select(kept))
