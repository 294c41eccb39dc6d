"""Weighted source mixing with word-level budgets.

Each document gets a pseudorandom hash key. Each source is range-sorted by that key, and a distributed prefix sum of
document sizes finds the cutoff key at which its budget is exhausted. Only keys and sizes are shuffled: each row's
allocation is derived by comparing its key with its source's cutoff.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    least,
    lit,
    regexp_substr,
    row_number,
    sequence,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from ordertide.llm.corpus import annotate_by, null_safe_key, stored, text_or_empty
from ordertide.llm.texts import word_count
from ordertide.operators.joins import lookup
from ordertide.operators.ordered import running
from ordertide.sources.scratch import materialize


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    *,
    scale: float = 1.0,
    total_words: int | None = None,
    max_epochs: float = 4,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document for a training mix.

    The total budget is `total_words` if given, otherwise `scale` times the corpus size. It is split across sources by
    `weights`: a mapping, or an expression over a table with one row per `source`. Each source is capped at `max_epochs`
    epochs, and any shortfall is redistributed to the others by weight. A source is repeated in full as often as its
    budget allows, then sampled in random order until the rounded word budget is reached.

    Adds `size` (word count, split on ASCII whitespace), `source_size`, `target` (per source) and `taken` (words sampled
    across all epochs). Null and empty texts have size 0. Null is treated as a regular source, and sources without a
    positive weight get no budget. Duplicate rows are each counted and get the same allocation, so a cutoff that falls
    on them can undershoot the budget by less than one word per row. The result is deterministic for given rows and
    `seed`, regardless of row order or partitioning.
    """
    if max_epochs <= 0 or scale < 0 or (total_words or 0) < 0:
        raise ValueError(
            "max_epochs must be positive, and the size of the mix must not be negative"
        )
    sort_key = xxhash64(lit(seed), "doc_id", text_or_empty())
    sized_df = docs.withColumn("size", word_count(text_or_empty()))
    weight = weights if isinstance(weights, Column) else _lookup_source_weight(weights)
    cutoffs_df = _compute_source_cutoffs(
        sized_df.select("source", sort_key.alias("key"), "size"),
        weight,
        scale,
        total_words,
        max_epochs,
    )

    def build_allocation_columns(cutoff: Column) -> dict[str, Column]:
        partial_epoch_words = (
            when(sort_key < cutoff["key"], col("size"))
            .when(sort_key == cutoff["key"], cutoff["last_words"])
            .otherwise(0)
        )
        sampled_words = cutoff["epochs"] * col("size") + partial_epoch_words
        return {
            "source_size": cutoff["source_size"],
            "target": cutoff["target"],
            "taken": sampled_words,
        }

    return annotate_by(
        sized_df,
        {"name": null_safe_key("source")},
        cutoffs_df,
        build_allocation_columns,
    )


def apply_mix_plan(plan_df: DataFrame) -> DataFrame:
    """Explode the output of `plan_mix` into one row per zero-based `epoch` in which a document is sampled.

    The document at a source's cutoff has its `text` truncated after the last budgeted word. Rows with no sampled words,
    including null and blank texts, are dropped.
    """
    epochs = sequence(lit(0), expr("(taken - 1) div size"))
    remaining_words = col("taken") - col("epoch") * col("size")
    truncated_text = regexp_substr(
        "text", format_string(r"^(?:\s*+\S++){%d}+", remaining_words)
    )
    return plan_df.withColumn(
        "epoch", explode(when(col("taken") > 0, epochs))
    ).withColumn(
        "text",
        when(remaining_words < col("size"), truncated_text).otherwise(col("text")),
    )


def round_robin_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to sources sorted by code point, nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    map_args = (
        lit(item)
        for source, weight in weights.items()
        if source is not None
        for item in (source, float(weight))
    )
    mapped_weight = try_element_at(
        create_map(*map_args).cast("map<string, double>"), "source"
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )


@stored
def _compute_source_cutoffs(
    rows: DataFrame,
    weight: Column,
    scale: float,
    total_words: int | None,
    max_epochs: float,
) -> DataFrame:
    """Return each source's full `epochs`, its partial epoch's cutoff `key`, and the `last_words` sampled at that key."""
    sizes_df = rows.groupBy("source", "key").agg(
        F.sum("size").alias("size"), count("*").alias("copies")
    )
    sizes_df = materialize(sizes_df.withColumn("name", null_safe_key("source")))
    sources_df = (
        sizes_df.groupBy("name", "source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
    )
    budgets_df = materialize(
        _with_targets(sources_df, scale, total_words, max_epochs)
        .withColumn(
            "budget",
            least(F.round("target"), floor(col("source_size") * max_epochs)).cast(
                "long"
            ),
        )
        .withColumn("epochs", expr("budget div greatest(source_size, 1)"))
        .select(
            "name",
            "source_size",
            "target",
            "epochs",
            expr("budget - epochs * source_size").alias("rest"),
        )
    )
    cumulative_df = running(
        sizes_df.drop("source"), ["name"], ["key"], sums={"through": col("size")}
    )
    cutoffs_df = (
        lookup(
            cumulative_df,
            budgets_df.select("name", "rest"),
            ["name"],
            typical_rows=sizes_df,
        )
        .filter("through - size <= rest AND rest < through")
        .select(
            "name",
            "key",
            expr("(rest - through + size) div copies").alias("last_words"),
        )
    )
    return budgets_df.join(cutoffs_df, "name", "left")


def _with_targets(
    sources_df: DataFrame, scale: float, total_words: int | None, max_epochs: float
) -> DataFrame:
    """Add each source's `target` by water-filling: a common level of words per unit weight, capped at its capacity.

    Sources saturate in order of capacity per unit weight. Each row's `level` assumes that all preceding sources are
    saturated. This is a lower bound on the true level and is exact for the first unsaturated source, so the maximum
    is used.
    """
    weight = greatest("weight", lit(0.0))
    capacity = col("source_size") * float(max_epochs)
    saturation_window = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "name"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    total_budget = (
        F.sum("source_size").over(full_window) * scale
        if total_words is None
        else lit(total_words)
    )
    remaining_budget = total_budget - zeroifnull(F.sum(capacity).over(preceding_window))
    remaining_weight = F.sum(weight).over(full_window) - zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    levels_df = sources_df.withColumn(
        "level",
        when(weight > 0, try_divide(remaining_budget, remaining_weight)).otherwise(0),
    )
    return levels_df.withColumn(
        "target", least(capacity, F.max("level").over(full_window) * weight)
    )
