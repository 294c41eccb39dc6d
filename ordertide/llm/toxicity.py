"""Score documents for toxicity with a convolutional classifier and reject them using per-language thresholds.

The network is fitted on a bounded sample of the labelled documents. Scores cover every word of every document, and
thresholds are calibrated on all labelled documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ordertide.llm.corpus import (
    DOC_KEY,
    annotate,
    annotate_by,
    select_keyed_texts,
    stored,
    text_or_empty,
)
from ordertide.llm.text_cnn import TextCnn, train
from ordertide.llm.texts import iter_row_slices
from ordertide.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5
# Candidate thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100


def mark_toxic(
    docs: DataFrame,
    labels: DataFrame,
    network: TextCnn | None = None,
    min_examples: int = 20,
) -> DataFrame:
    """Add each document's `score` (0 to 1), the `threshold` for its `lang`, and `rejected` (`score >= threshold`).

    `labels` has columns `doc_id` and `toxic` (0 or 1). It is used to calibrate the thresholds, and to train `network`
    if none is given. Label rows containing nulls are ignored, and conflicting labels resolve to toxic. A score depends
    only on the text; null and empty texts score the same as a text with no known words. See `calibrate_thresholds` for
    rare and null languages. If there are no labels, nothing is rejected.
    """
    network = network or fit_toxicity(docs, labels)
    scores = _score_documents(select_keyed_texts(docs, "doc_id", "lang"), network)
    thresholds = calibrate_thresholds(
        scores.join(_clean_labels(labels), "doc_id"), min_examples
    )
    pooled_row = thresholds.filter("lang IS NULL").first()
    fallback = lit(pooled_row.threshold if pooled_row else 1.0)
    scored = annotate(
        docs,
        scores.groupBy(DOC_KEY).agg(F.max("score").alias("score")),
        lambda row: {"score": row["score"]},
    )

    def resolve_threshold(lang_row: Column) -> dict[str, Column]:
        return {"threshold": coalesce(lang_row["threshold"], fallback)}

    with_threshold = annotate_by(
        scored, {"lang": col("lang")}, thresholds, resolve_threshold
    )
    return with_threshold.withColumn("rejected", col("score") >= col("threshold"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 8000,
    max_bytes: int = 2**24,
    seed: int = 0,
) -> TextCnn:
    """Train on a hash-based sample of untruncated labelled texts, capped at `max_docs` and `max_bytes` in total."""
    texts = select_keyed_texts(docs.filter(col("doc_id").isNotNull()))
    sizes = (
        texts.select(*DOC_KEY, octet_length("text").alias("n_bytes"))
        .filter(col("n_bytes") <= max_bytes)
        .distinct()
    )
    sort_keys = [xxhash64(lit(seed), "id"), *DOC_KEY]
    sampled_labels = (
        sizes.join(_clean_labels(labels).withColumnRenamed("doc_id", "id"), "id")
        .orderBy(sort_keys)
        .limit(max_docs)
        .withColumn("bytes_so_far", F.sum("n_bytes").over(Window.orderBy(sort_keys)))
        .filter(col("bytes_so_far") <= max_bytes)
    )
    sample = (
        texts.join(broadcast(sampled_labels), DOC_KEY).dropDuplicates(DOC_KEY).toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in DOC_KEY])
    return train(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), seed)


def score_toxicity(docs: DataFrame, network: TextCnn) -> DataFrame:
    """Add only the `score` column. Requires no shuffle and supports streaming DataFrames."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [network.score(texts[rows]) for rows in iter_row_slices(texts)]
            )
        )

    return docs.withColumn("score", score(make_valid_utf8(text_or_empty())))


def calibrate_thresholds(scored: DataFrame, min_examples: int = 20) -> DataFrame:
    """Return the `threshold` that maximizes F1 for each language, given rows of `lang`, `score` and `toxic`.

    Ties are broken by fewest false positives, then by proximity to `DEFAULT_THRESHOLD`. A language gets its own
    threshold only if it has at least `min_examples` rows of each label. Other languages, including null, use the pooled
    threshold fitted on all rows, whose `lang` is null. With no toxic rows, that threshold minimizes rejections.
    """
    score_bin = least(
        floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    histogram = scored.groupBy(
        col("lang").cast("string").alias("lang"), score_bin, "toxic"
    ).count()
    lang_groups = array_distinct(array("lang", lit(None)))
    cutoffs = sequence(lit(1), lit(_THRESHOLD_STEPS - 1))
    candidates = histogram.withColumn("lang", explode(lang_groups)).withColumn(
        "cut", explode(cutoffs)
    )

    def count_where(condition: str) -> Column:
        return F.sum(when(expr(condition), col("count")).otherwise(0))

    metrics = candidates.groupBy("lang", "cut").agg(
        count_where("toxic = 1").alias("n_toxic"),
        count_where("toxic = 0").alias("n_clean"),
        count_where("toxic = 1 AND step >= cut").alias("caught"),
        count_where("step >= cut").alias("rejected"),
    )
    threshold = col("cut") / _THRESHOLD_STEPS
    f1 = zeroifnull(try_divide(2 * col("caught"), col("n_toxic") + col("rejected")))
    rank_key = struct(
        f1,
        col("caught") - col("rejected"),
        -F.abs(threshold - DEFAULT_THRESHOLD),
        "cut",
    )
    is_eligible = col("lang").isNull() | (least("n_toxic", "n_clean") >= min_examples)
    return materialize(
        metrics.filter(is_eligible)
        .groupBy("lang")
        .agg(max_by(threshold, rank_key).alias("threshold"))
    )


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


@stored
def _score_documents(texts: DataFrame, network: TextCnn) -> DataFrame:
    return score_toxicity(texts, network).drop("text")
