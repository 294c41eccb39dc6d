"""Finding personal data without hand labels, by weak supervision (Ratner et al., "Data programming", 2016).

1. Patterns propose candidate spans, and the regex, gazetteer and context labelers of `pii_rules` vote on each.
2. Expectation-maximisation estimates each labeler's reliability from where they agree, which turns the votes into
   a probability for every candidate.
3. A logistic span classifier is trained on those probabilities, and decides.

Every text is read by built-in functions alone. Both models are fitted on all candidates of the corpus, through the
counts of their distinct combinations of votes and traits, whose number does not depend on the size of the corpus.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    desc,
    exp,
    format_string,
    greatest,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    when,
)

from ordertide.llm.corpus import DOC_KEY, annotate, select_keyed_texts, stored
from ordertide.llm.pii_rules import (
    BASE_KINDS,
    KINDS,
    hints,
    passes_validation,
    labeler_votes,
    shape_features,
)

_CONTEXT_CHARS = 40
# Before the corpus is seen, every labeler counts as having been right in 8 of 10 votes.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
# The probability of a candidate on which every labeler abstains.
_UNSUPPORTED_PROBABILITY = 0.1
_RIDGE = 0.05
_ITERATIONS = 200


@dataclass(frozen=True)
class SpanClassifier:
    """Each labeler's estimated `reliabilities`, and the logistic weights of votes and traits and of kinds."""

    reliabilities: dict[str, float]
    weights: dict[str, float]
    kind_weights: dict[str, float]

    def probability(self) -> Column:
        """That a row of `span_candidates` is personal data."""
        of_kind = create_map(
            *(lit(part) for entry in self.kind_weights.items() for part in entry)
        )[col("kind")]
        return 1 / (
            1
            + exp(
                -sum(
                    (col(name) * weight for name, weight in self.weights.items()),
                    of_kind,
                )
            )
        )


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = 0.6,
) -> DataFrame:
    """Add `spans`: each document's personal data as (`kind`, `start`, `end`, `is_base`, `probability`).

    Positions are code points with exclusive ends, ordered by start and then kind. Well-formed emails, IP addresses,
    card numbers and international phone numbers are the base, and are always reported. The classifier, which is trained
    on these documents unless one is given, adds the other candidates that reach `min_probability` and do not lie within
    another span. Null and empty texts have an empty list. Repeated rows count once in training.
    """
    candidates = span_candidates(docs)
    scored = candidates.withColumn(
        "probability", (classifier or fit_span_classifier(candidates)).probability()
    )
    believed = scored.filter(col("is_base") | (col("probability") >= min_probability))
    outer_first = Window.partitionBy(DOC_KEY).orderBy(
        "start", desc("end"), desc("is_base"), "rank"
    )
    is_within = F.max("end").over(
        outer_first.rowsBetween(Window.unboundedPreceding, -1)
    ) >= col("end")
    kept = believed.withColumn("is_within", is_within).filter(
        "is_base OR is_within IS NOT TRUE"
    )
    span = struct(
        "start",
        "rank",
        struct("kind", "start", "end", "is_base", "probability").alias("span"),
    )
    found = kept.groupBy(DOC_KEY).agg(
        sort_array(collect_list(span))["span"].alias("spans")
    )
    return annotate(
        docs, found, lambda document: {"spans": coalesce(document["spans"], array())}
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets. Spans that overlap are replaced together."""

    def progress(done: Column, reach: Column) -> Column:
        return struct(done.alias("done"), reach.cast("long").alias("reach"))

    def replace(so_far: Column, span: Column) -> Column:
        between = substr(text, so_far["reach"] + 1, span["start"] - so_far["reach"])
        label = when(
            span["start"] >= so_far["reach"],
            format_string("%s[%s]", between, span["kind"]),
        )
        return progress(
            concat_ws("", so_far["done"], label), greatest(so_far["reach"], span["end"])
        )

    start = progress(lit(""), lit(0))
    return aggregate(
        spans,
        start,
        replace,
        lambda last: concat(last["done"], substr(text, last["reach"] + 1)),
    )


@stored
def span_candidates(docs: DataFrame) -> DataFrame:
    """Every match of every kind: its document's key, `kind`, `start`, `end`, `is_base`, and its votes and traits."""
    text = col("text")
    hinted = select_keyed_texts(docs).withColumns(
        {f"has_{name}": hint for name, hint in hints(text).items()}
    )
    values = {
        kind.name: when(
            col(f"has_{kind.hint}"), regexp_extract_all(text, lit(kind.pattern), 0)
        )
        for kind in KINDS
    }
    # The text between the matches gives their positions and their context.
    searches = (
        struct(
            lit(kind.name).alias("kind"),
            lit(rank).alias("rank"),
            col(kind.name).alias("values"),
            when(size(kind.name) > 0, split(text, kind.pattern)).alias("gaps"),
        )
        for rank, kind in enumerate(KINDS)
    )
    gap = col("gaps")[col("number")]
    next_gap = col("gaps")[col("number") + 1]
    matches = (
        hinted.withColumns(values)
        .select(*DOC_KEY, inline(array(*searches)))
        .select("*", posexplode("values").alias("number", "value"))
        .select(
            *DOC_KEY,
            "kind",
            "rank",
            "number",
            "value",
            (length(gap) + length("value")).alias("advance"),
            F.right(gap, lit(_CONTEXT_CHARS)).alias("before"),
            left(next_gap, lit(_CONTEXT_CHARS)).alias("after"),
        )
        .distinct()
    )
    end = F.sum("advance").over(Window.partitionBy(*DOC_KEY, "rank").orderBy("number"))
    start = col("end") - length("value")
    is_base = (col("rank") < len(BASE_KINDS)) & col("is_well_formed")
    features = (
        value.alias(name)
        for name, value in (labeler_votes() | shape_features()).items()
    )
    return matches.withColumns(
        {"end": end, "is_well_formed": passes_validation()}
    ).select(
        *DOC_KEY,
        "kind",
        "rank",
        start.alias("start"),
        "end",
        is_base.alias("is_base"),
        *features,
    )


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Train on the rows of `span_candidates`. Without any, all labelers are equally reliable and their votes decide."""
    voters = list(labeler_votes())
    traits = list(shape_features())
    kinds = [kind.name for kind in KINDS]
    cells = sorted(candidates.groupBy("rank", *voters, *traits).count().collect())
    table = np.array(cells, float).reshape(-1, len(voters) + len(traits) + 2)
    votes = table[:, 1 : len(voters) + 1]
    counts = table[:, -1]
    reliabilities = estimate_reliabilities(votes, counts)
    beliefs = np.where(
        votes.any(axis=1),
        _sigmoid(votes @ _log_odds(reliabilities)),
        _UNSUPPORTED_PROBABILITY,
    )

    features = np.hstack([table[:, 1:-1], table[:, :1] == np.arange(len(kinds))])
    prior = np.append(_log_odds(reliabilities), np.zeros(len(traits) + len(kinds)))
    weights = _fit_logistic(features, beliefs, counts, prior).tolist()
    return SpanClassifier(
        reliabilities=dict(zip(voters, reliabilities.tolist())),
        weights=dict(zip(voters + traits, weights)),
        kind_weights=dict(zip(kinds, weights[-len(kinds) :])),
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each labeler is right when it votes, from rows of votes (1, -1, 0) that occur `counts` times.

    Labelers are taken to err independently and to be no worse than chance. A lone vote says nothing about its labeler.
    """
    compared = np.count_nonzero(votes, axis=1) > 1
    votes, counts = votes[compared], counts[compared]
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_ITERATIONS):
        belief = _sigmoid(votes @ _log_odds(reliabilities))
        right = (counts * belief) @ (votes > 0) + (counts * (1 - belief)) @ (votes < 0)
        reliabilities = np.clip(
            (right + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES), 0.5, 0.999
        )
    return reliabilities


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Damped Newton steps on the log loss against soft targets, with a ridge that pulls towards the `prior`."""
    weights = prior.copy()
    for _ in range(_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + _RIDGE * (
            weights - prior
        )
        curvature = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + _RIDGE * np.eye(len(prior))
        step = np.linalg.solve(curvature, gradient)
        weights -= step / max(1, np.abs(features @ step).max(initial=0))
    return weights


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
