"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), finds a factor for every
source, language and topic by scaling each in turn until its expected token count meets its target.
A document's sampling probability is the product of its three factors, capped at 1.

Sources, such as web hosts, can have high cardinality, so their factors stay in Spark. Languages and
topics are low-cardinality labels, and only totals per (language, topic) pair are collected.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from tillworks.functions.columns import sum_or_zero, bind_once
from tillworks.functions.draws import uniform_fraction
from tillworks.llm.corpus import null_to_empty, split_words
from tillworks.operators.joins import join_lookup
from tillworks.scratch import materialize_as_parquet

Weights = Mapping[str, float]

_LABEL_COLUMNS = ("lang", "topic")


@dataclass(frozen=True)
class Mixture:
    """Fitted factors: a DataFrame of `source` and `factor`, plus the language and topic factors.

    `settled` is False if raking hit `max_sweeps` without converging; only source targets then hold.
    """

    source_factors: DataFrame
    label_factors: Mapping[str, Weights]
    settled: bool


def add_token_counts_and_topics(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add or replace `n_tokens` and `topic` with heuristics, for a corpus without real values.

    The word count approximates the token count. Long words are hashed into `n_topics` buckets, and
    a text's topic is its most frequent bucket, with ties going to the first. Texts with a similar
    vocabulary therefore tend to share a topic, but the topics have no meaningful names.
    """

    def most_frequent_bucket(buckets: Column) -> Column:
        other_counts = [size(array_remove(buckets, topic)) for topic in range(n_topics)]
        return bind_once(
            array(*other_counts),
            lambda counts: array_position(counts, array_min(counts)),
        )

    long_words = regexp_extract_all(null_to_empty("text"), lit(r"\p{L}{7,}+"), 0)
    buckets = transform(
        long_words, lambda word: pmod(F.hash(lower(word)), lit(n_topics))
    )
    topic = concat(
        lit("topic"), bind_once(buckets, most_frequent_bucket).cast("string")
    )
    return docs.withColumns(
        {"n_tokens": size(split_words("text")).cast("long"), "topic": topic}
    )


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Weights] | None = None,
    token_share: float = 0.5,
    exponent: float = 0.7,
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
) -> Mixture:
    """Fit sampling factors by raking `n_tokens` to marginals for `source`, `lang` and `topic`.

    The target sample size is `token_share` of all tokens. `targets` gives relative weights by value
    for any of the three columns; omitted values get zero weight. A column without targets is
    smoothed: each value's weight is its token count to the power `exponent`. Null values are
    treated as "", and null token counts as 0. Sampling is without replacement, so a value with too
    few tokens is included in full.

    Raking stops once an iteration changes the expected token counts by less than `tolerance` of
    their total. This also happens with conflicting targets, where source targets take precedence.
    """
    targets = targets or {}
    sources = _aggregate_source_cells(
        docs, targets.get("source"), token_share, exponent
    )
    factors: dict[str, dict[str, float]] = {label: {} for label in _LABEL_COLUMNS}
    previous: dict[tuple, float] = {}
    converged = False
    for _ in range(max_sweeps):
        available, expected = _sum_tokens_by_labels(sources, factors)
        delta = sum(
            abs(tokens - previous.get(cell, 0)) for cell, tokens in expected.items()
        )
        if converged := delta <= tolerance * sum(expected.values()):
            break
        previous = expected
        factors = _rake_labels(factors, available, expected, targets, exponent)
    source_factors = sources.select(
        "source", _solve_source_factor(factors).alias("factor")
    )
    return Mixture(materialize_as_parquet(source_factors), factors, converged)


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add or replace each row's calibrated sampling `probability` and its `selected` flag.

    The random draw depends only on `seed` and `doc_id`, so it is stable across retries and
    duplicate rows. A source that had no tokens when the mixture was fitted has probability 0.
    """
    keyed = docs.drop("probability", "selected").select(
        "doc_id",
        *map(_string_or_empty, ("source", *_LABEL_COLUMNS)),
        struct("*").alias("document"),
    )
    joined = join_lookup(keyed, mixture.source_factors, ["source"], ["doc_id"], "left")
    label_factor = _label_factor(struct(*_LABEL_COLUMNS), mixture.label_factors)
    probability = least(coalesce("factor", lit(0.0)) * label_factor, lit(1.0))
    selected = uniform_fraction(lit(seed), "doc_id") < probability
    return joined.select(
        "document.*", probability.alias("probability"), selected.alias("selected")
    )


def compute_mixture_marginals(sampled_docs: DataFrame) -> DataFrame:
    """Sum `available`, `expected` and `selected` tokens to check `sample_mixture` against targets.

    Returns one row for each `value` of each `marginal`: source, language and topic. Null values are
    treated as "", and null token counts as 0.
    """
    marginal_values = (
        struct(lit(name).alias("marginal"), _string_or_empty(name).alias("value"))
        for name in ("source", *_LABEL_COLUMNS)
    )
    tokens = col("n_tokens")
    return (
        sampled_docs.select(
            inline(array(*marginal_values)), tokens, "probability", "selected"
        )
        .groupBy("marginal", "value")
        .agg(
            sum_or_zero(tokens).alias("available"),
            sum_or_zero(tokens * col("probability")).alias("expected"),
            sum_or_zero(when(col("selected"), tokens)).alias("selected"),
        )
    )


def _string_or_empty(column: str) -> Column:
    return null_to_empty(col(column).cast("string")).alias(column)


def _lookup_weight(weights: Weights, key: Column, default: float) -> Column:
    if not weights:
        return lit(default)
    weight_map = map_from_arrays(
        lit(list(weights)), lit(list(map(float, weights.values())))
    )
    return coalesce(try_element_at(weight_map, key), lit(default))


def _label_factor(cell: Column, factors: Mapping[str, Weights]) -> Column:
    lang_factor, topic_factor = (
        _lookup_weight(factors[label], cell[label], 1.0) for label in _LABEL_COLUMNS
    )
    return lang_factor * topic_factor


def _aggregate_source_cells(
    docs: DataFrame, weights: Weights | None, token_share: float, exponent: float
) -> DataFrame:
    """Return each `source` with its token `target` and `cells` (tokens per language and topic)."""
    cells = docs.groupBy(*map(_string_or_empty, ("source", *_LABEL_COLUMNS))).agg(
        F.sum("n_tokens").alias("tokens")
    )
    sources = materialize_as_parquet(
        cells.filter("tokens > 0")
        .groupBy("source")
        .agg(
            sort_array(collect_list(struct(*_LABEL_COLUMNS, "tokens"))).alias("cells"),
            F.sum("tokens").alias("available"),
        )
    )
    smoothed_weight = F.pow("available", exponent)
    weight = (
        smoothed_weight
        if weights is None
        else _lookup_weight(weights, col("source"), 0.0)
    )
    (scale,) = sources.agg(
        try_divide(F.sum("available") * token_share, F.sum(weight))
    ).first()
    return sources.withColumn("target", weight * (scale or 0.0))


def _solve_source_factor(label_factors: Mapping[str, Weights]) -> Column:
    """Solve for the factor at which a source meets its target, given the label factors.

    Cells saturate at probability 1 in descending order of label factor. Capping the first k cells
    at 1 and scaling the rest overestimates the token count unless k is correct, so the exact factor
    is the maximum of the candidate factors over all k.
    """

    def with_label_factor(cell: Column) -> Column:
        label_factor = _label_factor(cell, label_factors)
        return struct(label_factor.alias("labels"), cell["tokens"].alias("tokens"))

    def make_state(capped: Column, scalable: Column, factor: Column) -> Column:
        return struct(
            capped.alias("held"), scalable.alias("scalable"), factor.alias("factor")
        )

    def uncap_cell(acc: Column, cell: Column) -> Column:
        capped = acc["held"] - cell["tokens"]
        scalable = acc["scalable"] + cell["tokens"] * cell["labels"]
        factor = greatest(acc["factor"], try_divide(col("target") - capped, scalable))
        return make_state(capped, scalable, factor)

    all_capped = make_state(col("available"), lit(0.0), lit(0.0))
    return aggregate(
        sort_array(transform("cells", with_label_factor)), all_capped, uncap_cell
    )["factor"]


def _sum_tokens_by_labels(
    sources: DataFrame, factors: Mapping[str, Weights]
) -> tuple[dict, dict]:
    """Rake the sources and return available and expected token counts per language and topic."""
    raked = sources.select("cells", _solve_source_factor(factors).alias("factor"))
    cells = raked.select("factor", inline("cells"))
    probability = least(
        col("factor") * _label_factor(struct(*_LABEL_COLUMNS), factors), lit(1.0)
    )
    totals = cells.groupBy(*_LABEL_COLUMNS).agg(
        F.sum("tokens"), F.sum(col("tokens") * probability)
    )
    rows = sorted(totals.collect())
    return {row[:2]: row[2] for row in rows}, {row[:2]: row[3] for row in rows}


def _rake_labels(
    factors: Mapping[str, Weights],
    available: dict[tuple, float],
    expected: dict[tuple, float],
    targets: Mapping[str, Weights],
    exponent: float,
) -> dict[str, dict[str, float]]:
    """Return the updated factors after scaling languages, then topics, to their targets."""
    total = sum(expected.values())
    new_factors = {}
    for axis, label in enumerate(_LABEL_COLUMNS):
        caps, current = _compute_marginal(available, axis), _compute_marginal(
            expected, axis
        )
        weights = targets.get(label, {value: n**exponent for value, n in caps.items()})
        target_tokens = _allocate_with_caps(total, weights, caps)
        ratios = {
            value: target_tokens[value] / n if n else 0.0
            for value, n in current.items()
        }
        new_factors[label] = {
            value: factors[label].get(value, 1) * r for value, r in ratios.items()
        }
        expected = {cell: n * ratios[cell[axis]] for cell, n in expected.items()}
    return new_factors


def _compute_marginal(cells: dict[tuple, float], axis: int) -> Counter:
    totals: Counter = Counter()
    for cell, tokens in cells.items():
        totals[cell[axis]] += tokens
    return totals


def _allocate_with_caps(
    total: float, weights: Weights, caps: Weights
) -> dict[str, float]:
    """Allocate `total` by weight, redistributing any excess over a value's cap to the others."""
    allocations = dict.fromkeys(caps, 0.0)
    eligible = [value for value in caps if weights.get(value, 0) > 0]
    remaining_weight = sum(weights[value] for value in eligible)
    for value in sorted(eligible, key=lambda value: caps[value] / weights[value]):
        allocations[value] = min(caps[value], total * weights[value] / remaining_weight)
        total -= allocations[value]
        remaining_weight -= weights[value]
    return allocations
