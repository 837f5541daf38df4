"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes two full copies of every document, plus a sample for the
remainder. Each document gets an inclusion probability `p` and a uniform random number `u`, and is ranked by the
ratio of `u / (1 - u)` to `p / (1 - p)`. The sample is a prefix of that ranking. Its size is fixed in words, so a
source misses its target by at most half a document, which independent sampling cannot guarantee.

Uses only built-in Spark functions, and ranking a large source is distributed across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.constants import map_values
from siteatlas.functions.names import column
from siteatlas.llm.documents import (
    to_result_df,
    deterministic_uniform,
    word_count,
    to_working_df,
)
from siteatlas.operators.frames import with_columns_no_pushdown
from siteatlas.operators.joins import lookup
from siteatlas.operators.ranking import with_row_index
from siteatlas.storage.scratch import materialize, materialize_with_count

# Word count at which the default preference is 0.5. Very short documents get a preference near 0.
HALF_PREFERENCE_WORDS = 100

# A mapping of source to weight, or weights assigned round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    source: str = "source",
    budget_share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's copy count. Adds `size` in words, `source_size`, the source's `target` and `copies`.

    The budget, `budget_share` of all words, is split across sources by weight. Each target is capped at
    `max_copies` times the source's size, and the excess is redistributed. A higher `preference` (0 to 1) makes a
    document more likely to be sampled within its source; null counts as 0. The plan is deterministic for the same
    rows and seed.

    Null sources are treated as one source. A source with no words or no weight has target 0 and contributes
    nothing. Null text has size 0. Duplicate rows are all counted, and are sampled together.
    """
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("There must be weights, and none may be negative")
    extra_cols = {} if preference is None else {"preference": preference.cast("double")}
    # The prefix makes the join key null-safe and sorts nulls last.
    source_key = F.coalesce(
        F.concat(F.lit("0"), column(source).cast("string")), F.lit("1")
    )
    working_df = to_working_df(docs, source=source_key, **extra_cols)

    units, n_units = materialize_with_count(_build_sampling_units(working_df))
    source_targets = _compute_source_targets(units, weights, budget_share, max_copies)
    ranked = materialize(
        _with_sampling_rank(lookup(units, source_targets, "source", "inner"), seed)
    )
    with_offsets = with_row_index(
        ranked,
        ["source", "rank", "row_key"],
        "words_before",
        weight="words",
        n_rows=n_units,
    )

    remaining_words = F.col("target") - F.col("whole_copies") * F.col("source_size")
    is_sampled = (
        F.col("words_before") - F.col("source_start") + F.col("words") / 2
        < remaining_words
    )
    output_cols = ("size", "source_size", "target", "copies")
    plan = with_offsets.withColumn(
        "copies", F.col("whole_copies") + is_sampled.cast("int")
    ).select("row_key", *output_cols)
    return to_result_df(lookup(working_df, plan, "row_key"), docs, *output_cols)


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as `plan_mix` specifies for the same options."""
    source = options.pop("source", "source")
    preference = options.pop("preference", None)
    extra_cols = {} if preference is None else {"preference": preference}
    working_df = to_working_df(docs, source=column(source), **extra_cols)
    plan = plan_mix(
        working_df,
        weights,
        preference=F.col("preference") if extra_cols else None,
        **options,
    )
    return to_result_df(
        plan.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))),
        docs,
    )


def _build_sampling_units(working_df: DataFrame) -> DataFrame:
    """Return one sampling unit per distinct row, without its text. `words` is summed over duplicate rows."""
    size = F.col("size")
    preference = size / (size + HALF_PREFERENCE_WORDS)
    if "preference" in working_df.columns:
        preference = F.least(
            F.greatest(F.nanvl("preference", F.lit(0.0)), F.lit(0.0)), F.lit(1.0)
        )
    with_sizes = with_columns_no_pushdown(
        working_df, size=word_count("text")
    ).withColumn("preference", preference)
    return with_sizes.groupBy("row_key", "source", "size", "preference").agg(
        F.sum("size").alias("words")
    )


def _compute_source_targets(
    units: DataFrame, weights: Weights, budget_share: float, max_copies: int
) -> DataFrame:
    mean_preference = F.try_divide(
        F.sum(F.col("words") * F.col("preference")), F.sum("words")
    )
    sources, n_sources = materialize_with_count(
        units.groupBy("source").agg(
            F.sum("words").alias("source_size"),
            mean_preference.alias("mean_preference"),
        )
    )
    indexed = with_row_index(sources, "source", "number", n_rows=n_sources)
    with_offsets = with_row_index(
        indexed, "source", "source_start", weight="source_size", n_rows=n_sources
    )
    weighted = materialize(with_offsets.withColumn("weight", _source_weight(weights)))
    cap = F.col("source_size") * float(max_copies)
    words_per_weight = _solve_words_per_weight(weighted, cap, budget_share)
    return weighted.withColumn(
        "target", F.least(cap, words_per_weight * F.col("weight"))
    ).drop("number", "weight")


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        weights_by_key = {
            "1" if name is None else f"0{name}": float(weight)
            for name, weight in weights.items()
        }
        return F.coalesce(map_values(F.col("source"), weights_by_key), F.lit(0.0))
    return F.array(*(F.lit(float(weight)) for weight in weights))[
        F.col("number") % len(weights)
    ]


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, budget_share: float
) -> float:
    """Return the words per unit of weight, redistributing excess budget until no more sources reach their cap."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * F.col("weight")
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        remaining_per_weight = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, F.col("weight")))
        )
        next_words_per_weight, n_capped = sources.agg(
            remaining_per_weight, F.count_if(is_capped)
        ).first()
        if next_words_per_weight is None or n_capped <= prev_n_capped:
            return words_per_weight
        words_per_weight = next_words_per_weight
        prev_n_capped = n_capped


def _with_sampling_rank(units: DataFrame, seed: int) -> DataFrame:
    """Add the guaranteed `whole_copies` and the Pareto `rank` used to sample one extra copy."""
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    fraction = rate - F.floor(rate)
    # Centring on the source's mean keeps probabilities in [0, 1] and the expected word count exactly on target.
    inclusion_prob = fraction + F.least(fraction, 1 - fraction) * (
        F.col("preference") - F.col("mean_preference")
    )
    uniform = deterministic_uniform(seed, "row_key")
    odds_ratio = F.try_divide(
        uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob
    )
    new_cols = {
        "whole_copies": F.floor(rate).cast("int"),
        "rank": F.coalesce(odds_ratio, F.lit(float("inf"))),
    }
    return units.withColumns(new_cols).drop("preference", "mean_preference")
