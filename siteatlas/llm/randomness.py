"""Statistical tests of whether a token is uniformly random in its encoding, to tell generated keys from names.

Uses only built-in Spark functions.
"""

import math
import re
import string
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteatlas.operators.frames import with_columns_no_pushdown

# Alphabets used to encode keys, smallest first. A token's encoding is the first that contains all its characters.
ENCODING_ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64url": "-_" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
}
CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")

# P-values are rounded up into log-scale bins with this ratio, so the histogram size is bounded for any corpus.
P_VALUE_STEP = 1.02
MIN_P_VALUE = 1e-30


def with_randomness_stats(tokens: DataFrame) -> DataFrame:
    """Add the `encoding` of each `token`, its maximum entropy in `bits`, and the `p_value` of a randomness test.

    Combines four tests using Fisher's method: chi-squared tests on symbol and character class frequencies,
    a runs test on the alphabet's lower and upper halves, and a serial correlation test.
    Tokens must have at least two characters. Tokens that match no encoding are dropped.
    """
    token = F.col("token")
    alphabet = F.col("code.alphabet")
    with_encoding = with_columns_no_pushdown(
        tokens, code=_detect_encoding(token)
    ).filter(F.isnotnull("code"))
    with_values = with_columns_no_pushdown(
        with_encoding,
        values=F.transform(
            F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - 1
        ),
    )
    with_sizes = with_columns_no_pushdown(
        with_values,
        ordered=F.sort_array("values"),
        n=F.size("values"),
        k=F.length(alphabet),
    )
    values = F.col("values")
    n = F.col("n")
    k = F.col("k")
    p_values = [
        _symbol_uniformity_p_value(F.col("ordered"), n, k),
        _class_uniformity_p_value(token, F.col("code.class_shares"), n),
        _runs_p_value(values, n, k),
        _serial_correlation_p_value(values, n, k),
    ]
    scored = with_columns_no_pushdown(
        with_sizes,
        surprise=-reduce(
            add, (F.log(F.greatest(p, F.lit(MIN_P_VALUE))) for p in p_values)
        ),
    )
    neg_log_p_sum = F.col("surprise")
    combined_p = F.exp(-neg_log_p_sum) * reduce(
        add, (neg_log_p_sum**i / math.factorial(i) for i in range(len(p_values)))
    )
    return scored.select(
        *tokens.columns,
        "code.encoding",
        (n * F.log2(k)).alias("bits"),
        combined_p.alias("p_value"),
    )


def drop_non_random_tokens(
    token_stats: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Drop tokens that the Benjamini-Hochberg procedure rejects as non-random. Expects a materialized input.

    At most `false_discovery_rate` of the dropped tokens are expected to be truly random. The procedure runs
    separately for each power-of-two length bucket. Long tokens give far smaller p-values, and would
    otherwise loosen the threshold for short tokens, where the tests have the least power.
    """
    p_value_bin = F.ceil(F.log(P_VALUE_STEP, F.greatest("p_value", F.lit(MIN_P_VALUE))))
    binned = token_stats.withColumns(
        {"length_class": F.floor(F.log2(F.length("token") + 0.5)), "step": p_value_bin}
    )
    length_window = Window.partitionBy("length_class")
    cumulative_share = F.sum("count").over(length_window.orderBy("step")) / F.sum(
        "count"
    ).over(length_window)
    histogram = (
        binned.groupBy("length_class", "step")
        .count()
        .withColumn("share", cumulative_share)
    )
    significant_bins = histogram.filter(
        F.pow(F.lit(P_VALUE_STEP), "step") <= false_discovery_rate * F.col("share")
    )
    # Safe to broadcast: lengths fit in 31 bits, so there are at most 31 thresholds.
    thresholds = F.broadcast(
        significant_bins.groupBy("length_class").agg(
            F.max("step").alias("last_dismissed")
        )
    )
    with_thresholds = binned.join(thresholds, "length_class", "left")
    return with_thresholds.filter(
        "last_dismissed IS NULL OR step > last_dismissed"
    ).select(*token_stats.columns)


def _detect_encoding(token: Column) -> Column:
    def match_encoding(name: str, alphabet: str) -> Column:
        class_shares = [
            len(re.findall(pattern, alphabet)) / len(alphabet)
            for pattern in CHARACTER_CLASSES
        ]
        fields = {"encoding": name, "alphabet": alphabet, "class_shares": class_shares}
        encoding_info = F.struct(
            *(F.lit(value).alias(field) for field, value in fields.items())
        )
        return F.when(~token.rlike(f"[^{re.escape(alphabet)}]"), encoding_info)

    return F.coalesce(
        *(
            match_encoding(name, alphabet)
            for name, alphabet in ENCODING_ALPHABETS.items()
        )
    )


def _array_sum(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0)))


def _symbol_uniformity_p_value(sorted_values: Column, n: Column, k: Column) -> Column:
    # In a sorted array, a symbol's count follows from the positions of its first and last occurrences.
    def squared_count(value: Column, index: Column) -> Column:
        is_last = ~value.eqNullSafe(F.get(sorted_values, index + 1))
        return F.when(
            is_last, (index + 2 - F.array_position(sorted_values, value)) ** 2
        )

    return _chi_squared_tail(
        _array_sum(F.transform(sorted_values, squared_count)) * k / n - n, k - 1
    )


def _class_uniformity_p_value(token: Column, class_shares: Column, n: Column) -> Column:
    """Run a chi-squared test on character class counts, which works even for short tokens where few symbols repeat."""
    terms = (
        F.try_divide(
            (F.regexp_count(token, F.lit(pattern)) - n * class_shares[index]) ** 2,
            n * class_shares[index],
        )
        for index, pattern in enumerate(CHARACTER_CLASSES)
    )
    return _chi_squared_tail(
        _array_sum(F.array(*terms)), F.size(F.array_remove(class_shares, 0.0)) - 1
    )


def _runs_p_value(values: Column, n: Column, k: Column) -> Column:
    transitions = F.transform(
        values,
        lambda value, i: ((value * 2 < k) != (F.get(values, i - 1) * 2 < k)).cast(
            "int"
        ),
    )
    return 2 * _normal_tail(
        F.abs(2 * _array_sum(transitions) - (n - 1)) / F.sqrt(n - 1)
    )


def _serial_correlation_p_value(values: Column, n: Column, k: Column) -> Column:
    mean, variance = (k - 1) / 2, (k * k - 1) / 12
    products = F.transform(
        values, lambda value, i: (value - mean) * (F.get(values, i - 1) - mean)
    )
    return 2 * _normal_tail(F.abs(_array_sum(products)) / variance / F.sqrt(n - 1))


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper-tail probability with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper-tail probability with the formula of Börjesson and Sundberg."""

    def upper_tail(z: Column) -> Column:
        tail_prob = (
            F.exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return F.transform(F.array(z_score), upper_tail)[0]
