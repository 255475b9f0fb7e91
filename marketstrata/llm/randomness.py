"""Column expressions that test whether a token is consistent with uniform sampling from its alphabet."""

import math
import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketstrata.functions.arrays import let, make_struct, total

_LETTERS_AND_DIGITS = string.ascii_uppercase + string.ascii_lowercase + string.digits
# Common key encodings, sorted by alphabet size. Each alphabet lists its symbols in value order.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _LETTERS_AND_DIGITS,
    "base64": _LETTERS_AND_DIGITS + "+/",
    "base64url": _LETTERS_AND_DIGITS + "-_",
}
_SYMBOL_CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")
# Normal tail approximation from Abramowitz and Stegun, formula 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def infer_encoding(token: Column) -> Column:
    """Return the ``name`` and ``alphabet`` of the smallest encoding that matches ``token``, or null if none does."""
    candidates = (
        F.when(
            F.btrim(token, F.lit(symbols)) == "",
            make_struct(name=F.lit(name), alphabet=F.lit(symbols)),
        )
        for name, symbols in ALPHABETS.items()
    )
    return F.coalesce(*candidates)


def _normal_upper_tail(z: Column) -> Column:
    """Approximate the probability that a standard normal variable exceeds ``z``."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    polynomial = reduce(
        lambda acc, coefficient: (acc + coefficient) * t,
        reversed(_TAIL_COEFFICIENTS),
        F.lit(0.0),
    )
    tail_probability = polynomial * F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    return F.when(z >= 0, tail_probability).otherwise(1 - tail_probability)


def _chi_squared(cells: Column) -> Column:
    """Return Pearson's chi-squared statistic for (seen, expected) ``cells`` as a Wilson-Hilferty z-score."""

    def compute_z_score(cells: Column) -> Column:
        statistic = total(
            cells,
            lambda cell: (cell["seen"] - cell["expected"]) ** 2 / cell["expected"],
        )
        dof = F.size(cells) - 1
        variance = 2 / (9 * dof)
        return (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)

    return let(F.filter(cells, lambda cell: cell["expected"] > 0), compute_z_score)


def _autocorrelation_score(values: Column) -> Column:
    """Return the lag-1 autocorrelation z-score, assuming ``values`` have mean 0 and variance 1."""
    num_pairs = F.size(values) - 1
    products = F.zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), lambda x, y: x * y
    )
    return total(products) / F.sqrt(num_pairs)


def randomness_test_scores(token: Column, alphabet: Column) -> Column:
    """Return the z-scores of four randomness tests for a token of at least two symbols.

    ``symbols`` and ``classes`` are chi-squared uniformity tests over individual symbols and over
    character classes (uppercase, lowercase, other); the latter retains power on short tokens.
    ``runs`` is a runs test around the alphabet midpoint, and is high when there are few runs.
    ``serial`` tests the lag-1 autocorrelation of the symbol values.
    """
    token_length = F.octet_length(token)
    alphabet_size = F.octet_length(alphabet)
    expected_count = token_length / alphabet_size
    symbol_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: make_struct(
            seen=token_length - F.octet_length(F.replace(token, symbol)),
            expected=expected_count,
        ),
    )
    class_counts = [
        make_struct(
            seen=F.regexp_count(token, pattern),
            expected=expected_count * F.regexp_count(alphabet, pattern),
        )
        for pattern in map(F.lit, _SYMBOL_CLASSES)
    ]
    mean = (alphabet_size + 1) / 2
    stddev = F.sqrt((alphabet_size * alphabet_size - 1) / 12)
    return let(
        F.transform(
            F.split(token, ""),
            lambda symbol: (F.instr(alphabet, symbol) - mean) / stddev,
        ),
        lambda values: F.struct(
            _chi_squared(symbol_counts).alias("symbols"),
            _chi_squared(F.array(*class_counts)).alias("classes"),
            let(
                F.transform(values, lambda value: F.signum(value)),
                _autocorrelation_score,
            ).alias("runs"),
            _autocorrelation_score(values).alias("serial"),
        ),
    )


def randomness_p_value(token: Column, alphabet: Column) -> Column:
    """Return the p-value under the null hypothesis that ``token`` is random, combining the tests with Simes' method."""

    def combine_p_values(scores: Column) -> Column:
        z_scores = F.array(
            scores["symbols"],
            scores["classes"],
            F.abs(scores["runs"]),
            F.abs(scores["serial"]),
        )
        p_values = F.zip_with(
            z_scores,
            F.lit([1, 1, 2, 2]),
            lambda z, num_tails: num_tails * _normal_upper_tail(z),
        )
        return F.array_min(
            F.transform(F.sort_array(p_values), lambda p, rank: p * 4 / (rank + 1))
        )

    return let(randomness_test_scores(token, alphabet), combine_p_values)
