"""Statistical aggregates. Where zero variance makes a result undefined, they return null, not an error or noise."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketstrata.functions.arrays import let, total


def has_variation(value: Column) -> Column:
    """Check whether a group has at least two distinct values. A computed variance is rarely exactly zero."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column, min_pairs: int = 3) -> Column:
    """Compute the Pearson correlation over the rows where both values are non-null."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    is_defined = (F.count(x) >= min_pairs) & has_variation(x) & has_variation(y)
    return F.when(
        is_defined, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def array_correlation(xs: Column, ys: Column, min_pairs: int = 3) -> Column:
    """Compute the Pearson correlation of two equal-length arrays without nulls."""

    def subtract_mean(values: Column) -> Column:
        return let(
            total(values) / F.size(values),
            lambda mean: F.transform(values, lambda value: value - mean),
        )

    def cosine_similarity(pairs: Column) -> Column:
        def dot_product(left_field: str, right_field: str) -> Column:
            return total(pairs, lambda pair: pair[left_field] * pair[right_field])

        return F.try_divide(
            dot_product("x", "y"), F.sqrt(dot_product("x", "x") * dot_product("y", "y"))
        )

    is_defined = (
        (F.size(xs) >= min_pairs)
        & (F.array_min(xs) < F.array_max(xs))
        & (F.array_min(ys) < F.array_max(ys))
    )
    return F.when(
        is_defined,
        let(
            F.arrays_zip(subtract_mean(xs).alias("x"), subtract_mean(ys).alias("y")),
            cosine_similarity,
        ),
    )


def slope(y: Column, x: Column) -> Column:
    """Compute the least-squares slope of ``y`` on ``x``. Both must be non-null."""
    return F.when(has_variation(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))


def quantiles(value: Column, probabilities: Mapping[str, float]) -> list[Column]:
    """Approximate named quantiles from one mergeable sketch. Each is an observed value, within 0.1% rank error."""
    sketch = F.percentile_approx(value, list(probabilities.values()), accuracy=1_000)
    return [sketch[index].alias(name) for index, name in enumerate(probabilities)]


def quantile_of_sorted(values: Column, probability: float) -> Column:
    """Return an exact quantile of a sorted array using midpoint interpolation, or null if the array is empty."""
    index = (F.size(values) - 1) * probability
    return (
        F.get(values, F.floor(index).cast("int"))
        + F.get(values, F.ceil(index).cast("int"))
    ) / 2
