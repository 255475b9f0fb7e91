"""Ordinary least squares with two regressors, computed in a single aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.statistics import has_variation

# Regressors whose squared correlation is this close to 1 are collinear up to floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_two_predictor_ols(
    df: DataFrame, target_col: str, predictor_a: str, predictor_b: str
) -> DataFrame:
    """Return one row per ``term`` with its coefficient, its classical standard error and the fit's R-squared.

    The normal equations are solved on centred moments, which Spark accumulates stably. Estimates
    are null when the solution is not unique; a library solver would return an arbitrary one instead.
    """
    variables = {
        "y": F.col(target_col),
        "a": F.col(predictor_a),
        "b": F.col(predictor_b),
    }
    moments = df.agg(
        F.count("*").alias("observations"),
        (has_variation(variables["a"]) & has_variation(variables["b"])).alias(
            "regressors_vary"
        ),
        has_variation(variables["y"]).alias("target_varies"),
        *(F.avg(column).alias(f"mean_{name}") for name, column in variables.items()),
        *(
            F.covar_pop(variables[left], variables[right]).alias(left + right)
            for left, right in ("aa", "ab", "bb", "ay", "by", "yy")
        ),
    )
    aa, ab, bb, ay, by, yy = map(F.col, ("aa", "ab", "bb", "ay", "by", "yy"))
    mean_a, mean_b, slope_a, slope_b = map(
        F.col, ("mean_a", "mean_b", "slope_a", "slope_b")
    )
    determinant = F.col("determinant")
    mse = F.col("unexplained")
    is_full_rank = F.col("regressors_vary") & (
        ab * ab < (1 - _COLLINEARITY_TOLERANCE) * aa * bb
    )
    solution = (
        moments.withColumn("determinant", F.when(is_full_rank, aa * bb - ab * ab))
        .withColumns(
            {
                "slope_a": (bb * ay - ab * by) / determinant,
                "slope_b": (aa * by - ab * ay) / determinant,
            }
        )
        .withColumn("unexplained", F.abs(yy - slope_a * ay - slope_b * by))
    )

    # Each term's coefficient, and its entry on the diagonal of the inverse moment matrix.
    terms = {
        "intercept": (
            F.col("mean_y") - slope_a * mean_a - slope_b * mean_b,
            1
            + (mean_a * mean_a * bb - 2 * mean_a * mean_b * ab + mean_b * mean_b * aa)
            / determinant,
        ),
        predictor_a: (slope_a, bb / determinant),
        predictor_b: (slope_b, aa / determinant),
    }
    variance_scale = F.try_divide(mse, F.col("observations") - len(terms))
    estimates = [
        F.struct(
            F.lit(term).alias("term"),
            coefficient.alias("coefficient"),
            F.sqrt(variance_scale * inverse_diag).alias("std_error"),
        )
        for term, (coefficient, inverse_diag) in terms.items()
    ]
    r_squared = F.when(F.col("target_varies"), 1 - F.try_divide(mse, yy))
    return solution.select(
        F.inline(F.array(*estimates)), "observations", r_squared.alias("r_squared")
    )
