"""Fixed-size, mergeable sketches for approximate distinct counts and quantiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^13 registers: a standard error of 1.15% in 8 KB.
_HLL_LG_CONFIG_K = 13

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def distinct_sketch(column: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch of its distinct values."""
    return F.hll_sketch_agg(column, _HLL_LG_CONFIG_K)


def quantile_estimates(column: str, **quantiles: float) -> Column:
    """Aggregate a column into a struct of approximate quantiles, with one field per keyword argument."""
    probabilities_sql = ", ".join(
        f"{probability}D" for probability in quantiles.values()
    )
    estimates = f"percentile_approx({column}, array({probabilities_sql}), {_PERCENTILE_ACCURACY})"
    return F.expr(
        "struct({})".format(
            ", ".join(f"{estimates}[{i}] AS {name}" for i, name in enumerate(quantiles))
        )
    )
