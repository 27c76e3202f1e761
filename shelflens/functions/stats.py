"""Statistical column expressions. Undefined statistics return null rather than NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflens.functions.text import ColumnOrName, column

# Differences below this threshold are treated as floating-point error.
TOLERANCE = 1e-9


def total(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or 0 if there are no values. Overflow gives null instead of failing the job."""
    return F.when(F.count(value) == 0, 0).otherwise(F.try_sum(value))


def sample_std(value: ColumnOrName) -> Column:
    """Aggregate function: return the sample standard deviation, exactly 0 for two or more identical values."""
    return F.when((F.count(value) > 1) & (F.min(value) == F.max(value)), 0.0).otherwise(
        F.stddev_samp(value)
    )


def weighted_moments(
    value_col: str, weight_col: str, origin: str
) -> tuple[Column, Column]:
    """Aggregate function: return the frequency-weighted mean and sample standard deviation.

    Values are centered on ``origin``, the group's median or mean, to avoid catastrophic cancellation.
    """
    deviation = F.col(value_col) - F.col(origin)
    weight = F.when(F.isnotnull(value_col), F.col(weight_col))
    n = F.sum(weight)
    deviation_sum = F.sum(weight * deviation)
    square_sum = F.sum(weight * deviation * deviation)
    return F.max(origin) + deviation_sum / n, F.sqrt(
        F.try_divide(F.abs(square_sum - deviation_sum * deviation_sum / n), n - 1)
    )


def hhi(weight: ColumnOrName) -> Column:
    """Aggregate function: return the Herfindahl-Hirschman index of the weights' shares (10,000 for a monopoly)."""
    weight = column(weight).cast("double")
    return hhi_from_sums(F.sum(weight), F.sum(weight * weight))


def hhi_from_sums(weight_sum: Column, square_sum: Column) -> Column:
    """Compute the Herfindahl-Hirschman index from the sum of the weights and the sum of their squares."""
    return 10_000 * F.try_divide(square_sum.cast("double"), F.pow(weight_sum, 2))


def zero_below(value: Column, threshold: float) -> Column:
    """Replace the value with 0 if its absolute value is below ``threshold``."""
    return F.when(F.abs(value) < threshold, 0.0).otherwise(value)


def grid_index(num_points: int) -> Column:
    """Generator function: emit one row for each index from 0 to ``num_points - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))


def grid_value(
    low: ColumnOrName, high: ColumnOrName, index: ColumnOrName, num_steps: int
) -> Column:
    """Return point ``index`` on a grid of ``num_steps`` equal steps from ``low``. The last point is exactly ``high``."""
    low = column(low)
    high = column(high)
    index = column(index)
    return F.when(index == num_steps, high).otherwise(
        low + index * ((high - low) / num_steps)
    )


def correlation_p_value(r: ColumnOrName, n: ColumnOrName) -> Column:
    """Return the two-sided Student's t-test p-value for a correlation ``r`` over ``n`` pairs.

    Computed as the regularized incomplete beta function I(1 - r^2; (n - 2) / 2, 1 / 2), using the Commons Math
    library that ships with Spark. The call uses reflection, so apply it only to aggregated rows.
    """
    r, n = column(r), column(n)
    beta = F.java_method(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        (1 - r) * (1 + r),
        (n - 2) / 2,
        F.lit(0.5),
    )
    return F.when((n > 2) & (F.abs(r) >= 1), 0.0).when(
        (n > 2) & r.isNotNull(), beta.cast("double")
    )
