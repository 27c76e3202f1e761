"""The analyses of `shelflens.plans.models` in DuckDB SQL, written for plainness rather than for scale."""

from shelflens.plans.exploration_sql import KEPT_LISTINGS, cutoff
from shelflens.plans.market_sql import MARKET_CONCENTRATION

COMPLETE_LISTINGS = "(SELECT * FROM listing_archive WHERE price + rating_value + review_count_value IS NOT NULL)"

REGRESSION_SAMPLE = f"""
SELECT listing_id, category, price, rating_value, review_count_value
FROM {COMPLETE_LISTINGS}
WHERE price <= {cutoff("price", 0.99, COMPLETE_LISTINGS)}
  AND review_count_value <= {cutoff("review_count_value", 0.99, COMPLETE_LISTINGS)}
"""


def _regression_sql(by: str) -> str:
    """Return a subquery that fits a linear regression on price for each ``by`` group.

    The p-value uses the finite series for Student's t in Abramowitz and Stegun, section 26.7.
    """
    return f"""(
    WITH points AS (
        SELECT category, price AS x, unnest(['reviews', 'rating']) AS target,
               unnest([review_count_value, rating_value]) AS y
        FROM ({REGRESSION_SAMPLE})
    ), fits AS (
        SELECT {by}, count(*) AS n, min(x) AS low, max(x) AS high, avg(x) AS mean_x, regr_sxx(y, x) AS sxx,
               CASE WHEN low = high THEN NULL WHEN min(y) = max(y) THEN 0 ELSE regr_slope(y, x) END AS slope,
               avg(y) - slope * mean_x AS intercept,
               CASE WHEN low < high AND min(y) < max(y) THEN corr(y, x) END AS r,
               CASE WHEN n > 2 AND low < high
                    THEN greatest(regr_syy(y, x) - slope * slope * sxx, 0) / (n - 2) END AS residual_variance
        FROM points GROUP BY {by}
    ), tested AS (
        SELECT *, CASE
            WHEN r IS NULL OR n < 3 THEN NULL
            WHEN abs(r) >= 1 THEN 0
            WHEN n % 2 = 0 THEN 1 - abs(r) * list_sum(
                [exp(lgamma(i + 0.5) - lgamma(i + 1) - lgamma(0.5)) * pow(1 - r * r, i) FOR i IN range(n // 2 - 1)])
            ELSE 1 - 2 / pi() * (asin(abs(r)) + abs(r) * sqrt(1 - r * r) * coalesce(list_sum(
                [exp(lgamma(i + 1) + lgamma(1.5) - lgamma(i + 1.5)) * pow(1 - r * r, i) FOR i IN range((n - 3) // 2)]
            ), 0)) END AS p
        FROM fits
    )
    SELECT * REPLACE (CASE WHEN p < 1e-12 THEN 0 ELSE p END AS p) FROM tested
)"""


PRICE_ELASTICITY = f"""
SELECT target, coalesce(n, 0) AS sample_size, r AS correlation, r * r AS r_squared, slope, intercept,
       sqrt(residual_variance / sxx) AS slope_std_error, p AS p_value
FROM (SELECT unnest(['reviews', 'rating']) AS target) LEFT JOIN {_regression_sql("target")} USING (target)
"""

PRICE_ELASTICITY_BY_CATEGORY = f"""
WITH lines AS {_regression_sql("category, target")}
SELECT category, a.n AS sample_size,
       a.r AS price_review_correlation, a.r * a.r AS price_review_r_squared, a.p AS price_review_p_value,
       a.slope AS price_review_slope,
       b.r AS price_rating_correlation, b.r * b.r AS price_rating_r_squared, b.p AS price_rating_p_value,
       b.slope AS price_rating_slope
FROM lines a JOIN lines b USING (category)
WHERE a.target = 'reviews' AND b.target = 'rating' AND a.n >= 10
"""

REGRESSION_LINE = f"""
SELECT target, point_index, low + (high - low) * point_index / 99 AS price, intercept + slope * price AS fitted,
       sqrt(residual_variance * (1 / n + pow(price - mean_x, 2) / sxx)) AS fit_std_error,
       fitted - 1.96 * fit_std_error AS band_low, fitted + 1.96 * fit_std_error AS band_high
FROM (SELECT *, unnest(range(100))::INT AS point_index FROM {_regression_sql("target")} WHERE n >= 3 AND low < high)
"""

TOP_CATEGORIES = f"""
WITH metrics AS (
    SELECT category, 'price_review_correlation' AS ranking, price_review_correlation AS metric_value
    FROM ({PRICE_ELASTICITY_BY_CATEGORY})
    UNION ALL
    SELECT category, unnest(['hhi', 'price_cv']), unnest([hhi, price_cv]) FROM ({MARKET_CONCENTRATION})
)
SELECT ranking,
       row_number() OVER (PARTITION BY ranking ORDER BY round(abs(metric_value), 6) DESC NULLS LAST, category)::INT
           AS place,
       category, metric_value
FROM metrics
QUALIFY place <= 10
"""

STANDARDIZE_PRICES = f"""
SELECT listing_id, price, coalesce((price - price_mean) / nullif(price_std, 0), 0) AS z_score, price_mean, price_std
FROM (SELECT *, avg(price) OVER () AS price_mean, stddev_pop(price) OVER () AS price_std FROM {KEPT_LISTINGS})
"""
