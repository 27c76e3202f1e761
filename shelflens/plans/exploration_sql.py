"""The analyses of `shelflens.plans.exploration` in DuckDB SQL, written for plainness rather than for scale."""


def cutoff(column: str, quantile: float, table: str = "listing_archive") -> str:
    """Return a scalar subquery for the interpolated quantile of a column."""
    return f"(SELECT quantile_cont({column}::DOUBLE, {quantile}) FROM {table})"


def _summary_stats_sql(column: str, more: str = "") -> str:
    return f"""
SELECT stat_scope, group_name, avg(v) AS mean, median(v) AS median, min(v) AS min, max(v) AS max,
       stddev_samp(v) AS std {more}
FROM (SELECT *, {column}::DOUBLE AS v FROM {SCOPED_LISTINGS})
GROUP BY ALL
"""


SCOPED_LISTINGS = """(
    SELECT *, unnest(['overall', 'by_category', 'by_data_source']) AS stat_scope,
           unnest(['all', category, data_source]) AS group_name
    FROM listing_archive
)"""
KEPT_LISTINGS = (
    f"(SELECT * FROM listing_archive WHERE price <= {cutoff('price', 0.99)})"
)
CHARTED_VALUES = f"""(
    SELECT 'price' AS measure, price AS v, 50 AS bins FROM {KEPT_LISTINGS}
    UNION ALL
    SELECT 'rating', rating_value, 20 FROM listing_archive WHERE rating_value IS NOT NULL
    UNION ALL
    SELECT 'reviews', review_count_value, 50 FROM listing_archive
    WHERE review_count_value <= {cutoff("review_count_value", 0.95)}
)"""

DATASET_SUMMARY = """
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY list_position(['bestsellers', 'trends', 'new_releases'], data_source),
                                          category_pos, list_pos, listing_id) AS seq
    FROM listing_archive
), marked AS (
    SELECT *, seq = min(seq) OVER (PARTITION BY run_id, category) AS is_first FROM ordered
)
SELECT run_id, count(*) AS total_products, count(DISTINCT clean_product_id) AS unique_products,
       count(*) FILTER (data_source = 'bestsellers') AS bestsellers_count,
       count(*) FILTER (data_source = 'trends') AS trends_count,
       count(*) FILTER (data_source = 'new_releases') AS new_releases_count,
       list(category ORDER BY seq) FILTER (is_first) AS categories, max(processed_at) AS processed_at
FROM marked
GROUP BY run_id
"""

CATEGORY_SOURCE_MATRIX = """
SELECT category, count(*) FILTER (data_source = 'bestsellers') AS bestsellers,
       count(*) FILTER (data_source = 'trends') AS trends,
       count(*) FILTER (data_source = 'new_releases') AS new_releases,
       count(*) AS listing_count, 100 * count(*) / sum(count(*)) OVER () AS share_percent
FROM listing_archive
GROUP BY category
"""

PRICE_STATISTICS = _summary_stats_sql("price")
RATING_STATISTICS = _summary_stats_sql("rating_value")
REVIEW_STATISTICS = _summary_stats_sql(
    "review_count_value", ", coalesce(sum(v), 0) AS sum"
)

RANKED_CATEGORY_MEANS = """
SELECT measure, category,
       row_number() OVER (PARTITION BY measure ORDER BY round(avg(v), 6) DESC NULLS LAST, category)::INT AS place,
       count(v) AS value_count, avg(v) AS mean_value
FROM (SELECT category, unnest(['rating', 'reviews']) AS measure, unnest([rating_value, review_count_value]) AS v
      FROM listing_archive)
GROUP BY measure, category
"""

TOP_PRODUCTS = """
WITH scored AS (
    SELECT *, unnest(['by_reviews', 'by_rating', 'by_price']) AS ranking,
           unnest([review_count_value, rating_value, price]) AS score
    FROM listing_archive
)
SELECT ranking,
       row_number() OVER (PARTITION BY ranking
                          ORDER BY score DESC NULLS LAST, clean_product_id, data_source, category, listing_id
       )::INT AS place,
       listing_id, product_name, category, price, rating_value, review_count_value, data_source, clean_product_id
FROM scored
WHERE ranking <> 'by_rating' OR review_count_value >= 100
QUALIFY place <= 20
"""

PRIME_COUNTS = """
    count(*) FILTER (is_prime) AS prime_count, count(*) FILTER (is_prime IS NOT TRUE) AS non_prime_count,
    count(*) FILTER (is_prime) / count(*) AS prime_share"""
PRIME_MEDIANS = """
    median(price) FILTER (is_prime) AS prime_median_price,
    median(price) FILTER (is_prime IS NOT TRUE) AS non_prime_median_price"""

PRIME_SHARE = f"""
SELECT stat_scope, group_name, {PRIME_COUNTS} FROM {SCOPED_LISTINGS} WHERE stat_scope <> 'by_data_source' GROUP BY ALL
"""

PRIME_PRICE_COMPARISON = f"""
SELECT avg(price) FILTER (is_prime) AS prime_avg_price,
       avg(price) FILTER (is_prime IS NOT TRUE) AS non_prime_avg_price, {PRIME_MEDIANS}
FROM listing_archive
"""

PRIME_EFFECT_BY_CATEGORY = f"""
SELECT category, {PRIME_COUNTS}, {PRIME_MEDIANS},
       prime_median_price / nullif(non_prime_median_price, 0) AS median_price_ratio,
       avg(rating_value) FILTER (is_prime) AS prime_avg_rating,
       avg(rating_value) FILTER (is_prime IS NOT TRUE) AS non_prime_avg_rating,
       avg(review_count_value) FILTER (is_prime) AS prime_avg_reviews,
       avg(review_count_value) FILTER (is_prime IS NOT TRUE) AS non_prime_avg_reviews
FROM listing_archive
GROUP BY category
"""

LISTING_HISTOGRAMS = f"""
WITH spans AS (
    SELECT measure, bins, CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS padding,
           min(v) - padding AS low, (max(v) + padding - low) / bins AS width
    FROM {CHARTED_VALUES} GROUP BY measure, bins
), edges AS (
    SELECT *, low + bin_index * width AS bin_low, low + (bin_index + 1) * width AS bin_high
    FROM (SELECT *, unnest(range(bins))::INT AS bin_index FROM spans)
)
SELECT e.measure, bin_index, bin_low, bin_high, count(v) AS listing_count
FROM edges e
LEFT JOIN {CHARTED_VALUES} c
    ON c.measure = e.measure AND v >= bin_low - 1e-9 * width AND (v < bin_high - 1e-9 * width OR bin_index = e.bins - 1)
GROUP BY ALL
"""

DENSITY_CURVES = f"""
WITH kernels AS (
    SELECT measure, bins, min(v) AS low, max(v) AS high, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM {CHARTED_VALUES} GROUP BY ALL HAVING low < high
), grid AS (
    SELECT *, low + (high - low) * point_index / 199 AS x, n * (high - low) / bins AS scale
    FROM (SELECT *, unnest(range(200))::INT AS point_index FROM kernels)
), curve AS (
    SELECT measure, point_index, x, scale, avg(exp(-0.5 * pow((x - v) / h, 2)) / h / sqrt(2 * pi())) AS d
    FROM grid JOIN {CHARTED_VALUES} USING (measure) GROUP BY ALL
)
SELECT measure, point_index, x, CASE WHEN d < 1e-12 THEN 0 ELSE d END AS density, density * scale AS scaled_count
FROM curve
"""

PRICE_BOX_STATISTICS = f"""
WITH prices AS (
    SELECT unnest(['category', 'data_source']) AS breakdown, unnest([category, data_source]) AS group_name, price
    FROM {KEPT_LISTINGS}
    UNION ALL
    SELECT 'prime', CASE WHEN is_prime THEN 'Prime' ELSE 'Non-Prime' END, price
    FROM listing_archive WHERE price <= {cutoff("price", 0.95)}
), boxes AS (
    SELECT breakdown, group_name, quantile_cont(price, 0.25) AS q1, median(price) AS median_price,
           quantile_cont(price, 0.75) AS q3
    FROM prices GROUP BY ALL
), fenced AS (
    SELECT *, price BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM prices JOIN boxes USING (breakdown, group_name)
)
SELECT breakdown, group_name, count(*) AS listing_count, q1, median_price, q3,
       least(min(price) FILTER (inside), q1) AS whisker_low, greatest(max(price) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
GROUP BY breakdown, group_name, q1, median_price, q3
"""

PRICE_OUTLIER_LISTINGS = f"""
WITH fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM (SELECT *, quantile_cont(price, 0.25) OVER (PARTITION BY category) AS q1,
                    quantile_cont(price, 0.75) OVER (PARTITION BY category) AS q3
          FROM {KEPT_LISTINGS})
)
SELECT listing_id, category, clean_product_id, price, 'above_p99' AS reason, {cutoff("price", 0.99)} AS price_limit
FROM listing_archive WHERE price > {cutoff("price", 0.99)}
UNION ALL
SELECT listing_id, category, clean_product_id, price, 'low_for_category', low FROM fenced WHERE price < low - 1e-9
UNION ALL
SELECT listing_id, category, clean_product_id, price, 'high_for_category', high FROM fenced WHERE price > high + 1e-9
"""

PRICE_RATING_POINTS = f"""
SELECT * FROM (
    SELECT listing_id, price, rating_value, review_count_value, {cutoff("price", 0.95)} AS price_cutoff,
           {cutoff("review_count_value", 0.95)} AS review_cutoff
    FROM listing_archive)
WHERE rating_value IS NOT NULL AND price <= price_cutoff AND review_count_value <= review_cutoff
"""

RATING_REVIEW_CROSSTAB = """
WITH bands AS (SELECT i::INT AS bin_index, 1 + i / 2 AS low, low + 0.5 AS high FROM range(8) t(i))
SELECT bin_index, printf('(%.1f, %.1f]', low, high) AS rating_bin,
       count(*) FILTER (review_count_value BETWEEN 1 AND 10) AS reviews_to_10,
       count(*) FILTER (review_count_value BETWEEN 11 AND 100) AS reviews_to_100,
       count(*) FILTER (review_count_value BETWEEN 101 AND 1000) AS reviews_to_1k,
       count(*) FILTER (review_count_value BETWEEN 1001 AND 10000) AS reviews_to_10k,
       count(*) FILTER (review_count_value > 10000) AS reviews_over_10k
FROM bands LEFT JOIN listing_archive ON rating_value > low AND rating_value <= high
GROUP BY ALL
"""
