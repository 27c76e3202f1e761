"""The analyses of `shelflens.plans.market` in DuckDB SQL, written for plainness rather than for scale."""

from shelflens.plans.records_sql import (
    CLEAN_LISTINGS,
    DISTINCT_RAW_LISTINGS,
    WHITESPACE_PATTERN,
    number,
)


def _review_shares_sql(
    listings: str, by: str, entity_column: str = "clean_product_id"
) -> str:
    return f"""(
    SELECT {by}, {entity_column}, count(*) AS listings, coalesce(sum(review_count_value), 0) AS reviews,
           reviews / nullif(sum(reviews) OVER (PARTITION BY {by}), 0) AS share,
           sum(listings) OVER (PARTITION BY {by})::BIGINT AS group_listings
    FROM {listings}
    GROUP BY {by}, {entity_column}
)"""


def _product_sets_sql(by: str) -> str:
    return f"(SELECT {by} AS name, list(DISTINCT clean_product_id) AS ids FROM listing_archive GROUP BY ALL)"


CONCENTRATION_FROM_RAW_FEEDS = f"""
SELECT run_id, category, group_listings AS product_count, count(*) AS unique_products,
       10000 * sum(share * share) AS hhi,
       first(clean_product_id ORDER BY reviews DESC, clean_product_id) FILTER (reviews > 0) AS top_product_id,
       max(share) AS top_share
FROM {_review_shares_sql(f"({CLEAN_LISTINGS})", "run_id, category")}
WHERE group_listings >= 5
GROUP BY ALL
"""

MARKET_CONCENTRATION = f"""
WITH concentration AS (
    SELECT category, group_listings AS product_count, count(*) AS unique_products, 10000 * sum(share * share) AS hhi
    FROM {_review_shares_sql("listing_archive", "category")} WHERE group_listings >= 5 GROUP BY ALL
), dispersion AS (
    SELECT category, avg(price) AS avg_price, max(price) - min(price) AS price_range,
           stddev_samp(price) / nullif(avg(price), 0) AS price_cv
    FROM listing_archive GROUP BY ALL
)
SELECT * FROM concentration JOIN dispersion USING (category)
"""

TIMED_MARKET_CONCENTRATION = f"""
SELECT category, product_count, unique_products, coalesce(sum(review_count_value), 0)::BIGINT AS review_sum, hhi,
       max(processed_at) AS updated_through
FROM ({MARKET_CONCENTRATION}) JOIN listing_archive USING (category)
GROUP BY ALL
"""

SELLER_CONCENTRATION = f"""
WITH sold AS (
    SELECT c.category, c.review_count_value,
           regexp_extract(r.seller, '(?s)^{WHITESPACE_PATTERN}*by{WHITESPACE_PATTERN}+(.*?){WHITESPACE_PATTERN}*$', 1) AS seller
    FROM ({CLEAN_LISTINGS}) c JOIN {DISTINCT_RAW_LISTINGS} r USING (record_id)
)
SELECT category, group_listings AS listing_count, count(*) AS sellers, 10000 * sum(share * share) AS hhi,
       first(seller ORDER BY reviews DESC, seller) FILTER (reviews > 0) AS top_seller,
       max(share) AS top_share
FROM {_review_shares_sql("(FROM sold WHERE length(seller) > 0)", "category", "seller")}
WHERE group_listings >= 5
GROUP BY ALL
"""

CATEGORY_LEADERS = f"""
WITH names AS (
    SELECT category, clean_product_id, last(product_name ORDER BY processed_at, listing_id) AS product_name
    FROM listing_archive GROUP BY ALL
)
SELECT category, (row_number() OVER ranked)::INT AS place, clean_product_id, product_name, listings AS listing_count,
       reviews::BIGINT AS review_sum, share AS review_share, sum(share) OVER ranked AS cumulative_share
FROM {_review_shares_sql("listing_archive", "category")} JOIN names USING (category, clean_product_id)
WHERE group_listings >= 5 AND share IS NOT NULL
WINDOW ranked AS (PARTITION BY category ORDER BY reviews DESC, clean_product_id)
QUALIFY place <= 10
"""

SOURCE_COMPARISON = """
SELECT data_source, avg(price) AS price_mean, median(price) AS price_median, stddev_samp(price) AS price_std,
       avg(rating_value) AS rating_mean, count(rating_value) AS rating_count, avg(review_count_value) AS review_mean,
       coalesce(sum(review_count_value), 0)::BIGINT AS review_sum, count(DISTINCT clean_product_id) AS unique_products
FROM listing_archive
GROUP BY data_source
"""

SOURCE_OVERLAP = f"""
SELECT a.name AS source1, b.name AS source2, len(list_intersect(a.ids, b.ids)) AS overlap_count,
       100 * overlap_count / len(a.ids) AS percentage_of_source1,
       100 * overlap_count / len(b.ids) AS percentage_of_source2,
       list_sort(list_intersect(a.ids, b.ids))[1:10] AS product_ids
FROM {_product_sets_sql("data_source")} a JOIN {_product_sets_sql("data_source")} b ON a.name < b.name
"""

CATEGORY_OVERLAP = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS size
    FROM (SELECT DISTINCT category, clean_product_id FROM listing_archive)
)
SELECT a.category AS category1, b.category AS category2, count(*) AS overlap_count,
       100 * count(*) / a.size AS percentage_of_category1, 100 * count(*) / b.size AS percentage_of_category2,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.clean_product_id = b.clean_product_id AND a.category < b.category
GROUP BY a.category, b.category, a.size, b.size
"""

OBSERVED_PRICE_HISTORY = """
WITH days AS (
    SELECT clean_product_id, processed_at::DATE AS price_date, last(price ORDER BY processed_at, listing_id) AS price
    FROM listing_archive WHERE price IS NOT NULL GROUP BY ALL
)
SELECT *, lag(price_date) OVER history AS previous_date, lag(price) OVER history AS previous_price,
       (price - previous_price) / nullif(previous_price, 0) * 100 AS change_percent,
       min(price) OVER recent AS low_30d, max(price) OVER recent AS high_30d
FROM days
WINDOW history AS (PARTITION BY clean_product_id ORDER BY price_date),
       recent AS (PARTITION BY clean_product_id ORDER BY price_date RANGE INTERVAL 29 DAYS PRECEDING)
"""

MONTHLY_CATEGORY_TRENDS = f"""
WITH dated AS (
    SELECT *, date_trunc('month', processed_at)::DATE AS month_start FROM listing_archive
), products AS (
    SELECT *, list(month_start) OVER (PARTITION BY category, clean_product_id) AS seen_in
    FROM {_review_shares_sql("dated", "category, month_start")}
), medians AS (
    SELECT category, month_start, median(price) AS median_price FROM dated GROUP BY ALL
)
SELECT category, month_start, group_listings AS listing_count, count(*) AS unique_products,
       count(*) FILTER (list_min(seen_in) = month_start) AS new_products,
       count(*) FILTER (list_contains(seen_in, (month_start - INTERVAL 1 MONTH)::DATE)) AS retained_products,
       median_price, 10000 * sum(share * share) AS hhi
FROM products JOIN medians USING (category, month_start)
WHERE group_listings >= 5
GROUP BY ALL
"""

NEW_RELEASE_BREAKOUTS = """
WITH products AS (
    SELECT category, min(processed_at) FILTER (data_source = 'new_releases') AS released,
           min(processed_at) FILTER (data_source = 'bestsellers') AS broke_out,
           (broke_out::DATE - released::DATE)::INT AS days
    FROM listing_archive GROUP BY category, clean_product_id
)
SELECT category, count(*) AS new_products, count(days) AS breakouts, count(days) / count(*) AS breakout_share,
       min(days) AS min_days, avg(days) AS avg_days
FROM products
WHERE released < coalesce(broke_out, 'infinity')
GROUP BY category
"""

RANK_MOVERS = f"""
WITH climbs AS (
    SELECT c.category, c.clean_product_id, c.product_name, c.run_id, record_id,
           {number("r.previous_rank", "[0-9,]+", "BIGINT")} AS was,
           {number("r.current_rank", "[0-9,]+", "BIGINT")} AS reached
    FROM ({CLEAN_LISTINGS}) c JOIN {DISTINCT_RAW_LISTINGS} r USING (record_id)
    WHERE c.data_source = 'trends' AND was > reached
    QUALIFY row_number() OVER (PARTITION BY c.category, clean_product_id ORDER BY reached - was, record_id) = 1
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY reached - was, record_id)::INT AS place,
       clean_product_id, product_name, run_id, was AS previous_rank, reached AS current_rank,
       was - reached AS places_gained
FROM climbs
QUALIFY place <= 10
"""

REVIEW_GROWTH = """
WITH counted AS (FROM listing_archive WHERE review_count_value IS NOT NULL),
daily AS (
    SELECT clean_product_id, processed_at::DATE AS day, median(review_count_value::DOUBLE) AS reviews
    FROM counted GROUP BY ALL
), slopes AS (
    SELECT clean_product_id, median((b.reviews - a.reviews) / (b.day - a.day)) AS slope
    FROM daily a JOIN daily b USING (clean_product_id) WHERE a.day < b.day GROUP BY ALL
), seen AS (
    SELECT clean_product_id, count(*) AS observed_days, min(day) AS first_date, max(day) AS last_date,
           arg_max(reviews, day) AS last_count
    FROM daily GROUP BY ALL
), latest AS (
    SELECT clean_product_id, last(category ORDER BY processed_at, listing_id) AS category FROM counted GROUP BY ALL
)
SELECT * EXCLUDE (slope), CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS reviews_per_day,
       greatest(reviews_per_day, 0)
           / nullif(sum(greatest(reviews_per_day, 0)) OVER (PARTITION BY category), 0) AS growth_share
FROM latest JOIN seen USING (clean_product_id) JOIN slopes USING (clean_product_id)
"""
