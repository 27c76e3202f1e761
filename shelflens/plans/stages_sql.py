"""DuckDB SQL reference queries for the stage outputs, written for readability rather than scale."""

from shelflens.plans import exploration_sql, market_sql, models_sql


def _build_section_sql(section_name: str, metrics_sql: str) -> str:
    return f"""
SELECT '{section_name}' AS section, stat_scope, group_name, metric, metric_value
FROM (SELECT stat_scope, group_name, COLUMNS(* EXCLUDE (stat_scope, group_name))::DOUBLE FROM ({metrics_sql}))
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (stat_scope, group_name))))
"""


PRIME_PERCENTAGES = f"""
SELECT * EXCLUDE (prime_share), prime_share AS prime_percentage FROM ({exploration_sql.PRIME_SHARE})
"""
PRIME_PRICES = f"""
SELECT 'price_comparison' AS stat_scope, 'all' AS group_name, * FROM ({exploration_sql.PRIME_PRICE_COMPARISON})
"""

EXPLORE_LISTINGS = f"""
{_build_section_sql("price", exploration_sql.PRICE_STATISTICS)}
UNION ALL {_build_section_sql("rating", exploration_sql.RATING_STATISTICS)}
UNION ALL {_build_section_sql("review", exploration_sql.REVIEW_STATISTICS)}
UNION ALL {_build_section_sql("prime", PRIME_PRICES)}
UNION ALL {_build_section_sql("prime", PRIME_PERCENTAGES)} WHERE stat_scope = 'overall' OR metric = 'prime_percentage'
UNION ALL SELECT 'category', 'by_category', category, data_source, count(*) FROM listing_archive GROUP BY ALL
"""

CATEGORY_RECOMMENDATIONS = f"""
WITH means AS (
    SELECT category, avg(rating_value) AS avg_rating, avg(review_count_value) AS avg_reviews
    FROM listing_archive GROUP BY category
), figures AS (
    SELECT category, product_count, hhi, avg_rating, avg_reviews, price_review_correlation, price_rating_correlation,
           median_price_ratio AS prime_price_ratio
    FROM ({market_sql.MARKET_CONCENTRATION}) JOIN means USING (category)
    LEFT JOIN ({models_sql.PRICE_ELASTICITY_BY_CATEGORY}) USING (category)
    LEFT JOIN ({exploration_sql.PRIME_EFFECT_BY_CATEGORY}) USING (category)
), medians AS (
    SELECT median(hhi) AS usual_hhi, median(avg_rating) AS usual_rating, median(avg_reviews) AS usual_reviews
    FROM figures
)
SELECT figures.*, list_filter([
           CASE WHEN hhi > usual_hhi + 1e-9 THEN 'differentiate' WHEN hhi IS NOT NULL THEN 'lead_on_price' END,
           CASE WHEN avg_rating > usual_rating + 1e-9 AND avg_reviews > usual_reviews + 1e-9 THEN 'develop' END,
           CASE WHEN price_review_correlation < -1e-9 THEN 'price_sensitive' END,
           CASE WHEN price_rating_correlation > 1e-9 THEN 'stress_quality' END,
           CASE WHEN prime_price_ratio > 1 + 1e-9 THEN 'prime_premium' END
       ], lambda name: name IS NOT NULL) AS advice
FROM figures, medians
"""

MARKET_SIZE = """
SELECT count(*) AS total_products, count(DISTINCT clean_product_id) AS unique_products,
       count(*) FILTER (data_source = 'bestsellers') AS bestsellers_count,
       count(*) FILTER (data_source = 'trends') AS trends_count,
       count(*) FILTER (data_source = 'new_releases') AS new_releases_count
FROM listing_archive
"""


def _build_analysis_sql(
    analysis_name: str, subject_expr: str, metric_columns: str, metrics_sql: str
) -> str:
    section_sql = _build_section_sql(
        analysis_name,
        f"SELECT '' AS stat_scope, {subject_expr} AS group_name, {metric_columns} FROM ({metrics_sql})",
    )
    return f"SELECT section AS analysis, group_name AS subject, metric, metric_value FROM ({section_sql})"


MARKET_STRUCTURE = f"""
{_build_analysis_sql("size", "'all'", "*", MARKET_SIZE)}
UNION ALL {_build_analysis_sql("concentration", "category", "* EXCLUDE (category)", market_sql.MARKET_CONCENTRATION)}
UNION ALL {_build_analysis_sql("overlap", "source1 || ' and ' || source2", "COLUMNS('count|percent')", market_sql.SOURCE_OVERLAP)}
"""
