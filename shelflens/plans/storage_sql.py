"""What the outputs of `shelflens.plans.storage` must hold, in DuckDB SQL over their inputs."""

from shelflens.plans.products_sql import (
    ORGANIC_COMPETITORS,
    REVIEW_SENTIMENT,
    UPPER_MEDIAN,
)
from shelflens.plans.records_sql import (
    CLEAN_LISTINGS,
    LISTINGS_WITH_TIMESTAMP,
    product_id_from_url,
    strict_price,
)
from shelflens.schemas import REVIEW_FIELDS

EXPORT_LISTINGS_CSV = "SELECT * REPLACE (date_trunc('second', processed_at) AS processed_at) FROM listing_archive"

WRITE_REVIEW_FEEDS = f"""
SELECT run_id, category || '_' || product_id AS feed_key,
       row_number() OVER (PARTITION BY run_id, feed_key ORDER BY list_pos, record_id) - 1 AS array_index,
       {", ".join(REVIEW_FIELDS)}
FROM (SELECT DISTINCT * FROM reviews)
"""

SNAPSHOT_BUNDLE = """
WITH records AS (
    SELECT run_id, data_source AS dataset, record_id, [category] AS key, scraped_at FROM raw_listings
    UNION SELECT run_id, 'product_details', record_id, [category], scraped_at FROM product_details
    UNION SELECT run_id, 'reviews', record_id, [category, product_id], scraped_at FROM reviews
    UNION SELECT run_id, 'search_results', record_id, [category, anchor_id], scraped_at FROM search_results
), datasets AS (
    SELECT *,
           unnest(['bestsellers', 'trends', 'new_releases', 'product_details', 'reviews', 'search_results']) AS dataset
    FROM (SELECT run_id, max(scraped_at) AS snapshot_at FROM records GROUP BY ALL)
), scraped AS (
    SELECT run_id, list(category ORDER BY pos, category) AS names
    FROM (SELECT run_id, category, min(category_pos) AS pos
          FROM raw_listings WHERE data_source = 'bestsellers' GROUP BY ALL)
    GROUP BY ALL
)
SELECT run_id, dataset, count(DISTINCT key) AS key_count, count(record_id) AS record_count, snapshot_at,
       coalesce(names, []) AS categories_scraped
FROM datasets LEFT JOIN records USING (run_id, dataset) LEFT JOIN scraped USING (run_id)
GROUP BY ALL
"""

PRODUCT_CATALOG = f"""
WITH listed AS (
    SELECT clean_product_id, product_name, price, rating_value, review_count_value, scraped_at AS last_seen_at,
           list_sort(list_distinct(list(category) OVER (PARTITION BY clean_product_id))) AS categories
    FROM ({LISTINGS_WITH_TIMESTAMP})
    QUALIFY row_number() OVER (PARTITION BY clean_product_id ORDER BY scraped_at DESC, record_id DESC) = 1
), described AS (
    SELECT coalesce(nullif(product_id, ''), {product_id_from_url("product_url")}) AS clean_product_id,
           brand, availability, sold_by, description
    FROM product_details
    QUALIFY row_number() OVER (PARTITION BY clean_product_id ORDER BY scraped_at DESC, record_id DESC) = 1
), hits AS (
    SELECT anchor_id, {strict_price("price")} AS amount
    FROM ({ORGANIC_COMPETITORS}) JOIN (SELECT DISTINCT record_id, scraped_at FROM search_results) USING (record_id)
    QUALIFY (run_id, category)
          = first((run_id, category)) OVER (PARTITION BY anchor_id ORDER BY scraped_at DESC, record_id DESC)
)
SELECT listed.*, brand, availability, sold_by, description, sentiment_score,
       coalesce(review_count, 0) AS scraped_reviews, coalesce(n, 0) AS competitor_count, competitor_median
FROM listed
LEFT JOIN described USING (clean_product_id)
LEFT JOIN ({REVIEW_SENTIMENT}) ON product_id = clean_product_id
LEFT JOIN (SELECT anchor_id, count(*) AS n, {UPPER_MEDIAN} AS competitor_median FROM hits GROUP BY anchor_id)
       ON anchor_id = clean_product_id
"""

UPSERT_LATEST_LISTINGS = f"""
WITH observations AS (
    SELECT *, 'archive' AS origin, processed_at AS seen_at FROM listing_archive
    UNION ALL BY NAME
    SELECT *, 'feed' AS origin, scraped_at AS seen_at FROM ({LISTINGS_WITH_TIMESTAMP})
)
SELECT data_source, category, clean_product_id, run_id, origin, min(seen_at) OVER product AS first_seen_at,
       seen_at AS last_seen_at, product_name, price, rating_value, review_count_value,
       coalesce(is_prime, false) AS is_prime
FROM observations
WINDOW product AS (PARTITION BY data_source, category, clean_product_id)
QUALIFY row_number() OVER (product ORDER BY seen_at DESC, origin = 'feed' DESC, run_id DESC) = 1
"""

REPLACE_CURRENT_LISTS = f"""
WITH archived AS (
    SELECT * FROM listing_archive
    QUALIFY run_id = first(run_id) OVER (PARTITION BY data_source, category ORDER BY processed_at DESC, run_id DESC)
), last_runs AS (
    SELECT data_source, category, last(run_id ORDER BY scraped_at, run_id) AS run_id FROM raw_listings GROUP BY ALL
)
SELECT data_source, category, clean_product_id, run_id, list_pos, product_name, price, 'kept' AS status,
       NULL::BIGINT AS previous_list_pos
FROM archived ANTI JOIN last_runs USING (data_source, category)
UNION ALL
SELECT data_source, category, clean_product_id, n.run_id, n.list_pos, n.product_name, n.price,
       CASE WHEN o.list_pos IS NULL THEN 'entered' ELSE 'stayed' END, o.list_pos
FROM (SELECT * FROM ({CLEAN_LISTINGS}) SEMI JOIN last_runs USING (data_source, category, run_id)) n
LEFT JOIN archived o USING (data_source, category, clean_product_id)
"""
