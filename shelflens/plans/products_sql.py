"""The analyses of `shelflens.plans.products` in DuckDB SQL, written for plainness rather than for scale."""

from shelflens.plans.records_sql import (
    DISTINCT_RAW_LISTINGS,
    WHITESPACE_PATTERN,
    LISTINGS_WITH_TIMESTAMP,
    absolute_url,
    product_id_from_url,
    number,
    strict_price,
)

BESTSELLERS = f"""(
    SELECT * REPLACE (coalesce({product_id_from_url("product_id")}, nullif(product_id, ''), {product_id_from_url("product_link")})
                      AS product_id),
           coalesce(product_name NOT IN ('', 'Unknown Product'), false) AS searchable
    FROM {DISTINCT_RAW_LISTINGS}
    WHERE data_source = 'bestsellers'
)"""
IS_FIRST_PRODUCT_ROW = "row_number() OVER (PARTITION BY run_id, category, product_id ORDER BY list_pos, record_id) = 1"
REVIEWS_WITH_STARS = rf"""(
    SELECT DISTINCT *,
           regexp_replace(split_part(review_rating, 'out of', 1), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS star_text,
           CASE WHEN contains(review_rating, 'out of 5')
                 AND regexp_full_match(star_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN TRY_CAST(star_text AS DOUBLE) END AS stars
    FROM reviews
)"""
LATEST_REVIEWS = f"""(
    SELECT * FROM {REVIEWS_WITH_STARS}
    QUALIFY coalesce(review_id, '') = ''
         OR row_number() OVER (PARTITION BY product_id, review_id ORDER BY scraped_at DESC, record_id DESC) = 1
)"""
REVIEW_WORDS = f"""(
    SELECT * FROM (
        SELECT * EXCLUDE (pieces), unnest(pieces) AS word, generate_subscripts(pieces, 1) AS word_pos
        FROM (SELECT DISTINCT record_id, run_id, category, product_id, list_pos, scraped_at,
                     regexp_split_to_array(lower(review_text), '{WHITESPACE_PATTERN}+') AS pieces
              FROM reviews))
    WHERE length(word) > 3
)"""
SENTIMENT_METRICS = """
    avg(stars) AS sentiment_score, count(*) FILTER (stars >= 4) AS positive_count,
    count(*) FILTER (stars <= 2) AS negative_count, count(*) FILTER (stars > 2 AND stars < 4) AS neutral_count,
    count(*) AS review_count"""
ORGANIC_SEARCH_RESULTS = "(SELECT DISTINCT * FROM search_results WHERE product_name <> '' AND is_sponsored IS NOT TRUE)"
SEARCH_RESULT_RANK = "row_number() OVER (PARTITION BY run_id, category, anchor_id ORDER BY list_pos, record_id)"
UPPER_MEDIAN = (
    "(list(amount ORDER BY amount) FILTER (amount IS NOT NULL))[count(amount) // 2 + 1]"
)
PRICE_RANGE = f"""
    min(amount) AS min_price, max(amount) AS max_price, avg(amount) AS avg_price, {UPPER_MEDIAN} AS median_price"""
PRIME_AVG_PRICES = "avg(amount) FILTER (is_prime) AS prime, avg(amount) FILTER (is_prime IS NOT TRUE) AS other"
PRIME_PREMIUM = """
    CASE WHEN other IS NOT NULL THEN prime END AS prime_avg_price,
    CASE WHEN prime IS NOT NULL THEN other END AS non_prime_avg_price,
    CASE WHEN abs(prime - other) < 1e-9 THEN 0 ELSE prime - other END AS price_difference,
    CASE WHEN other = 0 AND prime IS NOT NULL THEN 0 ELSE price_difference / other * 100 END AS percentage_difference"""

FOLLOW_UP_URLS = f"""
SELECT run_id, category, product_id,
       'https://shop.example/product-reviews/' || product_id AS review_url,
       CASE WHEN searchable THEN concat(
           array_to_string([w FOR w IN regexp_split_to_array(product_name, '{WHITESPACE_PATTERN}+') IF w <> ''][1:3], ' '),
           ' ', category) END AS search_query,
       'https://shop.example/s?k='
           || replace(replace(replace(url_encode(search_query), '%20', '+'), '%2A', '*'), '~', '%7E') AS search_url
FROM {BESTSELLERS}
WHERE product_id IS NOT NULL
QUALIFY {IS_FIRST_PRODUCT_ROW}
"""

SELECT_ANCHOR_PRODUCTS = f"""
WITH leaders AS (
    SELECT * FROM {BESTSELLERS}
    QUALIFY row_number() OVER (PARTITION BY run_id, category ORDER BY list_pos, record_id) = 1
), qualified AS (
    SELECT *, 'reviews' AS analysis FROM leaders SEMI JOIN reviews USING (run_id, category, product_id)
    UNION ALL
    SELECT *, 'competition' FROM leaders l
    SEMI JOIN {ORGANIC_SEARCH_RESULTS} h ON h.run_id = l.run_id AND h.category = l.category AND h.anchor_id = l.product_id
    WHERE searchable
)
SELECT run_id, analysis,
       row_number() OVER (PARTITION BY run_id, analysis ORDER BY category_pos, record_id)::INT AS place,
       category, record_id, product_id, coalesce(product_name, 'Unknown Product') AS product_name
FROM qualified
QUALIFY place <= 3
"""

ATTACH_PRODUCT_DETAILS = f"""
WITH links AS (
    SELECT record_id, run_id, category,
           row_number() OVER (PARTITION BY run_id, category ORDER BY list_pos, record_id) AS link_rank,
           {absolute_url("product_link")} AS product_url
    FROM {BESTSELLERS}
    WHERE product_link <> ''
)
SELECT l.*, d.record_id AS detail_record_id,
       coalesce(nullif(d.product_id, ''), {product_id_from_url("l.product_url")}) AS product_id,
       d.product_name, d.brand, d.availability, d.sold_by, d.bestseller_rank, d.description, d.technical_details,
       d.related_products
FROM links l JOIN product_details d USING (run_id, category, product_url)
QUALIFY row_number() OVER (PARTITION BY l.record_id ORDER BY d.scraped_at DESC, d.record_id DESC) = 1
"""

PRODUCT_SENTIMENT = f"""
WITH products AS (
    SELECT run_id, category, product_id, coalesce(product_name, 'Unknown Product') AS product_name
    FROM {BESTSELLERS} QUALIFY {IS_FIRST_PRODUCT_ROW}
), sentiment AS (
    SELECT run_id, category, product_id, {SENTIMENT_METRICS} FROM {REVIEWS_WITH_STARS} GROUP BY ALL
), counts AS (
    SELECT run_id, category, product_id, word, count(*) AS n, min([list_pos, record_id, word_pos]) AS first_seen
    FROM {REVIEW_WORDS} GROUP BY ALL
), common AS (
    SELECT run_id, category, product_id, list(word ORDER BY n DESC, first_seen)[1:10] AS words FROM counts GROUP BY ALL
)
SELECT * EXCLUDE (words), coalesce(words, []) AS common_words
FROM products JOIN sentiment USING (run_id, category, product_id) LEFT JOIN common USING (run_id, category, product_id)
"""

REVIEW_TOP_WORDS = f"""
WITH counts AS (
    SELECT product_id, word, count(*) AS word_count,
           min([epoch_us(scraped_at), list_pos, record_id, word_pos]) AS first_seen
    FROM {REVIEW_WORDS} GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY word_count DESC, first_seen)::INT AS place,
       word, word_count
FROM counts
QUALIFY place <= 10
"""

REVIEW_SENTIMENT = (
    f"SELECT product_id, {SENTIMENT_METRICS} FROM {LATEST_REVIEWS} GROUP BY product_id"
)

REVIEW_SENTIMENT_WITH_TIMESTAMP = f"""
SELECT product_id, {SENTIMENT_METRICS}, max(scraped_at) AS last_scraped_at FROM {LATEST_REVIEWS} GROUP BY product_id
"""

RATING_VERSUS_SENTIMENT = f"""
WITH listed AS (
    SELECT clean_product_id AS product_id, last(rating_value ORDER BY scraped_at, record_id) AS listed_rating
    FROM ({LISTINGS_WITH_TIMESTAMP}) WHERE rating_value IS NOT NULL GROUP BY ALL
)
SELECT product_id, listed_rating, count(*) AS rated_count, avg(stars) AS sentiment_score,
       avg(stars) FILTER (verified_purchase) AS verified_score,
       count(*) FILTER (stars <= 2) / count(*) AS negative_share,
       avg(stars) / nullif(listed_rating, 0) AS score_ratio
FROM listed JOIN {LATEST_REVIEWS} USING (product_id)
WHERE stars IS NOT NULL
GROUP BY product_id, listed_rating
"""

ORGANIC_COMPETITORS = f"""
SELECT run_id, category, anchor_id, {SEARCH_RESULT_RANK}::INT AS place, record_id, product_id, product_name, price, rating,
       review_count, is_prime, coalesce(product_id = anchor_id, false) AS is_anchor
FROM {ORGANIC_SEARCH_RESULTS}
QUALIFY place <= 10
"""

PRODUCT_COMPETITION = f"""
WITH anchors AS (
    SELECT run_id, category, product_id AS anchor_id, product_name
    FROM {BESTSELLERS} WHERE searchable QUALIFY {IS_FIRST_PRODUCT_ROW}
), competition AS (
    SELECT run_id, category, anchor_id, list(product_name ORDER BY place) AS competitor_names, {PRICE_RANGE},
           {PRIME_AVG_PRICES}
    FROM (SELECT *, {strict_price("price")} AS amount FROM ({ORGANIC_COMPETITORS}))
    GROUP BY ALL
)
SELECT * EXCLUDE (prime, other), {PRIME_PREMIUM} FROM anchors JOIN competition USING (run_id, category, anchor_id)
"""

ANCHOR_PRICE_POSITION = f"""
WITH anchors AS (
    SELECT run_id, category, product_id AS anchor_id, {strict_price("discounted_price")} AS anchor_price
    FROM {BESTSELLERS} WHERE anchor_price IS NOT NULL QUALIFY {IS_FIRST_PRODUCT_ROW}
), rivals AS (
    SELECT run_id, category, anchor_id, {strict_price("price")} AS amount
    FROM {ORGANIC_SEARCH_RESULTS} WHERE product_id IS DISTINCT FROM anchor_id QUALIFY {SEARCH_RESULT_RANK} <= 10
)
SELECT run_id, category, anchor_id, anchor_price, count(*) AS competitor_count,
       count(*) FILTER (amount < anchor_price) AS cheaper_count,
       count(*) FILTER (amount > anchor_price) AS dearer_count,
       {UPPER_MEDIAN} AS competitor_median, 100 * anchor_price / nullif(competitor_median, 0) AS price_index
FROM anchors JOIN rivals USING (run_id, category, anchor_id)
WHERE amount IS NOT NULL
GROUP BY run_id, category, anchor_id, anchor_price
"""

SPONSORED_PRESSURE = f"""
SELECT category, count(DISTINCT (run_id, anchor_id)) AS search_count,
       count(DISTINCT (run_id, anchor_id)) FILTER (is_sponsored) AS searches_with_ads, count(*) AS hit_count,
       count(*) FILTER (is_sponsored) / count(*) AS sponsored_share,
       avg(amount) FILTER (is_sponsored) AS sponsored_avg_price,
       avg(amount) FILTER (is_sponsored IS NOT TRUE) AS organic_avg_price
FROM (SELECT DISTINCT *, {strict_price("price")} AS amount FROM search_results)
GROUP BY category
"""

PRICING_STRATEGY = f"""
WITH offers AS (
    SELECT data_source, category, is_prime, {strict_price("discounted_price")} AS amount,
           nullif({strict_price("actual_price")}, 0) AS original, (original - amount) / original * 100 AS discount
    FROM {DISTINCT_RAW_LISTINGS}
), figures AS (
    SELECT data_source, category, count(*) AS priced_count, {PRICE_RANGE}, min(discount) AS min_discount,
           max(discount) AS max_discount, avg(discount) AS avg_discount, {PRIME_AVG_PRICES}
    FROM offers WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (prime, other), {PRIME_PREMIUM} FROM figures
"""

MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
CLEAN_REVIEWS = f"""
SELECT record_id, product_id, review_id, review_title, review_text, verified_purchase, stars,
       try_strptime(regexp_extract(review_date, '({MONTHS}) [0-9][0-9]?, [0-9]{{4}}'), '%B %d, %Y')::DATE AS written_on,
       {number("helpful_votes", "[0-9,]+", "BIGINT")} AS helpful_count, count(*) OVER review AS version_count,
       min(scraped_at) OVER review AS first_scraped_at, max(scraped_at) OVER review AS last_scraped_at,
       count(DISTINCT (review_rating, review_text)) OVER review > 1 AS edited
FROM {REVIEWS_WITH_STARS}
WINDOW review AS (PARTITION BY product_id, review_id, CASE WHEN coalesce(review_id, '') = '' THEN record_id END)
QUALIFY (scraped_at, record_id) = max((scraped_at, record_id)) OVER review
"""
