"""The analyses of `shelflens.plans.records` in DuckDB SQL, written for plainness rather than for scale."""

from shelflens.schemas import SCRAPED_FIELDS

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
DISTINCT_RAW_LISTINGS = "(SELECT DISTINCT * FROM raw_listings)"


def number(text: str, pattern: str, sql_type: str = "DOUBLE") -> str:
    """Return SQL that casts the first match of ``pattern`` in ``text`` to the numeric type ``sql_type``."""
    cast_expr = (
        f"TRY_CAST(replace(regexp_extract({text}, '{pattern}'), ',', '') AS {sql_type})"
    )
    return f"CASE WHEN isfinite({cast_expr}::DOUBLE) THEN {cast_expr} END"


def amount(text: str) -> str:
    """Return SQL that parses the first amount in ``text``, with or without decimal places."""
    return number(text, r"[0-9,]+\.?[0-9]*")


def strict_price(text: str) -> str:
    """Return SQL that parses the first amount in ``text`` that has decimal places."""
    return number(text, r"[0-9,]+\.[0-9]+")


def product_id_from_url(url: str) -> str:
    """Return SQL that extracts the product ID from ``url``."""
    return f"nullif(regexp_extract({url}, '/dp/([A-Z0-9]{{10}})', 1), '')"


def absolute_url(url: str) -> str:
    """Return SQL that prepends the shop's origin to ``url`` if it is root-relative."""
    return f"CASE WHEN starts_with({url}, '/') THEN 'https://shop.example' || {url} ELSE nullif({url}, '') END"


PARSE_LISTING_NUMBERS = rf"""
SELECT record_id,
       {amount("discounted_price")} AS price,
       {strict_price("discounted_price")} AS strict_price,
       {amount("actual_price")} AS original_price,
       CASE WHEN original_price > 0
            THEN round_even((original_price - price) / original_price * 100 * 100, 0) / 100 END AS discount_percent,
       {number("rating", "[0-9]+([.][0-9]+)?")} AS rating_value,
       {number("review_count", "[0-9,]+", "BIGINT")} AS review_count_value,
       {amount("percent_change")} AS percent_change_value
FROM {DISTINCT_RAW_LISTINGS}
"""

VALIDATED_RECORDS = rf"""
SELECT *,
       coalesce(nullif(regexp_extract(coalesce(product_id, product_link), '/dp/([A-Z0-9]{{10}})(?:/|$|\?)', 1), ''),
                nullif(coalesce(product_id, product_link), '')) AS clean_product_id,
       CASE WHEN coalesce(product_name, '') = '' THEN 'no_name'
            WHEN regexp_matches(product_name, '^[0-9]+{WHITESPACE_PATTERN}+[0-9]+{WHITESPACE_PATTERN}+[0-9]+') THEN 'session_name'
            WHEN clean_product_id IS NULL THEN 'no_id'
            ELSE 'valid' END AS verdict,
       {" + ".join(f'("{name}" IS NOT NULL)::INT' for name in SCRAPED_FIELDS)} AS size
FROM {DISTINCT_RAW_LISTINGS}
"""

VALIDATE_LISTINGS = f"""
SELECT record_id, run_id, data_source, category, clean_product_id, verdict FROM ({VALIDATED_RECORDS})
"""

DEDUP_LISTINGS = f"""
SELECT run_id, data_source, category, clean_product_id,
       list_reduce(list({{'id': record_id, 'size': size}} ORDER BY list_pos, record_id),
                   lambda held, later: CASE WHEN later.size >= held.size + 2 THEN later ELSE held END
       ).id AS kept_record_id,
       first(record_id ORDER BY size DESC, list_pos, record_id) AS fullest_record_id,
       count(*) AS record_count,
       min(list_pos) AS list_pos
FROM ({VALIDATED_RECORDS})
WHERE verdict = 'valid'
GROUP BY run_id, data_source, category, clean_product_id
"""

LISTINGS_WITH_TIMESTAMP = f"""
SELECT d.run_id, d.data_source, d.category, d.clean_product_id, r.record_id, d.list_pos, r.product_name,
       n.price, n.original_price, n.discount_percent, n.rating_value, n.review_count_value,
       CASE WHEN d.data_source = 'trends' THEN n.percent_change_value END AS percent_change_value,
       coalesce(r.is_prime, false) AS is_prime, r.scraped_at
FROM ({DEDUP_LISTINGS}) d
JOIN {DISTINCT_RAW_LISTINGS} r ON r.record_id = d.kept_record_id
JOIN ({PARSE_LISTING_NUMBERS}) n ON n.record_id = d.kept_record_id
"""

CLEAN_LISTINGS = f"SELECT * EXCLUDE (scraped_at) FROM ({LISTINGS_WITH_TIMESTAMP})"

COUPON_PRICES = rf"""
WITH advertised AS (
    SELECT l.*, TRY_CAST(regexp_extract(discount_percentage, '([0-9]+(\.[0-9]+)?)%', 1) AS DOUBLE) AS named,
           CASE WHEN discount_percentage ILIKE '%coupon%' AND named > 0 AND named <= 100 THEN named END AS coupon,
           CASE WHEN coupon IS NULL THEN price ELSE price * (100 - coupon) / 100 END AS final_price,
           CASE WHEN original_price > 0 THEN (original_price - final_price) / original_price * 100 END AS saved
    FROM ({CLEAN_LISTINGS}) l JOIN {DISTINCT_RAW_LISTINGS} USING (record_id)
)
SELECT run_id, data_source, category, clean_product_id, record_id, price, original_price, coupon AS coupon_percent,
       final_price, CASE WHEN abs(saved) < 1e-6 THEN 0 ELSE saved END AS total_discount_percent
FROM advertised
"""

REPAIR_BESTSELLER_RECORDS = rf"""
WITH linked AS (
    SELECT record_id, product_id AS old_id, product_name AS old_name, {absolute_url("product_link")} AS product_url,
           string_split(product_url, '/') AS parts,
           CASE WHEN starts_with(parts[-1], 'ref=') THEN parts[-2] ELSE parts[-1] END AS slug,
           regexp_extract_all(replace(split_part(slug, '?', 1), '-', ' '),
                              '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+') AS runs
    FROM {DISTINCT_RAW_LISTINGS}
    WHERE data_source = 'bestsellers'
)
SELECT record_id, product_url,
       coalesce(nullif(old_id, ''), {product_id_from_url("product_url")}) AS product_id,
       CASE WHEN coalesce(old_name, '') = '' AND len(parts) > 3
            THEN coalesce(array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN runs], ''), '')
            ELSE old_name END AS product_name,
       coalesce(old_id, '') = '' AND coalesce(product_id, '') <> '' AS id_filled,
       coalesce(old_name, '') = '' AND coalesce(product_name, '') <> '' AS name_filled
FROM linked
"""

FEED_PREVIEW = f"""
SELECT run_id, data_source, category,
       row_number() OVER (PARTITION BY run_id, data_source, category ORDER BY list_pos, record_id)::INT AS place,
       record_id,
       upper(category) AS heading,
       coalesce(product_name, 'Unknown Product') AS product_name,
       coalesce(string_split(product_id, '/')[list_position(string_split(product_id, '/'), 'dp') + 1], 'Unknown')
           AS shown_id,
       coalesce(discounted_price, 'N/A') AS price,
       CASE WHEN data_source = 'bestsellers' THEN coalesce(rating, 'N/A') END AS rating,
       CASE WHEN data_source = 'bestsellers' THEN coalesce(review_count, 'N/A') END AS review_count,
       CASE WHEN data_source = 'trends' THEN coalesce(percent_change, 'N/A') END AS percent_change,
       CASE WHEN data_source = 'new_releases' THEN coalesce(release_date, 'N/A') END AS release_date
FROM {DISTINCT_RAW_LISTINGS}
QUALIFY place <= 5
"""

FIELD_COMPLETENESS = f"""
WITH cells AS (
    SELECT scraped_at::DATE AS scrape_date, data_source,
           unnest({list(SCRAPED_FIELDS)}) AS field_name,
           unnest([{", ".join(f'"{name}"::VARCHAR' for name in SCRAPED_FIELDS)}]) AS text
    FROM {DISTINCT_RAW_LISTINGS}
)
SELECT scrape_date, data_source, field_name,
       count(*) AS record_count,
       count(*) - count(text) AS null_count,
       count(*) FILTER (regexp_full_match(text, '{WHITESPACE_PATTERN}*')) AS blank_count,
       (record_count - null_count - blank_count) / record_count AS filled_share
FROM cells
GROUP BY scrape_date, data_source, field_name
"""

TARGET_CATEGORY_COVERAGE = f"""
WITH selected AS (
    SELECT nav_pos, category_name, regexp_matches(category_name, 'Electronics|Books|Toys & Games') AS is_target
    FROM categories
    QUALIFY is_target OR (NOT bool_or(is_target) OVER () AND row_number() OVER (ORDER BY nav_pos) <= 3)
), wanted AS (
    SELECT *, unnest(['bestsellers', 'trends', 'new_releases']) AS data_source FROM selected
)
SELECT w.nav_pos, w.data_source, w.category_name, count(DISTINCT r.run_id) AS run_count,
       count(r.record_id) AS record_count, max(r.scraped_at) AS last_scraped_at
FROM wanted w
LEFT JOIN {DISTINCT_RAW_LISTINGS} r ON r.category = w.category_name AND r.data_source = w.data_source
GROUP BY ALL
"""

DAILY_CATEGORY_PRICES = f"""
SELECT scraped_at::DATE AS scrape_date, data_source, category, count(*) AS record_count, count(price) AS priced_count,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price,
       count(*) FILTER (is_prime) / count(*) AS prime_share
FROM (SELECT *, {amount("discounted_price")} AS price FROM {DISTINCT_RAW_LISTINGS})
GROUP BY ALL
"""
