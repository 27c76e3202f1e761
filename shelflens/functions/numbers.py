"""Column expressions that parse numbers from scraped text.

Each parser takes the first match of its pattern and returns null if it cannot be cast to the target type. Signs,
suffixes and locale are ignored: ``-35%`` parses as 35, a review count of ``1.2K`` as 1, and ``12,99`` as 1299.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflens.functions.text import SPACE, ColumnOrName, column, extract_first_group

# Number and date formats used by the shop.
AMOUNT_PATTERN = r"[0-9,]+\.?[0-9]*"
STRICT_PRICE_PATTERN = r"[0-9,]+\.[0-9]+"
RATING_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
COUNT_PATTERN = r"[0-9,]+"
PERCENTAGE_PATTERN = r"([0-9]+(?:\.[0-9]+)?)%"
STAR_RATING_PATTERN = rf"^{SPACE}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)){SPACE}*out of"
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
REVIEW_DATE_PATTERN = rf"((?:{MONTHS}) [0-9]{{1,2}}, [0-9]{{4}})"


def _extract_digits(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    # Failed casts throw internally in Spark, which is slow, so convert the most common failure (no match) to null first.
    return F.nullif(
        F.replace(F.regexp_extract(text, pattern, group), F.lit(",")), F.lit("")
    )


def _to_finite_double(digits: Column) -> Column:
    return F.nullif(digits.try_cast("double"), F.lit(float("inf")))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount, e.g. ``$1,299.99`` as 1299.99. For a range, return the first number."""
    return _to_finite_double(_extract_digits(text, AMOUNT_PATTERN))


def parse_strict_price(text: ColumnOrName) -> Column:
    """The first number with decimals: ``3 offers from $9.99`` is 9.99, and ``$10`` is null."""
    return _to_finite_double(_extract_digits(text, STRICT_PRICE_PATTERN))


def parse_rating(text: ColumnOrName) -> Column:
    """``4.5 out of 5 stars`` is 4.5. The range isn't checked."""
    return _to_finite_double(_extract_digits(text, RATING_PATTERN))


def parse_count(text: ColumnOrName) -> Column:
    """Parse a count, e.g. ``1,234 ratings`` as 1234."""
    return _extract_digits(text, COUNT_PATTERN).try_cast("long")


def parse_percent_change(text: ColumnOrName) -> Column:
    """Parse the magnitude of a trending product's percent change, e.g. ``1,250%`` as 1250."""
    return parse_amount(text)


def parse_coupon(text: ColumnOrName) -> Column:
    """Parse a coupon percentage, e.g. ``15% off with coupon`` as 15.

    Returns null unless the text mentions a coupon and its first percentage is in the range (0, 100].
    """
    percent = _extract_digits(text, PERCENTAGE_PATTERN, 1).try_cast("double")
    return F.when(
        column(text).rlike("(?i)coupon") & (percent > 0) & (percent <= 100), percent
    )


def parse_review_rating(text: ColumnOrName) -> Column:
    """Parse a review's star rating. Stricter than `parse_rating`: requires a leading number and ``out of 5``."""
    return F.when(
        column(text).contains("out of 5"),
        _to_finite_double(_extract_digits(text, STAR_RATING_PATTERN, 1)),
    )


def parse_review_date(text: ColumnOrName) -> Column:
    """Parse the first date formatted like ``March 5, 2024``. Returns null if it is missing or invalid."""
    month, day, year = (
        F.get(F.split(extract_first_group(text, REVIEW_DATE_PATTERN), ",? "), i)
        for i in range(3)
    )
    month_number = F.array_position(F.lit(MONTHS.split("|")), month).cast("string")
    return F.concat(year, F.lit("-"), month_number, F.lit("-"), day).try_cast("date")


def discount_rate(price: ColumnOrName, original: ColumnOrName) -> Column:
    """Return the discount as a percentage of the original price.

    The result is negative if the price increased, and null unless the original price is positive.
    """
    original = column(original)
    return F.try_divide(original - column(price), F.when(original > 0, original)) * 100


def discount_percent(price: ColumnOrName, original: ColumnOrName) -> Column:
    """Return `discount_rate` rounded to two decimal places, using half-even rounding."""
    return F.rint(discount_rate(price, original) * 100) / 100


def bin_values(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the index of the bin ``(edges[i], edges[i + 1]]`` containing the value, or null if out of range."""
    value = column(value)
    return F.coalesce(
        *(
            F.when((value > low) & (value <= high), i)
            for i, (low, high) in enumerate(pairwise(edges))
        )
    )
