"""Text helpers. Whitespace always means Unicode whitespace, including non-breaking spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"
CASED_LETTERS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether the text is neither null nor empty. Never returns null."""
    return column(text).isNotNull() & (column(text) != "")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or only whitespace. Returns null for null input."""
    text = column(text)
    # Fast path: most strings start with a visible ASCII character, and a comparison is far cheaper than a regex.
    return ~text.between("!", "~") & ~text.rlike(NOT_SPACE)


def extract_first_group(text: ColumnOrName, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if it is missing or empty."""
    return null_if_empty(F.regexp_extract(text, pattern, 1))


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, preserving plus signs. Text with malformed escapes is returned unchanged."""
    return F.coalesce(
        F.when(
            text.contains("%"),
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))),
        ),
        text,
    )


def words(text: ColumnOrName, min_length: int = 1) -> Column:
    """Split on whitespace and return the tokens with at least ``min_length`` code points, in order."""
    return F.regexp_extract_all(text, F.lit(f"{NOT_SPACE}{{{min_length},}}+"), 0)


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each run of cased letters, e.g. ``usb3c kid's`` becomes ``Usb3C Kid'S``."""
    runs = F.regexp_extract_all(
        text, F.lit(f"[{CASED_LETTERS}]++|[^{CASED_LETTERS}]++"), 0
    )
    capitalized_runs = F.transform(
        runs,
        lambda run: F.concat(
            F.upper(F.left(run, F.lit(1))), F.lower(F.substr(run, F.lit(2)))
        ),
    )
    return F.array_join(capitalized_runs, "")


def truncate_text(text: ColumnOrName, width: int) -> Column:
    """Truncate text to ``width`` code points for display, appending an ellipsis if it was longer."""
    text = column(text)
    return F.when(
        F.length(text) > width, F.concat(F.left(text, F.lit(width)), F.lit("..."))
    ).otherwise(text)
