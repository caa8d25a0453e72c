"""String normalization and comparison helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column

# All Unicode whitespace characters, including non-breaking spaces; the highest is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Lowercase accented letters and the ASCII equivalents printed on receipts.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor ''. Whitespace-only strings count as non-empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def trim_columns(*names: str) -> list[Column]:
    """Trim leading and trailing spaces (U+0020 only) from columns, preserving their names."""
    return [F.trim(name).alias(name) for name in names]


def strip(text: ColumnOrName) -> Column:
    """Strip all leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def lower_and_strip(text: ColumnOrName) -> Column:
    """Lowercase and strip a string, preserving accents."""
    return strip(F.lower(text))


def normalize_words(text: ColumnOrName) -> Column:
    """Normalize a string to lowercase, unaccented alphanumeric words separated by spaces."""
    unaccented = F.translate(
        F.regexp_replace(F.lower(text), r"\p{M}", ""), ACCENTED, UNACCENTED
    )
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def normalize_alphanumeric(text: ColumnOrName) -> Column:
    """Apply `normalize_words` and remove the spaces."""
    return F.replace(normalize_words(text), F.lit(" "), F.lit(""))


def is_digits(text: ColumnOrName) -> Column:
    """Check whether a string is non-empty and contains only ASCII digits."""
    return as_column(text).rlike(r"\A[0-9]+\z")


def edit_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the normalized Levenshtein similarity, `1 - distance / max_length`.

    The result is 0 if either string is null or both are empty.
    """
    max_length = F.greatest(F.length(left), F.length(right))
    return F.coalesce(
        1 - F.try_divide(F.levenshtein(left, right), max_length), F.lit(0.0)
    )
