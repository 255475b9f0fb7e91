"""Text formatting for display and normalisation for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketstrata.functions.numbers import round_half_away

# HTML special characters and their entities. The ampersand must come first to avoid double escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def escape_html(text: Column) -> Column:
    """Escape untrusted text for use in HTML; null becomes the empty string."""
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.coalesce(text, F.lit(""))


def format_two_decimals(value: Column, plus: str = "") -> Column:
    """Format a number with exactly two decimals, keeping the sign it had before rounding; null stays null."""
    sign = F.when(value < 0, "-").when(value >= 0, plus)
    return F.concat(sign, F.format_string("%.2f", round_half_away(F.abs(value), 2)))


def normalise_text(text: Column) -> Column:
    """Normalise text to lowercase alphanumeric tokens separated by single spaces."""
    return F.lower(F.trim(F.regexp_replace(text, _WORD_SEPARATOR_PATTERN, " ")))


def words(text: Column) -> Column:
    """Return the tokens of ``normalise_text`` as an array, which is empty if the text has no words."""
    return F.array_remove(F.split(normalise_text(F.coalesce(text, F.lit(""))), " "), "")
