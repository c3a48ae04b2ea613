"""Expressions for cleaning place names, category labels and zip prefixes."""

from collections.abc import Sequence

UNKNOWN = "unknown"

# The lookbehind keeps matching linear-time on long runs of internal whitespace.
_OUTER_WHITESPACE_PATTERN = r"r'(?U)\A\s+|(?<!\s)\s++\z'"
_LETTER_OR_OTHER_RUN_PATTERN = r"r'\p{L}+|\P{L}+'"
_LEADING_LETTER_PATTERN = r"r'\A\p{L}'"
_ZIP_PATTERN = r"r'(?U)\A\s*+([0-9]{1,5})\s*+\z'"


def strip_whitespace(text: str) -> str:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return f"regexp_replace({text}, {_OUTER_WHITESPACE_PATTERN}, '')"


def title_case(text: str) -> str:
    """Capitalise each run of letters. Unlike ``initcap``, this handles D'Alva and Vila-Nova."""
    # Lowercase the whole run because the Greek final sigma depends on the preceding letters.
    rest = "substr(lower(run), length(lower(left(run, 1))) + 1)"
    cased = (
        f"if(run RLIKE {_LEADING_LETTER_PATTERN}, upper(left(run, 1)) || {rest}, run)"
    )
    runs = f"regexp_extract_all({text}, {_LETTER_OR_OTHER_RUN_PATTERN}, 0)"
    return f"array_join(transform({runs}, run -> {cased}), '')"


def clean_city(city: str) -> str:
    """Trim and title-case a city; null becomes 'unknown', which no cleaned name can equal."""
    return f"coalesce({title_case(strip_whitespace(city))}, '{UNKNOWN}')"


def clean_state(state: str) -> str:
    """Trim and uppercase a state; null becomes 'unknown'."""
    return f"coalesce(upper({strip_whitespace(state)}), '{UNKNOWN}')"


def format_category_label(category: str) -> str:
    """Format a category code as a readable label: health_beauty becomes Health Beauty."""
    return title_case(strip_whitespace(f"replace({category}, '_', ' ')"))


def pad_zip_prefix(prefix: str) -> str:
    """Restore a zip prefix's leading zeros; null unless the input has one to five digits."""
    return f"lpad(nullif(regexp_extract({prefix}, {_ZIP_PATTERN}, 1), ''), 5, '0')"


def nth_name(names: Sequence[str], position: str) -> str:
    """Return the name at a 1-based position; null if the position is null."""
    return f"elt({position}, {', '.join(map(repr, names))})"
