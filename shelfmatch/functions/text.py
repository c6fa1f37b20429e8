"""Text cleaning. All functions propagate nulls unless documented otherwise."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"
UNICODE_SPACE = ASCII_SPACE + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Stop words that marketplaces add to titles and that carry no product information.
NOISE_TERMS = ("OUTLET", "ANUNCIO", "OLD")

# JSON fragment left in cells that were exported as {"items":["..."]}.
JSON_MARKER = '"items":'

# ASCII replacements and the letters that fold to them. Uppercase forms fold to the uppercase replacement.
CASED_ASCII_FOLDS = {
    "a": "àáâãäåāăą",
    "e": "èéêëēĕėęě",
    "i": "ìíîïĩīĭį",
    "o": "òóôõöōŏőø",
    "u": "ùúûüũūŭůűų",
    "y": "ýÿŷ",
    "c": "çćĉċč",
    "d": "đď",
    "n": "ñńņň",
    "s": "śŝşš",
    "t": "ţťŧ",
    "z": "źżž",
    "ae": "æ",
    "oe": "œ",
}
# Letters that fold in lowercase only, and standalone accents, which are removed.
UNCASED_ASCII_FOLDS = {"n": "ŉ", "s": "ſ", "ss": "ß"}
STANDALONE_ACCENTS = "`´ˆ˜¨"

ASCII_FOLDS = {
    **{
        letter: replacement
        for replacement, letters in CASED_ASCII_FOLDS.items()
        for letter in letters
    },
    **{
        letter.upper(): replacement.upper()
        for replacement, letters in CASED_ASCII_FOLDS.items()
        for letter in letters
    },
    **{letter: replacement for replacement, letter in UNCASED_ASCII_FOLDS.items()},
}

_WORD_CHARACTER = r"\p{L}\p{Nd}_\p{Mn}"
# Left word boundary. A combining mark is part of a word only when it follows a letter.
_BEFORE_WORD = rf"(?:^|[^{_WORD_CHARACTER}])\p{{Mn}}*+|[\p{{Nd}}_]\p{{Mn}}++"


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with ``''`` so that null and empty strings group together."""
    return F.coalesce(text, F.lit(""))


def upper_case(text: Column | str) -> Column:
    """Convert to uppercase regardless of JVM locale. A Turkish locale would map ``i`` to a dotted capital."""
    return F.upper(F.replace(text, F.lit("i"), F.lit("I")))


def lower_case(text: Column | str) -> Column:
    """Convert to lowercase, avoiding the Turkish JVM locale's special rules for ``I`` and ``İ``."""
    return F.lower(
        F.replace(
            F.replace(text, F.lit("I"), F.lit("i")), F.lit("İ"), F.lit("İ".lower())
        )
    )


def strip(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_SPACE))


def trim_cell(text: Column | str) -> Column:
    """Trim a cell and convert an empty result to null, as all loaders do."""
    return empty_to_null(strip(text))


def collapse_spaces(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, r"\s{2,}|[\t-\r]", " ")


def fold_accents(text: Column | str) -> Column:
    """Replace the letters in ``ASCII_FOLDS`` with their ASCII equivalents, preserving case.

    This uses a fixed mapping, not Unicode decomposition, so other letters and combining marks are unchanged.
    """
    single_char_folds = {
        letter: replacement
        for letter, replacement in ASCII_FOLDS.items()
        if len(replacement) == 1
    }
    folded = F.translate(
        text,
        "".join(single_char_folds) + STANDALONE_ACCENTS,
        "".join(single_char_folds.values()),
    )
    for letter, replacement in ASCII_FOLDS.items():
        if letter not in single_char_folds:
            folded = F.replace(folded, F.lit(letter), F.lit(replacement))
    return folded


def clean_text(text: Column | str) -> Column:
    """Keep only ASCII letters, digits and spaces, treating hyphens as word separators.

    Punctuation is removed after whitespace is collapsed, so ``A & B`` keeps two spaces. Accented
    letters are removed along with punctuation, so fold them first.
    """
    collapsed = F.regexp_replace(F.replace(text, F.lit(JSON_MARKER)), r"[\s-]+", " ")
    return F.trim(
        F.array_join(F.regexp_extract_all(collapsed, F.lit("[A-Za-z0-9 ]+"), 0), "")
    )


def remove_terms(
    text: Column | str,
    terms: Sequence[str] = NOISE_TERMS,
    *,
    case_sensitive: bool = False,
    regex: bool = False,
) -> Column:
    """Remove whole-word occurrences of ``terms``, then collapse whitespace without trimming.

    Terms are literal unless ``regex`` is set. Word boundaries are matched explicitly because the behavior of
    ``\\b`` next to an accented letter differs between Java versions.
    """
    alternation = "|".join(
        term if regex else re.escape(term)
        for term in sorted(terms, key=len, reverse=True)
        if term
    )
    if not alternation:
        return collapse_spaces(text)
    flags = "" if case_sensitive else "i"
    pattern = f"({_BEFORE_WORD})(?{flags}:{alternation})(?![{_WORD_CHARACTER}])"
    return collapse_spaces(F.regexp_replace(text, pattern, "$1"))


def equals_normalized(left: Column | str, right: Column | str) -> Column:
    """Test two strings for equality, ignoring case and surrounding whitespace. False if either is null."""
    left_key, right_key = (
        lower_case(F.btrim(column, F.lit(UNICODE_SPACE))) for column in (left, right)
    )
    return F.coalesce(left_key == right_key, F.lit(False))
