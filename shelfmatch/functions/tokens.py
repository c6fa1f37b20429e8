"""Tokenization and the term statistics used for scoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmatch.functions.text import lower_case, null_to_empty

# Unicode word boundaries (UAX #29) for alphabetic scripts. All quantifiers are possessive, which keeps
# the JVM's regex matcher from recursing, so a token can have any length.
_LETTERS = r"\p{L}[\p{L}\p{M}]*+"
_DIGITS = r"\p{Nd}++"
_WORD = rf"{_LETTERS}(?:[.:'’]{_LETTERS})*+"
_NUMBER = rf"{_DIGITS}(?:[.,;'’]{_DIGITS})*+"
# Fast path: most tokens have this form, which is much cheaper to match and ends where the full pattern would.
_PLAIN_ASCII_TOKEN = r"[a-z0-9]++(?![^ ])"
TOKEN_PATTERN = (
    rf"(?<!_)(?:{_PLAIN_ASCII_TOKEN}|(?! )_*+(?:(?:{_WORD}|{_NUMBER})_*+)++)"
)

# Lengths are exact up to 40. Longer ones are quantized to 24 plus the excess truncated to its four leading bits.
EXACT_LENGTH_LIMIT = 40
LENGTH_OFFSET = 24
LENGTH_BITS = 4


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase word and number tokens, in order. Null yields an empty array.

    ``Pé-Palito 1,80m d'água`` gives ``pé``, ``palito``, ``1,80m`` and ``d'água``. No
    stemming, accent folding or stop word removal is applied.
    """
    return F.regexp_extract_all(
        lower_case(null_to_empty(text)), F.lit(TOKEN_PATTERN), 0
    )


def distinct_tokens(text: Column | str) -> Column:
    return F.array_distinct(tokenize(text))


def has_token(text: Column | str) -> Column:
    """Return whether ``tokenize`` would produce at least one token. Null yields false."""
    return F.coalesce(F.regexp_like(text, F.lit(r"[\p{L}\p{Nd}]")), F.lit(False))


def stored_length(token_count: Column) -> Column:
    """Return the quantized field length used for scoring: 41 gives 40, 100 gives 96, 1000 gives 984."""
    excess = token_count - LENGTH_OFFSET
    step = F.call_function("shiftleft", F.lit(1), F.length(F.bin(excess)) - LENGTH_BITS)
    return F.when(token_count <= EXACT_LENGTH_LIMIT, token_count).otherwise(
        token_count - excess % step
    )


def count_terms(field_names: Column, token_lists: Column) -> Column:
    """Return one ``(field, term, tf, token_count)`` struct per distinct token in each field of a row.

    The arguments are parallel arrays. Term frequencies are computed within the row, as run lengths of the
    sorted tokens, so building postings needs no shuffle and stays O(n log n) on very long texts.
    """

    def count_field_terms(tokens: Column, field_idx: Column) -> Column:
        def build_term(token: Column, tf: Column) -> Column:
            name = F.get(field_names, field_idx)
            length = F.size(tokens)
            return F.struct(
                name.alias("field"),
                token.alias("term"),
                tf.alias("tf"),
                length.alias("token_count"),
            )

        def encode_runs(bounds: Column) -> Column:
            starts = F.array_remove(bounds, F.size(tokens))
            return F.transform(
                starts,
                lambda start, i: build_term(
                    F.get(tokens, start), F.get(bounds, i + 1) - start
                ),
            )

        positions = F.sequence(F.lit(0), F.size(tokens))
        bounds = F.filter(
            positions,
            lambda pos: ~F.get(tokens, pos).eqNullSafe(F.get(tokens, pos - 1)),
        )
        all_distinct = (F.size(tokens) < 2) | (
            F.size(F.array_distinct(tokens)) == F.size(tokens)
        )
        unit_tf_terms = F.transform(tokens, lambda token: build_term(token, F.lit(1)))
        return F.when(all_distinct, unit_tf_terms).otherwise(
            F.flatten(F.transform(F.array(bounds), encode_runs))
        )

    return F.flatten(
        F.transform(
            F.transform(token_lists, lambda tokens: F.sort_array(tokens)),
            count_field_terms,
        )
    )
