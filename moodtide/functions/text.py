"""Text normalization and tokenization applied before matching.

Stored scores and reports depend on these rules, including their quirks, so any change makes new results
incomparable with historical ones.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters to fold, keyed by their ASCII replacement. Lowercase "ü" is not included.
ACCENT_VARIANTS = {
    "a": "áàäÁÀÄ",
    "e": "éèëÉÈË",
    "i": "íìïÍÌÏ",
    "o": "óòöÓÒÖ",
    "u": "úùÚÙÜ",
    "n": "ñÑ",
    "c": "çÇ",
}

# Punctuation stripped from search queries. All other symbols are kept and interpreted as regex syntax.
QUERY_PUNCTUATION = ".,/:;()#?¿!¡'"

# Matches URL-like text. The scheme is optional and the path allows spaces, so "wait... what" matches, as do words
# following a URL. Without a scheme, a match must start at a token boundary, keeping long tokens linear-time.
_URL_HOST_PATTERN = r"(?:https?://|(?<![a-z0-9.-]))[a-z0-9.-]+[.][a-z.]{2,6}"
URL_PATTERN = rf"{_URL_HOST_PATTERN}[a-z0-9_/ .-]*"

# Same as URL_PATTERN, but does not consume the words after the URL.
URL_NO_SPACES_PATTERN = rf"{_URL_HOST_PATTERN}[a-z0-9_/.-]*"

# Every URL matches this prefilter. It is much cheaper than the full pattern and rules out most posts.
_URL_PREFILTER_PATTERN = r"\.\S\S"

_FOLD_FROM = "".join(ACCENT_VARIANTS.values()) + string.ascii_uppercase
_FOLD_TO = (
    "".join(plain * len(accented) for plain, accented in ACCENT_VARIANTS.items())
    + string.ascii_lowercase
)
_SPACE_AND_CONTROLS = "".join(map(chr, range(ord(" ") + 1)))


def fold_case_and_accents(text: Column) -> Column:
    """Fold the letters in ``ACCENT_VARIANTS`` to ASCII and lowercase A-Z. Other characters are unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _FOLD_FROM, _FOLD_TO)
    )


def _fold_and_strip_urls(text: Column) -> Column:
    return F.when(
        text.rlike(_URL_PREFILTER_PATTERN),
        F.regexp_replace(fold_case_and_accents(text), URL_PATTERN, " "),
    ).otherwise(fold_case_and_accents(text))


def strip_non_word_chars(folded_text: Column) -> Column:
    """Reduce folded text to tokens of a-z, 0-9 and _, separated by single spaces."""
    # On folded text \W equals [^a-z0-9_], but the bracket form is many times slower on the JVM across multiple cores.
    return F.trim(F.regexp_replace(folded_text, r"\W+", " "))


def normalize_content(text: Column) -> Column:
    """Normalize a post or watchlist term for matching: fold case and accents, strip URLs and non-word characters."""
    return strip_non_word_chars(_fold_and_strip_urls(text))


def normalize_query(query: Column) -> Column:
    """Normalize a search query for matching, storage and counting. A null query becomes the empty string."""
    cleaned = _fold_and_strip_urls(F.coalesce(query, F.lit("")))
    return F.btrim(
        F.regexp_replace(cleaned, rf"[\s{QUERY_PUNCTUATION}]+", " "),
        F.lit(_SPACE_AND_CONTROLS),
    )


def query_pattern(normalized_query: Column) -> Column:
    """Convert a normalized query to a Java regex, dropping a single leading +, as in "+1"."""
    return F.regexp_replace(normalized_query, r"^\+", "")


def is_valid_pattern(pattern: Column) -> Column:
    """Check that a regex compiles on the JVM, where it will run. An invalid pattern does not fail the task."""
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()


def split_words(norm: Column) -> Column:
    """Split normalized text into words, preserving order. An empty string yields an empty array."""
    return F.array_remove(F.split(norm, " "), "")


def distinct_words(norm: Column) -> Column:
    """Return the distinct words in normalized text."""
    return F.array_except(F.split(norm, " "), F.array(F.lit("")))


def word_ngrams(words: Column, n: int) -> Column:
    """Return all n-grams of a word array as space-separated strings."""

    def build_ngram(last_word: Column, start_index: Column) -> Column:
        prefix_parts = [
            part
            for offset in range(n - 1)
            for part in (words[start_index + offset], F.lit(" "))
        ]
        return F.concat(*prefix_parts, last_word)

    return F.transform(F.slice(words, n, F.size(words)), build_ngram)


def contains_term(norm: Column, term: Column) -> Column:
    """Check whether text contains a term on word boundaries. Text equal to the term does not count as a match."""
    space = F.lit(" ")
    return (norm != term) & F.contains(
        F.concat(space, norm, space), F.concat(space, term, space)
    )


def extract_prefixed_names(text: Column, prefix: str) -> Column:
    """Extract the distinct folded names following ``prefix`` ("#" or "@"), ignoring prefixes inside a word."""
    return F.array_distinct(
        F.regexp_extract_all(
            fold_case_and_accents(text), F.lit(rf"{prefix}(?<!\w{prefix})(\w+)"), 1
        )
    )


def sql_string_literal(value: str) -> str:
    """Return a SQL string literal, hex-encoded so that no part of the value can be parsed as SQL syntax."""
    return f"string(X'{value.encode().hex()}')"
