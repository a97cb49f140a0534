"""Regex patterns and string helpers for addresses, hashes and free text."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    exists,
    lit,
    lower,
    nullif,
    when,
)

# Anchor with \A and \z, because ^ and $ would accept a trailing newline.
DIGITS = r"\A[0-9]+\z"
POSITIVE_DIGITS = r"\A0*+[1-9][0-9]*\z"
UINT256_DIGITS = r"\A[0-9]{1,78}\z"
ADDRESS = r"\A0x[0-9a-fA-F]{40}\z"

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Lowercase English and Chinese phrases indicating that a briefing rules out, or reports, an anomaly.
NO_ANOMALY_PHRASES = ("no anomaly", "no significant", "未发现显著异常")
ANOMALY_PHRASES = ("anomal", "abnormal", "irregular", "异常", "显著")


def strip_whitespace(text: Column | str) -> Column:
    """Trim Unicode whitespace from both ends. By default Spark only trims spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def normalize_tx_hash(raw_hash: Column) -> Column:
    """Normalize a user-entered transaction hash to the lowercase, 0x-prefixed receipt format; null if empty."""
    prefixed = when(raw_hash.startswith("0x"), raw_hash).when(
        raw_hash != "", concat(lit("0x"), raw_hash)
    )
    return lower(prefixed)


def reports_anomaly(text: Column | str) -> Column:
    """Return whether a briefing's text reports an anomaly. A no-anomaly phrase anywhere takes precedence."""

    def indicates_anomaly(lowercased: Column) -> Column:
        has_negation, has_anomaly = (
            reduce(or_, map(lowercased.contains, phrases))
            for phrases in (NO_ANOMALY_PHRASES, ANOMALY_PHRASES)
        )
        return has_anomaly & ~has_negation

    # Bind the text to a lambda variable so it is lowercased once rather than once per phrase.
    return exists(array(lower(coalesce(text, lit("")))), indicates_anomaly)
