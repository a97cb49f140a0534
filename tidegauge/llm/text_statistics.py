"""Counts that describe a text, computed within its row by built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tidegauge.llm.expressions import WORD_PATTERN, bind_once, null_to_empty, words

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3


def compute_text_statistics(text: Column | str) -> Column:
    """A struct of exact counts over the whole text; all are 0 for a null or empty one.

    - ``n_words``, ``word_chars``: runs of characters between ASCII white space, and their code points.
    - ``n_symbols``, ``n_capitals``, ``n_non_letters``: characters of these kinds in the words.
    - ``n_lines``, ``n_dup_lines``: lines with a word, and those of them that equal an earlier line.
    - ``n_repeat_words``: words that lie in a three-word window which occurs more than once.
    """
    text = null_to_empty(text)

    def counts(word_list: Column, lines: Column) -> Column:
        named = {
            "n_words": size(word_list),
            "word_chars": length(concat_ws("", word_list)),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\x20\x09-\x0D\p{L}\p{M}]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(word_list) > REPEAT_WINDOW, _count_repeated_ngrams(word_list)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return zip_with(array(words(text)), array(lines_with_words), counts)[0]


def _count_repeated_ngrams(word_list: Column) -> Column:
    """Sorting the windows puts equal ones side by side."""
    count = size(word_list) - (REPEAT_WINDOW - 1)
    shifted = [
        F.slice(word_list, shift + 1, count).alias(f"word{shift}")
        for shift in range(REPEAT_WINDOW)
    ]
    windows = arrays_zip(*shifted, sequence(lit(1), count).alias("start"))

    def same(one: Column, other: Column) -> Column:
        return (
            (one["word0"] == other["word0"])
            & (one["word1"] == other["word1"])
            & (one["word2"] == other["word2"])
        )

    def covered(ordered: Column) -> Column:
        repeated = F.filter(
            ordered,
            lambda window, at: same(window, get(ordered, at - 1))
            | same(window, get(ordered, at + 1)),
        )
        places = transform(
            repeated["start"],
            lambda start: sequence(start, start + (REPEAT_WINDOW - 1)),
        )
        return size(array_distinct(flatten(places)))

    return bind_once(sort_array(windows), covered)
