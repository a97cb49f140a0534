"""Hash-based URL matching against allowlists and blocklists of any size.

A rule consists of a host and a path prefix. Each URL is expanded into the candidates that a rule could
equal: a suffix of its host followed by a prefix of its path. Matching then becomes an equi-join on the
first few bytes of each candidate's SHA-256, and each match is verified against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tidegauge.llm.expressions import ascii_lower, bind_once, null_to_empty
from tidegauge.sources.sizing import broadcast_if_small, prepare_skewed_join

RULES_SCHEMA = "host string, path string, verdict string"
ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    id_column: str = "page_id",
) -> DataFrame:
    """Return each row's id, the ``host`` and ``path`` of its ``url``, the best matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with ASCII letters lowercased; the path
    follows up to a ``?`` or ``#``. A rule matches its host and all subdomains if the URL path starts with the
    rule's path. The longest rule takes precedence; ties go to ``block``, then to the longer host. If no rule
    matches, as for a null URL or one without ``://``, the rule is null and the verdict is ``default``.

    Rules without a host or verdict are ignored. A null rule path is treated as empty and matches every path.
    Duplicate rules and rows are allowed, and other columns are ignored.
    """
    rules = rules.select(
        ascii_lower("host").alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    )
    rules = rules.filter("host <> '' AND verdict IS NOT NULL")
    # Only try the host depths and path lengths that occur in the rules. The longest rule bounds their number.
    depths, lengths = rules.agg(
        collect_set(F.size(_split_host_labels("host"))), collect_set(length("path"))
    ).first()
    rule = concat("host", "path")
    precedence = struct(
        length(rule),
        col("verdict") == BLOCK,
        length("host"),
        rule.alias("rule"),
        "verdict",
    )
    rule_index = rules.groupBy(
        _hash_host_and_path("host", "path").alias("rule_digest")
    ).agg(F.max(precedence).alias("precedence"))

    urls = pages.select(
        col(id_column).alias("id"),
        ascii_lower(regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 1)).alias(
            "host"
        ),
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 2).alias("path"),
    )
    candidates = (
        urls.withColumn("suffix", explode(_host_suffixes("host", depths)))
        .withColumn("prefix", explode(_path_prefixes("path", lengths)))
        .select("host", "path", _hash_host_and_path("suffix", "prefix").alias("digest"))
    )
    join_condition = substring("digest", 1, prefix_bytes) == substring(
        "rule_digest", 1, prefix_bytes
    )
    verified_precedence = when(col("digest") == col("rule_digest"), col("precedence"))
    prefix_matches = candidates.join(broadcast_if_small(rule_index), join_condition)
    best_matches = prefix_matches.groupBy("host", "path").agg(
        F.max(verified_precedence).alias("winner")
    )
    return urls.join(
        prepare_skewed_join(best_matches), ["host", "path"], "left"
    ).select(
        col("id").alias(id_column),
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _split_host_labels(host: str) -> Column:
    return split(host, r"\.")


def _host_suffixes(host: str, depths: list[int]) -> Column:
    def build_suffixes(labels: Column) -> Column:
        return transform(
            _filter_sizes_up_to(depths, F.size(labels)),
            lambda n: array_join(F.slice(labels, -n, n), "."),
        )

    return bind_once(_split_host_labels(host), build_suffixes)


def _path_prefixes(path: str, lengths: list[int]) -> Column:
    return transform(
        _filter_sizes_up_to(lengths, length(path)), lambda n: left(path, n)
    )


def _filter_sizes_up_to(sizes: list[int], max_size: Column) -> Column:
    return F.filter(
        lit(sorted(sizes)).cast("array<int>"), lambda size: size <= max_size
    )


def _hash_host_and_path(host: str, path: str) -> Column:
    """Return the SHA-256 of the host and path. Hosts never contain a slash, so it is an unambiguous separator."""
    return unhex(sha2(concat_ws("/", host, path), 256))
