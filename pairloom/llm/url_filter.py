"""Filter URLs against allowlists and blocklists using a Bloom filter cascade.

Each URL expands to a few candidate keys: each domain suffix combined with each path prefix whose
length matches a rule's. The cascade is built over the candidate keys of all pages, so it has no
false positives for them. Classification is then a projection with no join or shuffle, and is not
affected by skew when one host dominates the corpus.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    struct,
    substring,
    transform,
    xxhash64,
)

from pairloom.llm.bloom_cascade import BloomCascade
from pairloom.llm.common.expressions import ascii_lower, bind
from pairloom.llm.common.rows import unique_column_name, text_or_empty
from pairloom.sources.folders import materialize

VERDICTS = ("allow", "block")
MAX_RULES_PER_CASCADE = 2_000_000

_RULE_TYPE = "STRUCT<verdict: STRING, host: STRING, path: STRING>"
_SHAPE_TYPE = "STRUCT<verdict: STRING, labels: INT, path_length: INT>"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small DataFrame of ``(verdict, host, path)`` rules. Read large lists from files."""
    return spark.range(1, numPartitions=1).select(
        inline(_literal_rows(rules, _RULE_TYPE))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_rules_per_cascade: int = MAX_RULES_PER_CASCADE,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has a ``verdict`` (allow or block), a ``host`` and a ``path`` that is empty or starts
    with a slash. A rule matches its host and all subdomains when its path is a prefix of the URL's
    path. The longest rule takes precedence; ties go to the longer host, then to block. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is
    ASCII-lowercased. The path extends from there to the next ``?`` or ``#``. Both are empty if the
    URL is null or has no ``://``. URLs are not truncated. The result depends only on the URL, so
    nulls in other columns and duplicate rows do not affect it. Existing columns with the same
    names are overwritten, and empty input produces an empty result. A null rule path is treated
    as empty, rules without a host or verdict are ignored, and any other malformed rule raises
    ``ValueError``.

    Each cascade is sent to every executor, so its size is capped: larger rule lists are
    hash-partitioned across several cascades, which are applied sequentially.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rules = _normalize_rules(rules)
    shapes = (
        rules.groupBy("verdict", _count_host_labels(col("host")), length("path"))
        .count()
        .collect()
    )
    num_cascades = max(
        1, math.ceil(sum(shape["count"] for shape in shapes) / max_rules_per_cascade)
    )
    candidates = _candidate_rules(
        _literal_rows((shape[:3] for shape in shapes), _SHAPE_TYPE)
    )

    pages = pages.withColumns(_url_parts())
    universe = pages.select(explode(candidates["key"]).alias("key"))
    universe_size = pages.count() * len(shapes)
    rule_keys = rules.select(
        _rule_key(col("verdict"), concat("host", "path")).alias("key")
    )
    best_match_col = unique_column_name(pages, "best")
    for cascade_idx in range(num_cascades):
        cascade_keys = rule_keys.filter(
            pmod(xxhash64("key"), lit(num_cascades)) == cascade_idx
        )
        best_match = _best_matching_rule(
            candidates, BloomCascade.build(cascade_keys, universe, universe_size)
        )
        if cascade_idx:
            pages = materialize(pages, "judged-urls")
            best_match = greatest(best_match_col, best_match)
        pages = pages.withColumn(best_match_col, best_match)
    verdict = coalesce(col(best_match_col)["verdict"], lit(default))
    return pages.withColumns(
        {"rule": col(best_match_col)["rule"], "verdict": verdict}
    ).drop(best_match_col)


def _url_parts() -> dict[str, Column]:
    url, pattern = text_or_empty("url"), "://([^/?#]*)([^?#]*)"
    return {
        "host": bind(regexp_extract(url, pattern, 1), ascii_lower),
        "path": regexp_extract(url, pattern, 2),
    }


def _normalize_rules(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        "verdict",
        ascii_lower(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
    ).filter(col("verdict").isNotNull() & (col("host") != ""))
    is_valid = (
        col("verdict").isin(*VERDICTS)
        & ~col("host").contains("/")
        & substring("path", 1, 1).isin("", "/")
    )
    if malformed := rules.filter(~is_valid).first():
        raise ValueError(f"malformed URL rule: {malformed}")
    return rules


def _count_host_labels(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _rule_key(verdict: Column, rule: Column) -> Column:
    return concat_ws(" ", verdict, rule)


def _candidate_rules(shapes: Column) -> Column:
    """Build a page's candidate rules, at most one per shape (verdict, label count, path length).

    Struct fields are ordered by precedence, so the maximum candidate has the highest priority.
    """

    def build_page_candidates(page: Column) -> Column:
        def is_applicable(shape: Column) -> Column:
            path_long_enough = shape["path_length"] <= length(page["path"])
            return path_long_enough & (shape["labels"] <= page["labels"])

        def build_candidate(shape: Column) -> Column:
            domain = call_function(
                "substring_index", page["host"], lit("."), -shape["labels"]
            )
            rule = concat(domain, substring(page["path"], 1, shape["path_length"]))
            return struct(
                length(rule).alias("length"),
                shape["labels"].alias("labels"),
                shape["verdict"].alias("verdict"),
                rule.alias("rule"),
                _rule_key(shape["verdict"], rule).alias("key"),
            )

        return transform(F.filter(shapes, is_applicable), build_candidate)

    return bind(
        struct("host", "path", _count_host_labels(col("host")).alias("labels")),
        build_page_candidates,
    )


def _best_matching_rule(candidates: Column, cascade: BloomCascade) -> Column:
    return array_max(
        F.filter(candidates, lambda candidate: cascade.contains(candidate["key"]))
    )


def _literal_rows(rows: Iterable[tuple], row_type: str) -> Column:
    return array(*(struct(*map(lit, row)) for row in rows)).cast(f"ARRAY<{row_type}>")
