"""URL allowlists and blocklists, matched by hash prefix."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.joins import broadcast_if_small
from tripstrata.sources.scratch import stage

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _parse_urls(pages_df: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return pages_df.select(
        "page_id", _lower_ascii(host).alias("host"), path.alias("path")
    )


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _compile_rules(rules_df: DataFrame) -> DataFrame:
    """Return one row per rule string with its verdict and shape (host label count, path length, trailing slash)."""
    is_valid_verdict = F.col("verdict").isin(*VERDICTS)
    verdict = F.when(is_valid_verdict, F.col("verdict")).otherwise(
        F.raise_error(F.lit("a rule must allow or block"))
    )
    non_null_rules_df = rules_df.filter(
        F.col("host").isNotNull() & F.col("verdict").isNotNull()
    )
    grouped_rules = non_null_rules_df.groupBy(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    return grouped_rules.agg(F.max(verdict).alias("verdict")).select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
        F.col("path").endswith("/").alias("is_folder"),
    )


def _expand_url_expressions(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Explode each URL into digests of the host-suffix and path-prefix pairs that match a rule's shape."""
    label_counts, folder_lengths, other_lengths = rules_df.agg(
        F.collect_set("labels"),
        F.collect_set(F.when(F.col("is_folder"), F.col("path_length"))),
        F.collect_set(F.when(~F.col("is_folder"), F.col("path_length"))),
    ).first()

    def to_int_array(values: list[int]) -> Column:
        return F.lit(values).cast("array<int>")

    path = F.col("path")
    suffixes = F.transform(
        to_int_array(label_counts),
        lambda n: F.call_function("substring_index", "host", F.lit("."), -n),
    )
    slash_positions = F.filter(
        to_int_array(folder_lengths), lambda n: F.substring(path, n, 1) == "/"
    )
    prefixes = F.transform(
        F.concat(slash_positions, to_int_array(other_lengths)),
        lambda n: F.left(path, n),
    )
    return (
        urls_df.withColumn("suffix", F.explode(F.array_distinct(suffixes)))
        .withColumn("prefix", F.explode(F.array_distinct(prefixes)))
        .select(*urls_df.columns, _digest(F.concat("suffix", "prefix")).alias("digest"))
    )


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return the `host`, `path`, matching `rule` and `verdict` for each row of `pages_df` (page_id, url).

    A rule (host, path, verdict) matches its host and all subdomains if the URL's path starts with the
    rule's path. Each URL is expanded into host-suffix and path-prefix expressions. These are joined to the
    rules on the first `prefix_bytes` of their SHA-256, and matches are verified against the full digest.

    The longest rule string takes precedence, with ties broken by the longer host. A rule listed with both
    verdicts resolves to block. Rules with a null host or verdict are ignored, and a null path matches
    every path. Unmatched URLs get a null rule and the `default` verdict. A null URL, or one without
    `://`, has an empty host and path. Duplicate rows and null ids are classified normally, and empty
    input returns no rows.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    urls_df = _parse_urls(pages_df)
    compiled_rules_df = stage(_compile_rules(rules_df))
    hashed_rules_df = broadcast_if_small(
        compiled_rules_df.withColumn("rule_digest", _digest(F.col("rule")))
    )
    prefix_matches = F.substring("digest", 1, prefix_bytes) == F.substring(
        "rule_digest", 1, prefix_bytes
    )
    precedence = F.struct(F.length("rule"), "labels", "rule", "verdict")
    best_matches_df = (
        _expand_url_expressions(urls_df, compiled_rules_df)
        .join(hashed_rules_df, prefix_matches)
        .groupBy(F.struct(*urls_df.columns).alias("page"))
        .agg(
            F.max(F.when(F.col("digest") == F.col("rule_digest"), precedence)).alias(
                "winner"
            )
        )
    )
    classified_df = urls_df.join(
        stage(best_matches_df), F.struct(*urls_df.columns) == F.col("page"), "left"
    )
    return classified_df.select(
        *urls_df.columns,
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )
