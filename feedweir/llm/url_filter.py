"""URL filtering with host and path allow/block rules, using only built-in Spark functions.

Matching on a host suffix and a path prefix is a non-equi join that would compare every URL with
every rule. Instead, each URL is exploded into a few lookup keys (a host suffix followed by a
directory prefix), and each rule is indexed under a single key. The join key is the first four bytes
of the key's SHA-256 digest; the full digest and the rule's path then verify the match.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    right,
    sha2,
    size,
    split,
    startswith,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
    zeroifnull,
)

from feedweir.llm.batches import temp_column_name
from feedweir.llm.lookups import LookupTable

ALLOW, BLOCK = "allow", "block"


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first `://` up to `/`, `?` or `#`; empty if absent."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to `?` or `#`; empty if absent."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` based on each row's `url`.

    A rule is a row of (host, path, verdict). It matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest rule takes precedence; ties prefer a block, then the
    longer host. If no rule matches, `rule` is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Rules with a
    null field or an empty host are ignored. The number of lookup keys per URL is bounded by the
    longest rules, regardless of URL length. All input rows, including duplicates, are preserved, as
    are all columns except those overwritten by the new ones. Empty input produces empty output.
    """
    index = _build_rule_index(rules)
    url_key = temp_column_name("scope")
    parsed = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    host, path = _truncate_host_and_path(index.rows)
    keyed = parsed.withColumn(url_key, _digest(concat(host, path)))
    # Deduplicate URLs that no rule can distinguish, which reduces host skew before any shuffle.
    distinct_urls = keyed.select(
        url_key, host.alias("host"), path.alias("path")
    ).distinct()

    matches = index.join_to(
        _explode_lookup_keys(distinct_urls), "prefix", "inner"
    ).where((col("digest") == col("rule_digest")) & startswith("path", "rule_path"))
    precedence = struct(
        length("rule"), col("verdict") == BLOCK, -length("rule_path"), "rule", "verdict"
    )
    best_matches = matches.groupBy(url_key).agg(F.max(precedence).alias("winner"))
    verdicts = LookupTable.store(
        best_matches.select(url_key, "winner.rule", "winner.verdict"),
        "verdicts",
        octet_length("rule"),
    )
    with_verdicts = verdicts.join_to(keyed, url_key).drop(url_key)
    return with_verdicts.withColumn("verdict", coalesce("verdict", lit(default)))


def _digest(key: Column) -> Column:
    return unhex(sha2(key, 256))


def _build_rule_index(rules: DataFrame) -> LookupTable:
    """Index each rule by the digest of its host and its path up to the last `/`."""
    host = _lower_ascii(col("host"))
    digest = _digest(concat(host, regexp_extract("path", "(?s)^.*/", 0)))
    valid_rules = (
        rules.select("host", "path", "verdict").dropna().where(col("host") != "")
    )
    indexed_rules = valid_rules.select(
        substring(digest, 1, 4).alias("prefix"),
        digest.alias("rule_digest"),
        col("path").alias("rule_path"),
        concat(host, "path").alias("rule"),
        "verdict",
    )
    return LookupTable.store(
        indexed_rules.distinct(), "rules", 2 * octet_length("rule")
    )


def _truncate_host_and_path(index: DataFrame) -> tuple[Column, Column]:
    """Return the `host` suffix and `path` prefix needed to evaluate the longest rules."""
    rule_host = left("rule", length("rule") - length("rule_path"))
    sizes = size(split(rule_host, r"\.")), length(rule_host), length("rule_path")
    max_labels, max_host_len, max_path_len = index.agg(
        *[zeroifnull(F.max(n)) for n in sizes]
    ).first()
    # Keep one extra character to check that a rule's host starts at a label boundary.
    host = right(substring_index("host", ".", -max_labels), lit(max_host_len + 1))
    return host, left("path", lit(max_path_len))


def _explode_lookup_keys(urls: DataFrame) -> DataFrame:
    """Return one row per (host suffix, directory prefix) pair, keyed by `digest` and `prefix`."""
    suffixes = expr(
        "transform(sequence(1, size(split(host, '[.]'))), n -> substring_index(host, '.', -n))"
    )
    directories = expr(
        "transform(sequence(0, size(split(path, '/')) - 1),"
        " n -> if(n = 0, '', substring_index(path, '/', n) || '/'))"
    )
    exploded = urls.withColumn("suffix", explode(suffixes))
    exploded = exploded.withColumn("folder", explode(directories))
    hashed = exploded.withColumn("digest", _digest(concat("suffix", "folder")))
    return hashed.withColumn("prefix", substring("digest", 1, 4)).drop(
        "host", "suffix", "folder"
    )
