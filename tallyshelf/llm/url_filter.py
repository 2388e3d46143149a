"""URL filtering with allow and block patterns, using only DataFrame functions.

Testing every rule against every URL is infeasible for blocklists with millions of entries. Instead, each rule is
indexed by its literal token that occurs in the fewest URLs. Joining on a URL's tokens then yields a few candidate
rules, and only their regular expressions are evaluated.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.llm.frames import (
    ascii_lower,
    join_aggregate,
    with_lookup,
    extract_words,
    working_space,
)
from tallyshelf.sources.scratch import materialize

ACTIONS = ("allow", "block")

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# An alphanumeric run next to a wildcard may be only part of a URL token, so it cannot be a join key.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
# Catch-all token added to every URL. It is the join key for rules with no literal token.
_ANY_URL = "*"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (action, rule) pairs. Long lists are better read from files."""
    rows = F.array(
        *(
            F.struct(F.lit(action).alias("action"), F.lit(rule).alias("rule"))
            for action, rule in rules
        )
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(rows.cast("array<struct<action: string, rule: string>>"))
    )


def parse_host_and_path(url: Column | str) -> dict[str, Column]:
    """Extract `host` (from the first `://` up to `/`, `?` or `#`, with A-Z lowercased) and `path` (up to `?` or `#`)."""
    url_text, pattern = F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)"
    return {
        "host": ascii_lower(F.regexp_extract(url_text, pattern, 1)),
        "path": F.regexp_extract(url_text, pattern, 2),
    }


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` for each page's `url`, and the `verdict` (allow or block).

    `rules` has the columns `action` and `rule`. A rule such as `example.com/en/` matches its host and all
    subdomains when the URL's path starts with the rule's. `*` matches any characters within the host or within
    the path. The longest rule takes precedence; ties prefer block over allow, then the last in code point order.

    A page with no matching rule gets a null `rule` and the `default` verdict. So does one whose URL is null or lacks
    `://`; its host and path are empty. Duplicate pages are preserved, rules are deduplicated, rules with a null
    field are ignored, and an unknown action fails the job.
    """
    if default not in ACTIONS:
        raise ValueError(
            f"the default verdict must be one of {ACTIONS}, not {default!r}"
        )
    parsed_pages = pages.withColumns(parse_host_and_path("url"))
    with working_space(pages.sparkSession) as persist_result:
        unique_urls = materialize(
            parsed_pages.select("host", "path")
            .filter(F.concat("host", "path") != "")
            .distinct()
        )
        tokens = F.array_append(
            _tokens(F.col("host"), F.col("path"), _TOKEN_PATTERN), _ANY_URL
        )
        postings = unique_urls.select("host", "path", F.explode(tokens).alias("token"))
        candidates = postings.join(materialize(index_rules(rules, postings)), "token")
        precedence = F.struct(F.length("rule").alias("length"), "action", "rule")
        best_matches = persist_result(
            candidates.filter(F.regexp_like(F.concat("host", "path"), "regex"))
            .groupBy(F.struct("host", "path").alias("key"))
            .agg(F.max(precedence).alias("value"))
        )

    def resolve_verdict(match: Column) -> Column:
        return F.struct(
            match["rule"].alias("rule"),
            F.coalesce(match["action"], F.lit(default)).alias("verdict"),
        )

    return with_lookup(
        parsed_pages,
        F.struct("host", "path"),
        best_matches,
        resolve_verdict,
        ["rule", "verdict"],
    )


def index_rules(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each rule with its `regex` and its join key, the `token` of the rule that is rarest in `postings`."""
    host = ascii_lower(F.substring_index("rule", "/", 1))
    path = F.substring("rule", F.length(host) + 1, F.length("rule"))
    unknown_action_error = F.raise_error(
        F.concat(F.lit("unknown action in a URL rule: "), "action")
    )
    # A rule's path is a prefix match, so treat it as ending in a wildcard.
    literal_tokens = _tokens(host, F.concat(path, F.lit("*")), _WHOLE_TOKEN_PATTERN)
    # In a path, the first match after a wildcard is sufficient, so use an atomic group to avoid backtracking.
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*$1"),
        F.lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, "(?>.*?$1)"),
    )
    rule_tokens = rules.dropna(subset=["action", "rule"]).select(
        F.when(F.col("action").isin(*ACTIONS), F.col("action"))
        .otherwise(unknown_action_error)
        .alias("action"),
        "rule",
        regex.alias("regex"),
        F.explode_outer(literal_tokens).alias("token"),
    )
    rarest_token = F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"]
    return (
        join_aggregate(rule_tokens, postings.groupBy("token").count(), "token", "left")
        .groupBy("action", "rule", "regex")
        .agg(F.coalesce(rarest_token, F.lit(_ANY_URL)).alias("token"))
    )


def _tokens(host: Column, path: Column, pattern: str) -> Column:
    """Return the distinct host and path tokens. Path tokens are prefixed with a slash to avoid collisions."""
    path_tokens = F.transform(
        extract_words(path, pattern), lambda token: F.concat(F.lit("/"), token)
    )
    return F.array_union(extract_words(host, pattern), path_tokens)


def _wildcard_to_regex(pattern: Column, replacement: str) -> Column:
    """Escape `pattern`, then substitute `replacement` for each `*` and the literal text after it (captured as `$1`)."""
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+([^*]*)", replacement)
