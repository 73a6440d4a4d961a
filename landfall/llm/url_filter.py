"""Classify URLs using host and path allow/block lists and association rules mined from labelled URLs.

Itemsets of URL tokens are extended from conditional pattern bases, as in FP-growth, but level by level and with blocked
and allowed URLs counted together. An itemset is pruned as soon as no superset can be a minimal rule, whereas standard
FP-growth would enumerate every token subset of a long URL. Classification looks up rules in an inverted index.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    every,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from landfall.functions.text import fold_case, fold_name, named
from landfall.llm.columns import columns_except, text_or_empty
from landfall.operators.groups import with_lookup
from landfall.workspace import create_control_df, materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"

_URL = r"://([^/?#]*)([^?#]*)([^#]*)"


class ListRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths that start with `path`."""

    host: str
    path: str
    verdict: str


class MinedRule(NamedTuple):
    """An association rule that blocks URLs containing all of `tokens`.

    `n_blocked` and `confidence` are the count and fraction of matching labelled URLs that were blocked.
    """

    tokens: frozenset[str]
    confidence: float
    n_blocked: int


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return fold_case(regexp_extract(url, _URL, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(url, _URL, 2)


def url_tokens(url: Column) -> Column:
    """Extract a URL's distinct lowercase alphabetic tokens, each prefixed with `host:`, `path:` or `query:`."""

    def extract_tokens(part: str, group: int) -> Column:
        tokens = regexp_extract_all(
            lower(regexp_extract(url, _URL, group)), lit(r"\p{L}+"), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{part}:"), token))

    return array_distinct(
        concat(
            extract_tokens("host", 1),
            extract_tokens("path", 2),
            extract_tokens("query", 3),
        )
    )


def classify_urls(
    pages_df: DataFrame,
    list_rules: Sequence[ListRule],
    mined_rules: Sequence[MinedRule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's `host`, `path`, longest matching list `rule`, best `mined_rule` and `verdict`.

    List rules take precedence, with ties resolved in favour of blocking. Otherwise, a URL is blocked only if a mined
    rule matches. Null URLs and URLs without `://` have an empty host and path and are allowed. Duplicate rows get the
    same verdict, existing columns with the same names are replaced, and empty input returns no rows. Does not shuffle.
    """
    url = text_or_empty(url_col)
    parsed_df = pages_df.select(
        struct(
            *columns_except(pages_df, ("host", "path", "rule", "mined_rule", "verdict"))
        ).alias("row"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        (
            _best_mined_rule(url_tokens(url), mined_rules)
            if mined_rules
            else lit(None).cast("string")
        ).alias("mined_rule"),
    ).withColumn("listed", _longest_listed_rule(col("host"), col("path"), list_rules))
    verdict = coalesce(
        "listed.verdict", when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    )
    return parsed_df.select(
        "row.*", "host", "path", "listed.rule", verdict.alias("verdict"), "mined_rule"
    )


def mine_rules(
    labelled_df: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    min_support: float = 0.002,
    min_blocked: int = 5,
    min_confidence: float = 0.95,
) -> list[MinedRule]:
    """Mine all minimal rules from the distinct labelled URLs, best first. Null URLs and labels are ignored.

    A rule must match `min_blocked` blocked URLs and meet `min_support` (a fraction of all URLs) and `min_confidence`.
    It is minimal if no proper subset is also a rule. The search covers all tokens of all URLs with no limit on rule
    length, and only the resulting rules are collected to the driver.

    A frequent itemset is extended while it is below `min_confidence` and each token excludes an allowed URL that the
    other tokens match. A token that excludes none can be dropped from any superset without losing support or
    confidence.
    """
    examples_df = labelled_df.select(
        named(url_col).alias("url"), named(label_col).cast("boolean").alias("blocked")
    )
    is_confident = col("confidence") >= min_confidence
    rules = []
    with scratch_scope():
        examples_df = materialize(examples_df.dropna().distinct(), "examples")
        n_urls, n_allowed = examples_df.agg(
            count("url"), count_if(~col("blocked"))
        ).first()
        min_count = max(min_blocked, min_support * n_urls, 1)
        frontier_df = create_control_df(
            labelled_df.sparkSession,
            [([], n_allowed)],
            "tokens array<string>, n_allowed bigint",
        )
        bases_df = _build_initial_bases(examples_df, min_count)
        while not frontier_df.isEmpty():
            extended_df = _extend_pattern_bases(
                materialize(_sum_label_counts(bases_df, "tokens", "rest"), "bases")
            )
            scored_df = materialize(
                _score_frequent_itemsets(extended_df, frontier_df, min_count),
                "combinations",
            )
            rule_rows = (
                scored_df.filter(is_confident).select(*MinedRule._fields).collect()
            )
            rules += [
                MinedRule(frozenset(tokens), *metrics) for tokens, *metrics in rule_rows
            ]
            frontier_df = scored_df.filter(~is_confident & col("is_narrower"))
            flags_df = frontier_df.select("tokens", lit(True).alias("grows"))
            bases_df = with_lookup(
                extended_df.filter(size("rest") > 0), flags_df, ["tokens"], "rest"
            ).filter("grows")
    return sorted(
        rules, key=lambda rule: (-rule.confidence, -rule.n_blocked, sorted(rule.tokens))
    )


class _TokenIndex:
    """An inverted index of itemsets, each keyed only by its least frequent token."""

    def __init__(self, itemsets: Sequence[frozenset[str]]):
        token_counts = Counter(token for tokens in itemsets for token in tokens)
        self._by_token = defaultdict(list)
        for i, tokens in enumerate(itemsets):
            self._by_token[min(sorted(tokens), key=token_counts.get)].append(
                (i, tokens)
            )

    def within(self, tokens: Sequence[str]) -> list[int]:
        """Return the indices of the itemsets that are subsets of `tokens`."""
        token_set = set(tokens)
        return [
            i
            for token in token_set
            for i, itemset in self._by_token.get(token, ())
            if itemset <= token_set
        ]


def _build_initial_bases(examples_df: DataFrame, min_count: float) -> DataFrame:
    """Build the pattern base for the empty itemset.

    `rest` holds each URL's tokens that occur in at least `min_count` blocked URLs, rarest first.
    """
    tokens_df = examples_df.select(
        "url", "blocked", explode(url_tokens(col("url"))).alias("token")
    )
    counts_df = (
        tokens_df.filter("blocked").groupBy("token").agg(count("url").alias("rank"))
    )
    frequent_df = materialize(counts_df.filter(col("rank") >= min_count), "tokens")
    ranked_df = with_lookup(tokens_df, frequent_df, ["token"], "url").dropna(
        subset="rank"
    )
    sorted_tokens = sort_array(collect_list(struct("rank", "token")))["token"]
    transactions_df = ranked_df.groupBy("url", "blocked").agg(
        sorted_tokens.alias("rest")
    )
    return transactions_df.select(
        array().cast("array<string>").alias("tokens"),
        "rest",
        col("blocked").cast("bigint").alias("n_blocked"),
        (~col("blocked")).cast("bigint").alias("n_allowed"),
    )


def _sum_label_counts(bases_df: DataFrame, *keys: str) -> DataFrame:
    return bases_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_blocked", "n_allowed"))
    )


def _extend_pattern_bases(bases_df: DataFrame) -> DataFrame:
    """Build the next level's pattern bases: append each token of `rest` to `tokens`, keeping the suffix as `rest`."""
    return bases_df.select("*", posexplode("rest").alias("place", "token")).select(
        array_append("tokens", col("token")).alias("tokens"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        "n_blocked",
        "n_allowed",
    )


def _score_frequent_itemsets(
    extended_df: DataFrame, frontier_df: DataFrame, min_count: float
) -> DataFrame:
    """Return the frequent k-itemsets whose (k-1)-subsets are all in `frontier_df`, with their `confidence`.

    `is_narrower` is true if the itemset matches fewer allowed URLs than each of those subsets.
    """
    frequent_df = _sum_label_counts(extended_df, "tokens").filter(
        col("n_blocked") >= min_count
    )
    subsets = transform("tokens", lambda token: array_remove("tokens", token))
    subset_counts_df = frontier_df.select(
        col("tokens").alias("part"), col("n_allowed").alias("n_allowed_by_part")
    )
    joined_df = frequent_df.withColumn("part", explode(subsets)).join(
        subset_counts_df, "part"
    )
    stats_df = joined_df.groupBy(*frequent_df.columns).agg(
        count("part").alias("n_parts"),
        every(col("n_allowed") < col("n_allowed_by_part")).alias("is_narrower"),
    )
    confidence = col("n_blocked") / (col("n_blocked") + col("n_allowed"))
    return (
        stats_df.filter(col("n_parts") == size("tokens"))
        .drop("n_parts")
        .withColumn("confidence", confidence)
    )


def _longest_listed_rule(
    host: Column, path: Column, list_rules: Sequence[ListRule]
) -> Column:
    match_exprs = []
    for rule in sorted(
        list_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK),
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"{rule.verdict!r} is no verdict")
        is_match = concat(lit("."), host).endswith(
            f".{fold_name(rule.host)}"
        ) & path.startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        match_exprs.append(when(is_match, rule_struct))
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _best_mined_rule(tokens: Column, mined_rules: Sequence[MinedRule]) -> Column:
    """Return the first rule whose tokens all occur in the URL, formatted as a string."""
    index = _TokenIndex([rule.tokens for rule in mined_rules])
    rule_names = [" ".join(sorted(rule.tokens)) for rule in mined_rules]

    @arrow_udf("string")
    def match_mined_rule(token_lists: pa.Array) -> pa.Array:
        matches = map(index.within, token_lists.to_pylist())
        return pa.array(
            [rule_names[min(ranks)] if ranks else None for ranks in matches],
            pa.string(),
        )

    return match_mined_rule(tokens)
