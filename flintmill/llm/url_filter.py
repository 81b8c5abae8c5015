"""URL filtering with allowlist/blocklist rules and association rules mined from labelled data.

FP-growth finds the URL token sets that frequently co-occur with a verdict. Those with enough
support and confidence become rules (Liu, Hsu and Ma, 1998), which are matched against each URL
map-side using an inverted index. Classification requires no shuffle.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import chain, combinations
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import case_when, all_not_null, record
from flintmill.llm.documents import null_to_empty, with_struct_fields
from flintmill.llm.tasks import broadcast, per_text_udf
from flintmill.llm.urls import url_host, url_path, url_tokens
from flintmill.operators.joins import join_lookup
from flintmill.workspace import materialize, materialize_counted

ALLOW, BLOCK = "allow", "block"
# Maximum number of itemsets to collect and broadcast. Mining fails rather than truncating.
MAX_CANDIDATES = 250_000

# Maximum tokens per transaction, because FP-growth enumerates every subset of a frequent itemset.
_TRANSACTION_TOKENS = 9


class ListedRule(NamedTuple):
    """An allowlist or blocklist entry for a host and its subdomains, with `path` as a prefix."""

    verdict: str
    host: str
    path: str = "/"


class MinedRule(NamedTuple):
    """A verdict for URLs containing all `tokens`; `support` counts the labelled URLs that agree."""

    tokens: tuple[str, ...]
    verdict: str
    support: int
    confidence: float


class InvertedIndex:
    """Finds the itemsets contained in a URL. Each itemset is indexed by its rarest token."""

    def __init__(self, itemsets: Sequence[tuple[str, ...]]):
        token_counts = Counter(chain.from_iterable(itemsets))
        self._postings = defaultdict(list)
        for idx, tokens in enumerate(itemsets):
            self._postings[min(tokens, key=token_counts.get)].append(
                (idx, frozenset(tokens))
            )

    def contained_in(self, tokens: Sequence[str]) -> list[int]:
        """Return the indices of the itemsets that are subsets of `tokens`."""
        token_set = set(tokens)
        candidates = chain.from_iterable(
            self._postings.get(token, ()) for token in token_set
        )
        return [idx for idx, itemset in candidates if itemset <= token_set]


def _build_transactions(baskets: DataFrame, max_tokens: int) -> DataFrame:
    """Split baskets into short `items` transactions covering every `max_tokens`-token combination.

    The `tokens` are split into chunks, and each combination of `max_tokens` chunks forms a
    transaction together with the `verdict`. A short basket therefore yields one transaction. A
    long one may overcount an itemset, but never misses one.
    """
    chunk_size = max(_TRANSACTION_TOKENS // max_tokens, 1)
    n_chunks = F.greatest(
        F.ceil(F.size("tokens") / chunk_size), F.lit(max_tokens)
    ).cast("int")
    with_chunk = F.concat(
        "items", F.slice("tokens", F.col("chunk") * chunk_size + 1, chunk_size)
    )
    df = baskets.withColumns({"items": F.array("verdict"), "chunk": F.lit(-1)})
    for n_remaining in range(max_tokens, 0, -1):
        later_chunks = F.sequence(F.col("chunk") + 1, n_chunks - n_remaining)
        df = df.withColumn("chunk", F.explode(later_chunks)).withColumn(
            "items", with_chunk
        )
    return df.select("items")


def _find_candidate_itemsets(
    examples: DataFrame, min_count: int, max_tokens: int
) -> list[tuple]:
    """Return a superset of the itemsets seen with one verdict in at least `min_count` examples."""
    occurrences = examples.select(
        "example", "verdict", F.explode("tokens").alias("token")
    )
    token_stats = occurrences.groupBy("token").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("example")).alias("holders")
    )
    frequent = materialize(token_stats.filter(F.col("n") >= min_count))
    representatives = frequent.groupBy("n", "holders").agg(
        F.min("token").alias("token")
    )
    baskets = (
        join_lookup(occurrences, representatives.select("token"), ["token"], "inner")
        .groupBy("example", "verdict")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    )
    transactions, n_transactions = materialize_counted(
        _build_transactions(baskets, max_tokens)
    )
    if n_transactions < min_count:
        return []

    mined = (
        FPGrowth(minSupport=(min_count - 0.5) / n_transactions)
        .fit(transactions)
        .freqItemsets
    )
    tokens = F.sort_array(F.array_except("items", F.lit([ALLOW, BLOCK])))
    is_candidate = F.size("items").between(3, max_tokens + 1) & (
        F.size(tokens) < F.size("items")
    )
    combined = mined.filter(is_candidate).select(tokens.alias("tokens"))
    itemsets = (
        combined.union(frequent.select(F.array("token")))
        .limit(MAX_CANDIDATES + 1)
        .toArrow()
    )
    if len(itemsets) > MAX_CANDIDATES:
        raise ValueError(
            f"over {MAX_CANDIDATES:,} token sets are frequent; raise min_support"
        )
    return sorted(set(map(tuple, itemsets["tokens"].to_pylist())))


def _evaluate_rules(examples: DataFrame, itemsets: list[tuple]) -> list[MinedRule]:
    """Compute support and confidence per itemset and verdict, using all tokens of all examples."""
    index = broadcast(examples.sparkSession, InvertedIndex(itemsets))
    match_udf = per_text_udf(
        lambda _, tokens: index.value.contained_in(tokens), "array<int>"
    )
    counts = (
        examples.select(
            "verdict", F.explode(match_udf("url", "tokens")).alias("number")
        )
        .groupBy("number")
        .agg(F.count("*"), F.count_if(F.col("verdict") == BLOCK))
    )
    return [
        MinedRule(itemsets[idx], verdict, support, support / n_matches)
        for idx, n_matches, n_blocked in counts.collect()
        for verdict, support in ((ALLOW, n_matches - n_blocked), (BLOCK, n_blocked))
    ]


def _prune_redundant_rules(rules: list[MinedRule]) -> list[MinedRule]:
    """Drop rules whose confidence doesn't exceed that of a rule with a subset of their tokens."""
    confidence = {(rule.tokens, rule.verdict): rule.confidence for rule in rules}

    def improves_confidence(rule: MinedRule) -> bool:
        sizes = range(1, len(rule.tokens))
        subsets = chain.from_iterable(combinations(rule.tokens, size) for size in sizes)
        return all(
            confidence.get((sub, rule.verdict), 0) < rule.confidence for sub in subsets
        )

    return list(filter(improves_confidence, rules))


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_count: int = 5,
    min_confidence: float = 0.8,
    max_rule_tokens: int = 3,
) -> list[MinedRule]:
    """Mine rules from `url` and boolean `blocked` columns, ignoring rows where either is null.

    A rule must be supported by at least `min_count` examples and a `min_support` fraction of all
    examples. Rules are sorted by highest confidence, then highest support, then fewest tokens.
    Empty input yields no rules.

    All tokens of all URLs are considered. Tokens that occur in exactly the same examples are
    indistinguishable, so multi-token rules use the first in sort order as their representative.
    Raises `ValueError` if there are more than `MAX_CANDIDATES` frequent itemsets.
    """
    tokenized = labelled.filter(all_not_null("url", "blocked")).select(
        "url",
        F.monotonically_increasing_id().alias("example"),
        F.when(F.col("blocked"), BLOCK).otherwise(ALLOW).alias("verdict"),
        url_tokens("url").alias("tokens"),
    )
    examples, n_examples = materialize_counted(tokenized)
    min_count = max(min_count, math.ceil(min_support * n_examples), 1)
    strong_rules = [
        rule
        for rule in _evaluate_rules(
            examples, _find_candidate_itemsets(examples, min_count, max_rule_tokens)
        )
        if rule.support >= min_count and rule.confidence >= min_confidence
    ]
    return sorted(
        _prune_redundant_rules(strong_rules),
        key=lambda rule: (-rule.confidence, -rule.support, len(rule.tokens), rule),
    )


def _match_longest_listed_rule(rules: Sequence[ListedRule]) -> Column:
    def matches(rule: ListedRule) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        return in_domain & F.col("path").startswith(rule.path)

    def build_result(name: str | None, verdict: str | None) -> Column:
        return record(
            rule=F.lit(name).cast("string"), verdict=F.lit(verdict).cast("string")
        )

    ordered = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    cases = (
        (matches(rule), build_result(rule.host + rule.path, rule.verdict))
        for rule in ordered
    )
    return case_when(cases, build_result(None, None))


def _apply_mined_rules(
    spark: SparkSession, rules: Sequence[MinedRule], default: str
) -> Column:
    broadcast_rules = broadcast(
        spark, (rules, InvertedIndex([rule.tokens for rule in rules]))
    )

    def classify(_: str, tokens: list[str], listed_verdict: str | None) -> tuple:
        ranked_rules, index = broadcast_rules.value
        if listed_verdict or not (matches := index.contained_in(tokens)):
            return listed_verdict or default, None, None
        best_rule = ranked_rules[min(matches)]
        return best_rule.verdict, " ".join(best_rule.tokens), best_rule.confidence

    udf = per_text_udf(
        classify, "struct<verdict: string, mined_rule: string, confidence: double>"
    )
    return udf(null_to_empty("url"), url_tokens("url"), "verdict")


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule] = (),
    mined_rules: Sequence[MinedRule] = (),
    default: str = ALLOW,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence` for each `url`.

    The longest matching listed rule takes precedence, with block rules winning ties, and is
    recorded in `rule`. Otherwise the first matching mined rule applies and is recorded in
    `mined_rule` with its `confidence`. Unmatched URLs get the `default` verdict, as do null URLs
    and those without `://`, whose host and path are empty. Rows are classified independently, and
    empty input yields empty output.
    """
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    matched = with_struct_fields(parsed, _match_longest_listed_rule(listed_rules))
    return with_struct_fields(
        matched, _apply_mined_rules(pages.sparkSession, mined_rules, default)
    )
