"""Classify URLs with a host and path access list, falling back to association rules mined from labelled URLs.

FP-growth generates candidate itemsets: sets of tokens that are frequent among blocked URLs. Those that meet the
confidence threshold become rules. Rules are matched through an inverted index keyed on each rule's rarest token,
so a URL is only compared with rules it could match. Everything runs on the JVM.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskline.llm.expressions import ascii_lower, extract_matches
from duskline.operators.joins import join_lookup
from duskline.scratch import materialize, materialized

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULE_SCHEMA = "items array<string>, support long, confidence double"


@dataclass(frozen=True)
class AccessListEntry:
    """An allow or block verdict for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MiningConfig:
    """Rule mining thresholds: support (as a fraction and a count of blocked URLs), confidence and tokens per rule.

    FP-growth enumerates every subset of a frequent basket, so it only runs on URLs with at most ``basket_size``
    frequent tokens. Itemsets in longer baskets are grown by joins, which can stop at ``max_items``. The resulting
    rules do not depend on ``basket_size``.
    """

    min_support: float = 0.01
    min_count: int = 5
    min_confidence: float = 0.95
    max_items: int = 3
    basket_size: int = 12


def url_parts(url: Column) -> dict[str, Column]:
    """Extract ``host`` (ASCII-lowercased), ``path`` and ``query``; all are empty if the URL is null or lacks ``://``."""
    host, path, query = (
        F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))
        for group in (1, 2, 3)
    )
    return {"host": ascii_lower(host), "path": path, "query": query}


def url_tokens(url: Column) -> Column:
    """Return a URL's sorted, distinct alphabetic tokens, each prefixed with its URL part, e.g. ``path:news``."""

    def tokenize_part(name: str, part: Column) -> Column:
        words = extract_matches(ascii_lower(part), r"\p{L}+")
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.array_sort(
        F.array_distinct(
            F.concat(
                *(tokenize_part(name, part) for name, part in url_parts(url).items())
            )
        )
    )


def apply_access_list(
    pages: DataFrame, entries: Sequence[AccessListEntry]
) -> DataFrame:
    """Match each page against the access list.

    Returns ``page_id``, ``url``, ``host``, ``path``, the longest matching ``rule`` and its ``verdict``. The last
    two are null if no entry matches.
    """
    parts = url_parts(F.col("url"))
    parsed = pages.select(
        "page_id", "url", parts["host"].alias("host"), parts["path"].alias("path")
    )
    host = F.col("host")
    best_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    for entry in sorted(
        entries, key=lambda entry: (len(entry.host + entry.path), entry.verdict)
    ):
        is_match = ((host == entry.host) | host.endswith(f".{entry.host}")) & F.col(
            "path"
        ).startswith(entry.path)
        outcome = F.struct(
            F.lit(entry.host + entry.path).alias("rule"),
            F.lit(entry.verdict).alias("verdict"),
        )
        best_match = F.when(is_match, outcome).otherwise(best_match)
    return parsed.withColumn("choice", best_match).select(*parsed.columns, "choice.*")


def mine_rules(labelled: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine blocking rules from rows of ``url`` and ``verdict``.

    Returns ``items`` (rarest first), ``support`` and ``confidence``. Rows with a null verdict are ignored, and
    rules that are supersets of another rule are pruned.
    """
    examples = labelled.filter(F.col("verdict").isNotNull())
    baskets = examples.groupBy(url_tokens(F.col("url")).alias("tokens")).agg(
        F.count_if(F.col("verdict") == BLOCK).alias("blocked"),
        F.count("*").alias("urls"),
    )
    with materialized(baskets) as baskets:
        min_count = max(
            config.min_count, math.ceil(config.min_support * _count_blocked(baskets)), 1
        )
        candidates = _candidate_itemsets(examples, baskets, min_count, config)
        stats = (
            _join_matching_rules(baskets, candidates)
            .groupBy("items")
            .agg(
                F.sum("blocked").alias("support"),
                (F.sum("blocked") / F.sum("urls")).alias("confidence"),
            )
        )
        rules = materialize(
            stats.filter(
                (F.col("support") >= min_count)
                & (F.col("confidence") >= config.min_confidence)
            )
        )
    supersets = _join_matching_rules(
        rules.select(F.col("items").alias("tokens")), rules
    ).filter("size(tokens) > size(items)")
    return materialize(
        rules.join(
            supersets.select(F.col("tokens").alias("items")), "items", "left_anti"
        )
    )


def classify_urls(
    pages: DataFrame, entries: Sequence[AccessListEntry], rules: DataFrame
) -> DataFrame:
    """Classify every row of ``pages`` (``page_id``, ``url``), including rows with null or duplicate values.

    Returns ``page_id``, ``host``, ``path``, the access list ``rule``, ``verdict`` and ``mined_rule``, the tokens of
    the matching mined rule with the highest confidence. The access list takes precedence; otherwise a URL is
    blocked if it matches a mined rule. Ties between entries of equal length resolve to block. Other input columns
    are ignored.
    """
    checked = apply_access_list(pages, entries).withColumn(
        "basket", F.array_join(url_tokens(F.col("url")), " ")
    )
    baskets = (
        checked.select("basket").distinct().withColumn("tokens", F.split("basket", " "))
    )
    best_rule = F.array_join(
        F.max(F.struct("confidence", "support", "items"))["items"], " "
    ).alias("mined_rule")
    with_rules = join_lookup(
        checked,
        _join_matching_rules(baskets, rules).groupBy("basket").agg(best_rule),
        ["basket"],
        "left",
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    )
    return with_rules.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "mined_rule"
    )


def _count_blocked(baskets: DataFrame) -> int:
    return baskets.agg(F.sum("blocked")).first()[0] or 0


def _candidate_itemsets(
    examples: DataFrame, baskets: DataFrame, min_count: int, config: MiningConfig
) -> DataFrame:
    """Return candidate itemsets, including every minimal rule supported by at least ``min_count`` blocked URLs.

    Such a rule either occurs more than ``long_threshold`` times in long baskets, or gets the remaining support from
    short baskets.
    """
    tokens = baskets.withColumn("token", F.explode("tokens"))
    counts = materialize(
        tokens.groupBy("token")
        .agg(F.sum("blocked").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    frequent = F.sort_array(F.collect_list("token")).alias("frequent")
    with materialized(
        tokens.join(counts, "token").groupBy(*baskets.columns).agg(frequent)
    ) as pruned:
        pruned = pruned.withColumn("is_long", F.size("frequent") > config.basket_size)
        long_blocked_count = _count_blocked(pruned.filter("is_long"))
        long_threshold = min(long_blocked_count, min_count // 2)
        blocked_urls = examples.filter(F.col("verdict") == BLOCK).select(
            url_tokens(F.col("url")).alias("tokens")
        )
        short_baskets = blocked_urls.join(
            pruned.filter("NOT is_long"), "tokens"
        ).select(F.col("frequent").alias("items"))
        with materialized(short_baskets) as transactions:
            itemsets = _fp_growth(transactions, min_count - long_threshold).filter(
                F.size("items") <= config.max_items
            )
            if long_blocked_count > long_threshold:
                itemsets = itemsets.union(
                    _grow_itemsets_by_joins(
                        pruned.withColumn("tokens", F.col("frequent")),
                        long_threshold,
                        config,
                    )
                )
            return materialize(_sort_items_by_frequency(itemsets, counts))


def _sort_items_by_frequency(itemsets: DataFrame, counts: DataFrame) -> DataFrame:
    """Deduplicate itemsets and sort each one's ``items`` by ascending token count ``n``."""
    tokens = itemsets.select(
        F.sort_array("items").alias("combination"), F.explode("items").alias("token")
    )
    sorted_items = F.sort_array(
        F.collect_set(F.struct(-F.col("n"), "token")), asc=False
    )["token"].alias("items")
    return (
        tokens.join(counts, "token")
        .groupBy("combination")
        .agg(sorted_items)
        .select("items")
    )


def _fp_growth(transactions: DataFrame, min_count: int) -> DataFrame:
    if (total := transactions.count()) < min_count:
        return transactions.limit(0)
    return (
        FPGrowth(minSupport=(min_count - 0.5) / total)
        .fit(transactions)
        .freqItemsets.select("items")
    )


def _grow_itemsets_by_joins(
    baskets: DataFrame, long_threshold: int, config: MiningConfig
) -> DataFrame:
    """Find high-confidence itemsets that occur in more than ``long_threshold`` blocked URLs with long baskets.

    Itemsets are grown level-wise, appending one token at a time in sort order. An itemset is not extended if it
    already meets the confidence threshold or matches as many URLs as its parent, as it cannot lead to a minimal rule.
    """

    def count_and_prune(occurrences: DataFrame) -> DataFrame:
        totals = occurrences.groupBy("items", "before").agg(
            F.sum(F.when(F.col("is_long"), F.col("blocked"))).alias("in_long"),
            F.sum("urls").alias("fits"),
            (F.sum("blocked") / F.sum("urls") >= config.min_confidence).alias(
                "confident"
            ),
        )
        return materialize(
            totals.filter(
                (F.col("in_long") > long_threshold)
                & ~F.col("fits").eqNullSafe(F.col("before"))
            )
        )

    singletons = baskets.withColumn("token", F.explode("tokens"))
    itemsets = level = count_and_prune(
        singletons.withColumns(
            {"items": F.array("token"), "before": F.lit(None).cast("long")}
        )
    )
    remaining_tokens = F.expr(
        "slice(tokens, int(array_position(tokens, element_at(items, -1))) + 1, size(tokens))"
    )
    for _ in range(config.max_items - 1):
        frontier = level.filter("NOT confident").select(
            "items", F.col("fits").alias("before")
        )
        extended = _join_matching_rules(baskets, frontier).withColumn(
            "token", F.explode(remaining_tokens)
        )
        level = count_and_prune(
            extended.withColumn("items", F.array_append("items", F.col("token")))
        )
        itemsets = itemsets.union(level)
    return itemsets.filter("confident").select("items")


def _join_matching_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``baskets`` to every rule whose ``items`` are a subset of its ``tokens``."""
    inverted_index = rules.withColumn("token", F.col("items")[0])
    candidates = baskets.withColumn("token", F.explode("tokens")).join(
        inverted_index, "token"
    )
    return candidates.filter(F.size(F.array_except("items", "tokens")) == 0).drop(
        "token"
    )
