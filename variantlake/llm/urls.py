"""Classify URLs by explicit rules, falling back to association rules mined from labelled URLs."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_remove,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_entries,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from variantlake.functions.text import collect_sorted_set
from variantlake.operators.frames import evaluate_once, lookup_side, stage_lookup
from variantlake.sources.outputs import empty_frame
from variantlake.sources.scratch import stage, stage_with_metrics

# The item that represents the label in a transaction. It has no colon, so it can't collide with a token.
_BLOCKED = "blocked"
_CANDIDATE_RULES_SCHEMA = "items array<string>, confidence double, blocked_urls bigint"
_RULES_SCHEMA = "items array<string>, confidence double, support double, key string"
_MEMBERS_SCHEMA = "token string, item string, urls bigint"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for turning itemsets of URL tokens into blocking rules.

    An itemset must occur in at least `min_count` blocked URLs, making up at least `min_support` of all labelled
    URLs, and at least `min_confidence` of the URLs containing it must be blocked. All tokens of a URL are used.

    FP-growth enumerates every subset of a frequent itemset, so long baskets are first projected on their rarest
    items, until no frequent itemset of the remaining items exceeds `fp_growth_items`. This doesn't affect the rules.
    """

    min_support: float = 0.01
    min_count: int = 3
    min_confidence: float = 0.9
    fp_growth_items: int = 10


@dataclass(frozen=True)
class MinedRules:
    """Blocking rules over *items*. An item matches any of a group of tokens that occur in the same labelled URLs.

    `rules` has items, confidence, support and `key`, the rarest of the items. `members` maps each token of
    those items to its item and its `urls` count. A few long URL templates can produce billions of token
    combinations, but only a few item-level rules.
    """

    rules: DataFrame
    members: DataFrame

    def with_best(self, urls: DataFrame, tokens: Column) -> DataFrame:
        """Return each distinct row with a `mined` struct: the confidence, support and tokens of its best matching rule."""
        rule_index = stage_lookup(
            self.rules, row_bytes=2 * octet_length(concat_ws("", "items")) + 256
        )
        postings = urls.withColumn("token", explode_outer(tokens)).join(
            _stage_token_lookup(self.members), "token", "left"
        )
        item_token = when(isnotnull("item"), struct("item", "token"))
        url_items = postings.groupBy(*urls.columns).agg(
            collect_sorted_set(item_token).alias("held")
        )
        # Choosing each item's last token gives the combination that sorts last.
        last_per_item = F.filter(
            "held",
            lambda entry, i: ~entry["item"].eqNullSafe(get("held", i + 1)["item"]),
        )
        url_items = evaluate_once(
            url_items, spellings=map_from_entries(last_per_item)
        ).withColumn("own", map_keys("spellings"))

        # A rule's only join key is its rarest item, so a URL joins to few candidate rules, and to each only once.
        join_condition = (col("item") == col("key")) & (
            size(array_except("items", "own")) == 0
        )
        matched = url_items.withColumn("item", explode_outer("own")).join(
            rule_index, join_condition, "left"
        )
        rule_tokens = sort_array(
            transform("items", lambda item: col("spellings")[item])
        ).alias("tokens")
        best_rule = F.max(
            when(isnotnull("key"), struct("confidence", "support", rule_tokens))
        )
        return matched.groupBy(*urls.columns).agg(best_rule.alias("mined"))

    def spelled_out(self) -> DataFrame:
        """Expand item-level rules to token-level rules, with a row for each combination of one token per item."""
        rules = stage(self.rules).withColumn(
            "chosen", array().cast("array<struct<urls: bigint, token: string>>")
        )
        members = _stage_token_lookup(self.members)
        for i in range(rules.agg(F.max(size("items"))).first()[0] or 0):
            appended = when(
                isnotnull("token"), array_append("chosen", struct("urls", "token"))
            )
            expanded = rules.join(members, get("items", i) == col("item"), "left")
            rules = expanded.withColumn("chosen", coalesce(appended, "chosen")).select(
                *rules.columns
            )
        tokens = sort_array("chosen.token")
        key = array_min("chosen")["token"]
        return rules.select(
            tokens.alias("tokens"), "confidence", "support", key.alias("key")
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    labelled: DataFrame | None = None,
    config: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Classify each page (page_id, url) as allowed or blocked.

    The longest matching explicit rule applies, with ties going to the first. Other pages are blocked
    if a mined rule matches. Rules are mined from `labelled` (url, blocked). If it is omitted, all pages
    are labelled by whether an explicit rule blocks them. The mined rules then catch variants of blocked
    URLs, such as one with a port, without affecting sites that the explicit rules don't cover.

    Returns page_id, host, path, `rule` (the explicit one, or null), `verdict`, and the tokens and
    confidence of the mined rule that was applied. Mined rules are ranked by confidence, then support,
    then tokens, all descending. A null URL, or one without `://`, has an empty host and path and is
    allowed. URLs are never truncated. Rows are deduplicated, a null id is treated like any other id,
    and other columns are ignored. Empty input gives an empty result.
    """
    parsed = _parse_urls(pages.select("page_id", "url"))
    with_explicit = stage(
        parsed.select("*", _longest_matching_rule(rules).alias("fit")).select(
            *parsed.columns, "fit.*"
        )
    )
    if labelled is None:
        labelled = with_explicit.select(
            "url", col("verdict").eqNullSafe("block").alias("blocked")
        )
    with_mined = mine_item_rules(labelled, config).with_best(
        with_explicit, when(isnull("rule"), _url_tokens())
    )
    return with_mined.select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", when(isnull("mined"), "allow").otherwise("block")).alias(
            "verdict"
        ),
        array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )


def mine_rules(labelled: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine the minimal token combinations that predict `blocked` from labelled URLs (url, blocked).

    Returns tokens, confidence, support and `key`, the rarest of the tokens, for every rule that is not a
    superset of another. Duplicate rows and rows with nulls are dropped. With too few blocked URLs the
    result is empty. This output is for inspection; use `mine_item_rules` to match URLs.
    """
    return mine_item_rules(labelled, config).spelled_out()


def mine_item_rules(
    labelled: DataFrame, config: MiningConfig = MiningConfig()
) -> MinedRules:
    """Mine the same rules as `mine_rules`, keeping tokens that always co-occur grouped as one item."""
    examples = _parse_urls(labelled.select("url", "blocked").dropna().distinct())
    examples, counts = stage_with_metrics(
        examples.select(
            monotonically_increasing_id().alias("example"),
            "blocked",
            _url_tokens().alias("own"),
        ),
        all=F.count("*"),
        blocked=count_if("blocked"),
    )
    min_count = max(config.min_count, config.min_support * counts["all"], 1)
    if counts["blocked"] < min_count:
        return MinedRules(
            *(
                empty_frame(labelled.sparkSession, schema)
                for schema in (_RULES_SCHEMA, _MEMBERS_SCHEMA)
            )
        )

    postings = examples.select(
        "example", "blocked", explode_outer("own").alias("token")
    )
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("urls"),
        count_if("blocked").alias("blocked_urls"),
        array(*(bit_xor(xxhash64(lit(seed), "example")) for seed in (0, 1))).alias(
            "fingerprint"
        ),
    )
    token_stats = stage(token_stats.where(col("blocked_urls") >= min_count))
    is_rule = _confidence() >= config.min_confidence
    support = (col("blocked_urls") / counts["all"]).alias("support")
    single_token_rules = token_stats.where(is_rule)

    # A multi-token rule has no token that is a rule by itself or occurs in every URL, and at most one token from
    # each group that occurs in the same URLs. Each group is mined as one item, named after its first token.
    members = token_stats.where(~is_rule & (col("urls") < counts["all"]))
    items = members.groupBy("fingerprint").agg(F.min("token").alias("item"))
    members = _stage_token_lookup(
        members.join(items, "fingerprint").select("token", "item", "urls")
    )
    baskets = postings.join(members, "token", "left").groupBy("example", "blocked")
    baskets, basket_metrics = stage_with_metrics(
        baskets.agg(
            collect_sorted_set(when(isnotnull("item"), struct("urls", "item")))[
                "item"
            ].alias("items")
        ),
        long=count_if(size("items") > config.fp_growth_items),
    )
    projections = baskets.selectExpr(
        "CAST(array() AS array<string>) AS items", "items AS rest", "blocked"
    )
    candidates = empty_frame(labelled.sparkSession, _CANDIDATE_RULES_SCHEMA)
    if basket_metrics["long"] >= min_count:
        candidates, projections = _project_baskets(projections, min_count, config)
    candidates = _filter_minimal_rules(
        candidates.union(
            _mine_projections(projections, min_count, config.min_confidence)
        )
    )
    rule_items = stage(
        candidates.select(
            "items", "confidence", support, explode("items").alias("item")
        )
    )
    by_rule = rule_items.join(members.where("token = item"), "item").groupBy(
        "items", "confidence", "support"
    )
    rules = by_rule.agg(F.min(struct("urls", "item"))["item"].alias("key"))
    used_members = members.join(rule_items, "item", "left_semi").select(
        *members.columns
    )
    return MinedRules(
        rules.union(
            single_token_rules.select(array("token"), _confidence(), support, "token")
        ),
        used_members.union(
            single_token_rules.selectExpr("token", "token AS item", "urls")
        ),
    )


def _stage_token_lookup(members: DataFrame) -> DataFrame:
    return stage_lookup(members, row_bytes=octet_length(concat("token", "item")) + 64)


def _confidence() -> Column:
    return col("blocked_urls") / col("urls")


def _mine_projections(
    projections: DataFrame, min_count: float, min_confidence: float
) -> DataFrame:
    """Run FP-growth on the `rest` of each projection's baskets, and prepend its prefix `items` to the mined rules.

    Each item is tagged with its projection, so a single run builds a separate FP-tree per projection.
    """
    tag = concat(array_join("items", " "), lit("|"))
    basket = when(col("blocked"), array_append("rest", _BLOCKED)).otherwise(col("rest"))
    tagged = projections.where(size("rest") > 0).select(
        transform(basket, lambda item: concat(tag, item))
    )
    tagged, counts = stage_with_metrics(tagged.toDF("items"), baskets=F.count("*"))
    if counts["baskets"] < min_count:
        return empty_frame(projections.sparkSession, _CANDIDATE_RULES_SCHEMA)
    fp_growth = FPGrowth(
        minSupport=(min_count - 1e-6) / counts["baskets"], minConfidence=min_confidence
    )
    consequent = col("consequent")[0]
    rules = fp_growth.fit(tagged).associationRules.where(
        consequent.endswith(f"|{_BLOCKED}")
    )
    prefix_items = array_remove(split(substring_index(consequent, "|", 1), " "), "")
    items = concat(
        prefix_items,
        transform("antecedent", lambda item: substring_index(item, "|", -1)),
    )
    return rules.select(
        items, "confidence", F.round(col("support") * counts["baskets"]).cast("long")
    )


def _project_baskets(
    baskets: DataFrame, min_count: float, config: MiningConfig
) -> tuple[DataFrame, DataFrame]:
    """Project long baskets by moving items, rarest first, from `rest` to the prefix `items`.

    Returns the itemsets that already qualify as rules, and the projections on the others. An itemset is
    extended if it is frequent and occurs in a basket whose blocked rate reaches `min_confidence`. Each of
    its items must also exclude an allowed URL, as that item would otherwise be redundant in any rule.
    """
    count_aggs = F.count("*").alias("urls"), count_if("blocked").alias("blocked_urls")
    allowed_count = col("urls") - col("blocked_urls")
    is_rule = _confidence() >= config.min_confidence
    basket_flags = (
        baskets.groupBy("rest")
        .agg(*count_aggs)
        .select("rest", is_rule.alias("is_promising"))
    )
    rules = empty_frame(baskets.sparkSession, _CANDIDATE_RULES_SCHEMA)
    projections = baskets.limit(0)
    baskets = stage(baskets.join(lookup_side(basket_flags), "rest"))
    frontier = None
    for length in count(1):
        baskets = baskets.select("*", posexplode("rest").alias("at", "item"))
        baskets = baskets.withColumn("items", array_append("items", col("item"))).drop(
            "item"
        )
        is_long = (
            count_if(size("rest") - col("at") - 1 > config.fp_growth_items) >= min_count
        )
        flag_aggs = bool_or("is_promising").alias("may_grow"), is_long.alias("is_long")
        itemsets = (
            baskets.groupBy("items")
            .agg(*count_aggs, *flag_aggs)
            .where(col("blocked_urls") >= min_count)
        )
        if frontier is not None:
            parents = frontier.select(
                col("items").alias("part"), allowed_count.alias("allowed_by_part")
            )
            subsets = itemsets.withColumn("item", explode("items"))
            subsets = subsets.withColumn(
                "part", array_remove("items", col("item"))
            ).join(parents, "part")
            nonredundant_counts = (
                subsets.where(allowed_count < col("allowed_by_part"))
                .groupBy(*itemsets.columns)
                .count()
            )
            itemsets = nonredundant_counts.where(col("count") == length).drop("count")
        should_extend = ~is_rule & col("may_grow")
        itemsets, metrics = stage_with_metrics(
            itemsets, long=count_if(should_extend & col("is_long"))
        )
        rules = rules.union(
            itemsets.where(is_rule).select("items", _confidence(), "blocked_urls")
        )
        frontier = stage_lookup(
            itemsets.where(should_extend),
            row_bytes=octet_length(concat_ws("", "items")) + 64 * length,
        )
        baskets = baskets.join(frontier.select("items", "is_long"), "items")
        baskets = baskets.withColumn(
            "rest", F.slice("rest", col("at") + 2, size("rest"))
        ).drop("at")
        projections = projections.union(
            baskets.where(~col("is_long")).select(*projections.columns)
        )
        if not metrics["long"]:
            return rules, projections
        baskets = baskets.where("is_long").drop("is_long")


def _filter_minimal_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that are supersets of another rule. Nearly all have just one extra item, so check that case first."""
    rules = stage(rules.withColumn("items", sort_array("items")))
    subsets = rules.selectExpr(
        "items", "explode(transform(items, item -> array_remove(items, item))) AS part"
    )
    immediate_supersets = subsets.join(
        rules.select(col("items").alias("part")), "part", "left_semi"
    )
    rules = stage(rules.join(immediate_supersets.select("items"), "items", "left_anti"))
    by_first_item = rules.select(
        col("items").alias("part"), col("items")[0].alias("item")
    )
    supersets = rules.select("items", explode("items").alias("item")).join(
        by_first_item, "item"
    )
    supersets = supersets.where(
        "size(part) < size(items) AND size(array_except(part, items)) = 0"
    )
    return rules.join(supersets.select("items"), "items", "left_anti")


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": path, "query": query})


def _url_tokens() -> Column:
    """Return the distinct alphanumeric tokens, each prefixed with its URL component, as in `host:casino`."""

    def tokenize(component: str) -> Column:
        tokens = regexp_extract_all(lower(component), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{component}:"), token))

    return array_distinct(concat(*map(tokenize, ("host", "path", "query"))))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
