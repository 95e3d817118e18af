"""Unsupervised entity resolution for customer accounts, tolerant of typos, accents, and address or name changes.

Accounts are compared on five fields. Unrelated accounts also agree by chance, at a rate determined by value
frequencies. When an agreement pattern occurs in far more pairs than chance explains, the excess pairs are true
matches and the pattern becomes a matching rule. The rules therefore get stricter as the customer base grows: a
given name and a birthday identify a person among thousands, but not among millions.

Account pairs are never enumerated. Pair counts are derived from block sizes, and a rule links every account
to the lowest key in its block. A block with conflicting birthdays contains different people with the same name,
such as a parent and child at one address, and is left to the rules that compare birthdays.
"""

from __future__ import annotations

import logging
from itertools import combinations
from math import prod
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import named_columns, string_array
from tillhouse.functions.text import fold_to_alphanumeric, deletion_variants
from tillhouse.inputs import read_current_rows
from tillhouse.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from tillhouse.storage.frames import union_by_name
from tillhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

PERSONAL_FIELDS = ("given_name", "birthday")
# Members of a household share these fields, so agreement on them alone is never evidence of a match.
HOUSEHOLD_FIELDS = ("surname", "street_address", "zip_code")
UNKNOWN_BIRTHDAY = "1900-01-01"
MIN_PROBABILITY = 0.9


class MatchPattern(NamedTuple):
    """Exact agreement on the ``equal`` fields, optionally with a one-character difference in the ``typo`` field."""

    equal: frozenset[str]
    typo: str | None = None

    def __str__(self) -> str:
        return "+".join(sorted(self.equal) + ([f"{self.typo}~"] if self.typo else []))


def _subsets(fields: tuple[str, ...]) -> list[frozenset[str]]:
    return [
        frozenset(subset)
        for size in range(len(fields) + 1)
        for subset in combinations(fields, size)
    ]


EXACT_PATTERNS = [
    MatchPattern(fields) for fields in _subsets(PERSONAL_FIELDS + HOUSEHOLD_FIELDS)
]
TYPO_PATTERNS = [
    MatchPattern(frozenset({"given_name", "birthday"}), "surname"),
    MatchPattern(frozenset({"surname", "birthday"}), "given_name"),
]


def count_matching_pairs(
    accounts: DataFrame, patterns: list[MatchPattern]
) -> dict[MatchPattern, int]:
    """Count the account pairs that satisfy each pattern, regardless of agreement on other fields."""
    spelling_counts = (
        _build_blocking_keys(accounts, patterns)
        .groupBy("pattern", *named_columns(value="xxhash64(value)"), "spelling")
        .count()
    )
    pair_count_template = "cast({0} as decimal(19,0)) * ({0} - 1) / 2"
    blocks = spelling_counts.groupBy("pattern", "value").agg(
        *named_columns(
            pairs=f"{pair_count_template.format('sum(count)')} - sum(if(spelling is null, 0, {pair_count_template.format('count')}))"
        )
    )
    pair_counts = dict(blocks.groupBy("pattern").sum("pairs").collect())
    return {
        pattern: int(pair_counts.get(index, 0))
        for index, pattern in enumerate(patterns)
    }


def estimate_match_probabilities(accounts: DataFrame) -> dict[MatchPattern, float]:
    """Estimate the fraction of each pattern's pairs that are true matches."""
    typo_only_patterns = [
        MatchPattern(frozenset(), pattern.typo) for pattern in TYPO_PATTERNS
    ]
    pair_counts = count_matching_pairs(
        accounts, EXACT_PATTERNS + TYPO_PATTERNS + typo_only_patterns
    )
    total_pairs = max(pair_counts[MatchPattern(frozenset())], 1)
    agreement_rates = {
        field: pair_counts[MatchPattern(frozenset({field}))] / total_pairs
        for field in PERSONAL_FIELDS + HOUSEHOLD_FIELDS
    }

    def count_exact_pairs(equal: frozenset[str], fields: tuple[str, ...]) -> int:
        """Count pairs that agree on ``equal`` and on none of the other ``fields``, using inclusion-exclusion."""
        return sum(
            (-1) ** len(superset - equal) * pair_counts[MatchPattern(superset)]
            for superset in _subsets(fields)
            if superset >= equal
        )

    def estimate_precision(observed: int, expected: float) -> float:
        return max(1 - expected / observed, 0) if observed else 0

    probabilities = {}
    for pattern in EXACT_PATTERNS:
        if len(pattern.equal) > 1 and pattern.equal.intersection(PERSONAL_FIELDS):
            chance_agreement = prod(
                (
                    agreement_rates[name]
                    if name in pattern.equal
                    else 1 - agreement_rates[name]
                )
                for name in PERSONAL_FIELDS
            )
            expected = (
                count_exact_pairs(
                    pattern.equal.intersection(HOUSEHOLD_FIELDS), HOUSEHOLD_FIELDS
                )
                * chance_agreement
            )
            probabilities[pattern] = estimate_precision(
                count_exact_pairs(pattern.equal, PERSONAL_FIELDS + HOUSEHOLD_FIELDS),
                expected,
            )
    for pattern, typo_only in zip(TYPO_PATTERNS, typo_only_patterns):
        probabilities[pattern] = estimate_precision(
            pair_counts[pattern],
            pair_counts[typo_only]
            * prod(agreement_rates[name] for name in pattern.equal),
        )
    return probabilities


def match_accounts(
    customers: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Assign each account a ``person_key`` (the lowest key among that person's accounts) and an ``account_count``.

    ``match_rule`` and ``match_probability`` describe the account's strongest match; both are null if it has none.
    """
    normalized_fields = (
        f"{fold_to_alphanumeric(field)} as {field}"
        for field in PERSONAL_FIELDS + HOUSEHOLD_FIELDS
        if field != "birthday"
    )
    birthday = f"nullif(string(birthday), '{UNKNOWN_BIRTHDAY}') as birthday"
    accounts = materialize(
        customers.selectExpr("customer_key as node", birthday, *normalized_fields)
    )
    probabilities = estimate_match_probabilities(accounts)
    rules = sorted(
        (rule for rule in probabilities if probabilities[rule] >= min_probability),
        key=probabilities.get,
        reverse=True,
    )
    log.info(
        "matching rules: %s",
        ", ".join(f"{rule} = {probabilities[rule]:.4f}" for rule in rules) or "none",
    )

    blocking_keys = _build_blocking_keys(accounts, rules).selectExpr(
        "node", "pattern", "birthday", "struct(pattern, value) as value"
    )
    edges = materialize(
        build_shared_value_edges(
            materialize(blocking_keys), having="min(birthday) <=> max(birthday)"
        )
    )
    best_rules = edges.selectExpr("stack(2, node, parent) as node", "pattern").groupBy(
        "node"
    )
    best_rules = best_rules.agg(*named_columns(pattern="min(pattern)"))
    probability_literals = ", ".join(f"{probabilities[rule]}D" for rule in rules)
    return (
        connected_components(accounts.select("node"), edges)
        .join(best_rules, "node", "left")
        .select(
            *named_columns(
                customer_key="node",
                person_key="component",
                account_count="component_size",
                match_rule=f"get({string_array(map(str, rules))}, pattern)",
                match_probability=f"double(get(array({probability_literals}), pattern))",
            )
        )
    )


def _build_blocking_keys(
    accounts: DataFrame, patterns: list[MatchPattern]
) -> DataFrame:
    """Build each account's blocking keys for every pattern. Patterns are identified by their index in the list."""

    def concat_fields(fields: frozenset[str]) -> str:
        return " || '|' || ".join(["''", *sorted(fields)])

    exact_keys = ", ".join(
        concat_fields(pattern.equal) if pattern.typo is None else "null"
        for pattern in patterns
    )
    key_dfs = [
        accounts.selectExpr(
            "node",
            "birthday",
            f"posexplode(cast(array({exact_keys}) as array<string>)) as (pattern, value)",
            "string(null) as spelling",
        )
    ]
    for index, (equal, typo) in enumerate(patterns):
        if typo:
            variants = accounts.selectExpr(
                "*", f"explode({deletion_variants(typo)}) as form"
            )
            key_columns = named_columns(
                pattern=str(index),
                value=f"form || {concat_fields(equal)}",
                spelling=typo,
            )
            key_dfs.append(variants.select("node", "birthday", *key_columns))
    return union_by_name(key_dfs).filter("value is not null")


def customer_fuzzy_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match current accounts of the same person using learned rules, so that their spend isn't split."""
    return match_accounts(*read_current_rows(spark, source_dir, "customer"))
