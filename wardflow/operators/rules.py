"""Capacity rules: quarantine weekly lines whose figures contradict each other.

Rules are applied in order and the first broken one is the only reason.
A rule is broken only when both sides are present and the left side is
strictly greater; equal values and nulls pass. All of it is one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.schemas import CAPACITY_RULES, MEASURES

REJECT_COLUMNS = [
    "source_file",
    "source_row",
    "hospital_pk",
    "collection_week",
    "reason",
    "observed",
    "bound",
]
ACCEPTED_COLUMNS = ["source_file", "source_row", "hospital_pk", "collection_week", *MEASURES]


def with_rule_verdict(lines: DataFrame) -> DataFrame:
    """Add reason, observed and bound (all null when no rule is broken)."""
    reason = None
    observed = None
    bound = None
    for name, left, right in CAPACITY_RULES:
        broken = F.col(left) > F.col(right)
        reason = F.when(broken, F.lit(name)) if reason is None else reason.when(broken, F.lit(name))
        observed = F.when(broken, F.col(left)) if observed is None else observed.when(broken, F.col(left))
        bound = F.when(broken, F.col(right)) if bound is None else bound.when(broken, F.col(right))
    return lines.withColumns({"reason": reason, "observed": observed, "bound": bound})


def rule_rejects(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNotNull())


def rule_accepted(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNull())


def weekly_rule_rejects(clean_lines: DataFrame) -> DataFrame:
    """Lines breaking a capacity rule, with the first broken rule."""
    return rule_rejects(with_rule_verdict(clean_lines)).select(*REJECT_COLUMNS)


def accepted_weekly_rows(clean_lines: DataFrame) -> DataFrame:
    """Lines breaking no capacity rule, as weekly facts."""
    return rule_accepted(with_rule_verdict(clean_lines)).select(*ACCEPTED_COLUMNS)


def reject_counts_by_file(clean_lines: DataFrame) -> DataFrame:
    """Per file: lines read, accepted, and rejected under each rule.

    One partial-then-final aggregation; a very large file is summed by many
    tasks before the shuffle.
    """
    judged = with_rule_verdict(clean_lines)
    reason = F.col("reason")
    names = ["n_icu", "n_adult", "n_pediatric", "n_covid_icu"]
    return judged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(reason.isNull()).alias("n_accepted"),
        *[F.count_if(reason == rule[0]).alias(n) for n, rule in zip(names, CAPACITY_RULES)],
    )
