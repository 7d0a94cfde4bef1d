"""Schema constraints as audits: not null, primary key, foreign key, value checks.

Parquet enforces none of these, so they are counted with DataFrame
operations. Each table's not-null and value checks are one aggregation pass
(one scan); key checks are one grouped count or one anti join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.schemas import (
    CODE_COLUMNS,
    CROSS_BOUNDS,
    FOREIGN_KEYS,
    MEASURES,
    NOT_NULL,
    PRIMARY_KEYS,
    RATING_DOMAIN,
)

VIOLATION_COLUMNS = ["table_name", "check_name", "n_rows"]


def _count_failures(table_name: str, df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One row per named check: rows where the failure condition is true."""
    counts = df.agg(*[F.count_if(fail).cast("long").alias(name) for name, fail in checks.items()])
    return counts.unpivot([], list(checks), "check_name", "n_rows").select(
        F.lit(table_name).alias("table_name"), "check_name", "n_rows"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in every required column (empty text is not null)."""
    return _union(
        [
            _count_failures(t, tables[t], {f"{c} not null": F.col(c).isNull() for c in cols})
            for t, cols in NOT_NULL.items()
        ]
    )


def duplicate_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key groups occurring more than once (null key parts excluded)."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return df.filter(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose full key value is shared with another row of the table."""
    parts = []
    for t, keys in PRIMARY_KEYS.items():
        dup = duplicate_key_rows(tables[t], keys)
        parts.append(
            dup.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows")).select(
                F.lit(t).alias("table_name"), F.lit("primary key").alias("check_name"), "n_rows"
            )
        )
    return _union(parts)


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows referring to a ZIP or hospital that is not stored.

    Rows are counted per reference first, so only one row per reference meets
    the other table.
    """
    parts = []
    for child, column, parent, parent_column, name in FOREIGN_KEYS:
        used = tables[child].where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
        lost = used.join(tables[parent].select(F.col(parent_column).alias(column)), column, "left_anti")
        n = lost.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"))
        parts.append(n.select(F.lit(child).alias("table_name"), F.lit(name).alias("check_name"), "n_rows"))
    return _union(parts)


def value_checks() -> dict[str, dict[str, Column]]:
    """Failure conditions of the value checks, per table.

    A comparison involving null is not a failure; NaN compares greater than
    every number, as in the stored schema's database semantics.
    """
    weekly = {f"{m} >= 0": F.col(m) < 0 for m in MEASURES}
    weekly.update({f"{o} <= {b}": F.col(o) > F.col(b) for o, b in CROSS_BOUNDS})
    checks: dict[str, dict[str, Column]] = {"weekly_logs": weekly}
    for table, column in CODE_COLUMNS:
        checks.setdefault(table, {})[f"{column} length <= 5"] = F.length(column) > 5
    checks["hospital_quality"] = {"quality_rating in domain": ~F.col("quality_rating").isin(*RATING_DOMAIN)}
    return checks


def check_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking a value check of the schema, one row per check."""
    return _union([_count_failures(t, tables[t], checks) for t, checks in value_checks().items()])
