"""Data quality rules, declared once and reused to filter, quarantine, flag and count rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.quoting import quote_literal, quote_identifier

REASON_COLUMN = "rejection_reason"


@dataclass(frozen=True)
class Rule:
    """A data quality rule, with a name for reports and a SQL condition that identifies violations."""

    name: str
    broken_when: str

    @classmethod
    def against(cls, condition: str) -> Rule:
        """Create a rule that uses its violation condition as its name."""
        return cls(condition, condition)

    @property
    def broken(self) -> Column:
        """True if a row violates the rule, false if it passes, and null if a null input leaves the result unknown."""
        return F.expr(self.broken_when)


def not_null_rules(columns: Iterable[str]) -> tuple[Rule, ...]:
    """Create one not-null rule per column. Append them to other rules to also quarantine undecided rows."""
    return tuple(
        Rule(f"{name} IS NULL", f"{quote_identifier(name)} IS NULL") for name in columns
    )


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate for rows known to pass every rule. A plain conjunction allows predicate pushdown."""
    return F.expr(" AND ".join(f"NOT ({rule.broken_when})" for rule in rules) or "true")


def first_violated_rule(rules: Sequence[Rule]) -> Column:
    """Return an expression for the name of the first rule a row violates, or null if there is none."""
    when_clauses = " ".join(
        f"WHEN {rule.broken_when} THEN {quote_literal(rule.name)}" for rule in rules
    )
    return F.expr(f"CASE {when_clauses} END" if rules else "CAST(NULL AS STRING)")


def filter_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows known to pass every rule."""
    return df.filter(passes_rules(rules))


def label_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a `rejection_reason` column with the first rule each row violates."""
    return df.withColumn(REASON_COLUMN, first_violated_rule(rules))


def quarantine(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate a rule with their `rejection_reason`, preserving all columns and duplicates."""
    return label_violations(df, rules).filter(f"{REASON_COLUMN} IS NOT NULL")


def filter_undecided(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that are neither valid nor quarantined because a rule evaluates to null."""
    return df.filter(passes_rules(rules).isNull())


def add_rule_flags(df: DataFrame, rules: Sequence[Rule], any_flag: str) -> DataFrame:
    """Add a non-null violation flag per rule, plus an `any_flag` column that is true if any flag is set."""
    flagged_df = df.withColumns(
        {rule.name: F.expr(f"({rule.broken_when}) IS TRUE") for rule in rules}
    )
    return flagged_df.withColumn(
        any_flag,
        F.expr(" OR ".join(quote_identifier(rule.name) for rule in rules) or "false"),
    )
