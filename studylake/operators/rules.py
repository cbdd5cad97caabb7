"""Named data quality rules that route records to a clean table or to quarantine."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    initcap,
    lit,
    when,
)

from studylake.functions.columns import column
from studylake.operators.reshape import union_batches


@dataclass(frozen=True, eq=False)
class Rule:
    """A data quality rule that a record violates when `condition` is true."""

    name: str
    condition: Column

    @property
    def broken(self) -> Column:
        """Whether the rule is violated. Never null, so no record is dropped from both the clean table and quarantine."""
        return coalesce(self.condition, lit(False))


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return whether the record violates at least one of `rules`.

    Uses a single expression rather than chained ORs. Spark would split a chain and push the predicates
    below the cleaning step, parsing every date twice just to drop a few rows early.
    """
    violations = [rule.broken for rule in rules]
    return greatest(*violations, lit(False)) if violations else lit(False)


def keep_valid_rows(records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the records that pass all rules."""
    return records.filter(~violates_any(rules))


def tag_quarantine(
    records: DataFrame, dataset: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per record and violated rule, with `dataset` and `failure_rule` as the first columns."""
    violated_rules = array(*(when(rule.broken, rule.name) for rule in rules)).cast(
        "array<string>"
    )
    return (
        records.filter(violates_any(rules))
        .select(
            lit(dataset).alias("dataset"),
            explode(violated_rules).alias("failure_rule"),
            "*",
        )
        .filter(col("failure_rule").isNotNull())
    )


def stringify_record(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast all columns except `keep` to strings, with ISO dates and `True`/`False` booleans. Nulls are preserved."""

    def cast_to_string(name: str, dtype: str) -> Column:
        text = column(name).cast("string")
        return initcap(text) if dtype == "boolean" else text

    cols_to_cast = {
        name: dtype
        for name, dtype in records.dtypes
        if dtype != "string" and name not in keep
    }
    return records.withColumns(
        {name: cast_to_string(name, dtype) for name, dtype in cols_to_cast.items()}
    )


def union_quarantine(
    violations: Iterable[DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Union violations from datasets with different schemas, casting all columns except `keep` to strings."""
    return union_batches(stringify_record(df, keep) for df in violations)
