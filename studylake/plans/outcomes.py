"""Validation outcome counts: records ingested, records kept and violations per rule.

An outcome table has the columns `dataset`, `outcome` and `records`. The outcome is `landed`, `kept` or a
rule name, and outcomes with a zero count are omitted. Counts can be computed from stored tables, or
predicted in one column-pruned pass per dataset without building those tables.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from studylake.datasets import SITES, STUDIES, VISITS, Tables
from studylake.functions.aggregates import count_rows
from studylake.operators.reshape import union_batches, union_labelled
from studylake.operators.rules import Rule, violates_any
from studylake.plans.silver import (
    SUPERSEDED_VISIT,
    Checked,
    Silver,
    lab_rules,
    visit_rules,
)
from studylake.settings import Settings

LANDED = "landed"
KEPT = "kept"


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Count quarantined records per dataset and rule."""
    return quarantine.groupBy("dataset", "failure_rule").agg(count_rows("records"))


def stored_outcomes(bronze: Tables, silver: Tables, quarantine: DataFrame) -> DataFrame:
    """Count outcomes from the stored Bronze, Silver and quarantine tables."""
    labelled_dfs = [
        table.select(lit(name).alias("dataset"), lit(outcome).alias("failure_rule"))
        for outcome, layer in ((LANDED, bronze), (KEPT, silver))
        for name, table in layer.items()
    ]
    counts = quarantine_summary(
        union_batches([*labelled_dfs, quarantine.select("dataset", "failure_rule")])
    )
    return counts.withColumnRenamed("failure_rule", "outcome")


def predict_rule_outcomes(silver: Silver) -> DataFrame:
    """Predict the outcomes of the four datasets that have validation rules."""
    return union_batches(
        _count_outcomes(checked, {"": checked.rules})
        for checked in silver.checked.values()
    ).drop("profile")


def predict_all_outcomes(silver: Silver) -> DataFrame:
    """Predict the outcomes of all six datasets."""
    ids = {
        dataset.name: silver.bronze[dataset.name].select(col(dataset.key).alias("id"))
        for dataset in (STUDIES, SITES)
    }
    id_counts = union_labelled(ids, "dataset").groupBy("dataset", "id").count()
    parent_counts = id_counts.groupBy("dataset").agg(
        F.sum("count").alias(LANDED), count_rows(KEPT)
    )
    return predict_rule_outcomes(silver).unionByName(
        parent_counts.unpivot("dataset", [LANDED, KEPT], "outcome", "records")
    )


def compare_profiles(bronze: Tables, profiles: Mapping[str, Settings]) -> DataFrame:
    """Count the outcomes of visits and lab results under each settings `profile`.

    Profiles with the same date formats share their cleaning and joins, so adding one costs a few more
    aggregates rather than another pass over the data.
    """
    profiles_by_formats: dict[tuple[str, ...], dict[str, Settings]] = {}
    for name, settings in profiles.items():
        profiles_by_formats.setdefault(settings.extra_date_formats, {})[name] = settings
    outcome_dfs = []
    for formats, profile_group in profiles_by_formats.items():
        silver = Silver(bronze, Settings(extra_date_formats=formats))
        for dataset, build_rules in (
            ("visits", visit_rules),
            ("lab_results", lab_rules),
        ):
            outcome_dfs.append(
                _count_outcomes(
                    silver.checked[dataset],
                    {
                        name: build_rules(profile)
                        for name, profile in profile_group.items()
                    },
                )
            )
    return (
        union_batches(outcome_dfs)
        .filter(col("outcome") != LANDED)
        .select("profile", "dataset", "outcome", "records")
    )


def _count_outcomes(
    checked: Checked, rules_by_profile: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Count the outcomes of one dataset under several rule sets in a single pass."""
    conditions: dict[tuple[str, str], Column] = {}
    for profile, rules in rules_by_profile.items():
        conditions[profile, LANDED] = lit(True)
        conditions[profile, KEPT] = ~violates_any(rules)
        conditions.update({(profile, rule.name): rule.broken for rule in rules})
    count_aliases = {label: f"_count_{index}" for index, label in enumerate(conditions)}
    count_exprs = [
        count_if(condition).alias(count_aliases[label])
        for label, condition in conditions.items()
    ]
    totals = {label: F.sum(name) for label, name in count_aliases.items()}

    if checked.dataset is VISITS:
        # Only one valid version of each visit is kept, so count versions per visit_id first.
        counts = checked.records.groupBy("visit_id").agg(*count_exprs)
        for profile in rules_by_profile:
            version_count = col(count_aliases[profile, KEPT])
            totals[profile, KEPT] = count_if(version_count > 0)
            totals[profile, SUPERSEDED_VISIT] = F.sum(
                when(version_count > 1, version_count)
            )
    else:
        counts = checked.records.agg(*count_exprs)

    outcome_structs = [
        struct(
            lit(profile).alias("profile"),
            lit(outcome).alias("outcome"),
            total.alias("records"),
        )
        for (profile, outcome), total in totals.items()
    ]
    return (
        counts.agg(array(*outcome_structs).alias("outcomes"))
        .select(lit(checked.dataset.name).alias("dataset"), inline("outcomes"))
        .filter(col("records") > 0)
    )
