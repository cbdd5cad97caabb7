"""Repair foreign keys that differ from an ingested id only in case or leading and trailing spaces.

Validation flags any record with a malformed foreign key as suspect, and a repair never causes a
rejection. Only suspect records therefore need to be searched, repaired and revalidated.
"""

from collections import ChainMap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, trim, when

from studylake.datasets import ARRIVAL_ORDER_COLUMNS, DATASETS, REFERENCES, Tables
from studylake.operators.joins import lookup, lookup_few, split_by_bloom_filter
from studylake.operators.reshape import union_batches, union_labelled
from studylake.operators.rules import violates_any
from studylake.plans.silver import (
    Checked,
    Screened,
    Silver,
    check_suspect_records,
    resolve_late_visits,
)
from studylake.session import map_concurrently
from studylake.sources.scratch import Materializer, stay_lazy


def get_suspect_records(silver: Silver) -> Tables:
    """Return the cleaned suspect records for prefiltered datasets, and the full Bronze table for the rest."""
    checked = map_concurrently(
        silver.bronze["sites"].sparkSession, silver.checked.__getitem__, silver.checked
    )
    suspects = {
        name: result.doubtful
        for name, result in checked.items()
        if isinstance(result, Screened)
    }
    return ChainMap(suspects, silver.bronze)


def build_repair_log(
    bronze: Tables,
    materialize: Materializer = stay_lazy,
    suspects: Tables | None = None,
) -> DataFrame:
    """Return one row per repairable foreign key, with its record, `field`, `old_value` and `new_value`.

    A key is repairable if it is missing from its parent table but matches exactly one id after normalization.
    Each distinct value is checked once, against candidate ids only, and only records with a malformed key
    are shuffled. The search is limited to `suspects` if given, and otherwise covers all of Bronze.
    """

    def get_parent_ids(field: str, parent: str) -> DataFrame:
        return bronze[parent].select(
            lit(field).alias("field"),
            _normalized_match_key(field),
            col(field).alias("id"),
        )

    def get_unambiguous_ids(candidates: DataFrame) -> DataFrame:
        grouped = candidates.groupBy("field", "likeness")
        id_bounds = grouped.agg(
            F.min("id").alias("new_value"), F.max("id").alias("last")
        )
        return id_bounds.filter("new_value = last").drop("last")

    def unpivot_foreign_keys(name: str) -> DataFrame:
        record_id = col(DATASETS[name].key).alias("record_id")
        records = (suspects or bronze)[name].select(
            record_id, *ARRIVAL_ORDER_COLUMNS, *REFERENCES[name]
        )
        return records.unpivot(
            ["record_id", *ARRIVAL_ORDER_COLUMNS],
            list(REFERENCES[name]),
            "field",
            "old_value",
        )

    foreign_keys = union_labelled(
        {name: unpivot_foreign_keys(name) for name in REFERENCES}, "dataset"
    )
    distinct_keys = materialize(
        foreign_keys.select("field", "old_value")
        .distinct()
        .select("*", _normalized_match_key("old_value"))
    )
    candidates, _ = split_by_bloom_filter(
        get_parent_ids("site_id", "sites").union(
            get_parent_ids("subject_id", "subjects")
        ),
        distinct_keys,
        ["field", "likeness"],
    )
    matched = lookup(
        distinct_keys, get_unambiguous_ids(candidates), ["field", "likeness"], "inner"
    )
    corrections = materialize(matched.filter("old_value != new_value").drop("likeness"))
    return lookup_few(foreign_keys, corrections, ["field", "old_value"], "inner")


def apply_repairs(bronze: Tables, repair_log: DataFrame) -> Tables:
    """Apply the repairs in `repair_log` to the Bronze tables."""

    def repair_table(name: str) -> DataFrame:
        repairs = _group_repairs_by_record(
            repair_log.filter(col("dataset") == name), "_new_"
        ).drop("dataset", "record_id")
        repaired_cols = {
            field: coalesce(f"_new_{field}", field) for field in REFERENCES[name]
        }
        return (
            lookup_few(bronze[name], repairs, ARRIVAL_ORDER_COLUMNS)
            .withColumns(repaired_cols)
            .drop("_new_site_id", "_new_subject_id")
        )

    return {
        "sites": bronze["sites"],
        **{name: repair_table(name) for name in REFERENCES},
    }


class RepairedSilver(Silver):
    """Validation of the tables from `apply_repairs`, reusing the `original` results for non-suspect records."""

    def __init__(self, original: Silver, repair_log: DataFrame):
        super().__init__(
            apply_repairs(original.bronze, repair_log),
            original.settings,
            original._keep,
        )
        self.original = original
        self._undelivered = original._undelivered
        self._doubtful = apply_repairs(get_suspect_records(original), repair_log)

    def _check(self, name: str) -> Checked:
        original_result = self.original.checked[name]
        if not isinstance(original_result, Screened):
            return super()._check(name)
        revalidated = check_suspect_records(
            name, self._doubtful[name], self._unknown, self.settings
        )
        return Screened.of(
            revalidated.kept(self._keep), original_result.flagged, original_result.sound
        )


def reprocessing_outcomes(
    original: Silver, repaired: Silver, repair_log: DataFrame
) -> DataFrame:
    """Return one row per record that was repaired or changed state (`kept`, `superseded` or `rejected`)."""
    record_key = ["dataset", "record_id", *ARRIVAL_ORDER_COLUMNS]
    suspect_visits = get_suspect_records(original)["visits"]
    before = _get_excluded_records(original, "state_before", suspect_visits)
    after = _get_excluded_records(repaired, "state_after", suspect_visits)
    input_dfs = [before, after, _group_repairs_by_record(repair_log, "repaired_")]
    state_exprs = [
        coalesce(F.max(name), lit("kept")).alias(name)
        for name in ("state_before", "state_after")
    ]
    repair_exprs = [
        F.max(name).alias(name) for name in ("repaired_site_id", "repaired_subject_id")
    ]
    outcomes = (
        union_batches(input_dfs).groupBy(*record_key).agg(*repair_exprs, *state_exprs)
    )
    return outcomes.filter(
        "state_before != state_after OR coalesce(repaired_site_id, repaired_subject_id) IS NOT NULL"
    )


def _normalized_match_key(field: str) -> Column:
    return lower(trim(field)).alias("likeness")


def _group_repairs_by_record(repair_log: DataFrame, prefix: str) -> DataFrame:
    fields = ("site_id", "subject_id")
    pivot_exprs = [
        F.max(when(col("field") == field, col("new_value"))).alias(prefix + field)
        for field in fields
    ]
    return repair_log.groupBy("dataset", "record_id", *ARRIVAL_ORDER_COLUMNS).agg(
        *pivot_exprs
    )


def _get_excluded_records(
    silver: Silver, state_col: str, suspect_visits: DataFrame
) -> DataFrame:
    """Return the records excluded from Silver, with their state in `state_col`. Only this small set is compared.

    A visit with no version in `suspect_visits` cannot change state and may be omitted.
    """

    def get_excluded(name: str) -> DataFrame:
        checked = silver.checked[name]
        is_rejected = violates_any(checked.rules)
        if name == "visits":
            duplicate_candidates, *_ = silver.visit_versions()
            versions, _ = split_by_bloom_filter(
                duplicate_candidates.records, suspect_visits, ["visit_id"]
            )
            deduped = resolve_late_visits(
                versions.filter(~is_rejected), silver.settings
            )
            records = lookup(
                versions,
                deduped.select(*ARRIVAL_ORDER_COLUMNS),
                ARRIVAL_ORDER_COLUMNS,
                "left_anti",
            )
        else:
            records = checked.suspects.filter(is_rejected)
        state = when(is_rejected, "rejected").otherwise("superseded")
        return records.select(
            col(DATASETS[name].key).alias("record_id"),
            *ARRIVAL_ORDER_COLUMNS,
            state.alias(state_col),
        )

    return union_labelled({name: get_excluded(name) for name in REFERENCES}, "dataset")
