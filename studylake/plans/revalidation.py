"""Incremental validation of newly ingested records and only the stored records they can affect.

Every earlier record that is still relevant is in Silver or in quarantine, and cleaning is
idempotent. Affected records are therefore read from those tables and revalidated with the usual
rules: records sharing an incoming id, records referencing a newly ingested site, and child records
of a subject that is added to or removed from Silver.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from studylake.datasets import ARRIVAL_ORDER_COLUMNS, DATASETS, REFERENCES, Tables
from studylake.lazy import LazyMapping
from studylake.operators.duplicates import split_duplicate_candidates
from studylake.operators.joins import (
    flag_parent_exists,
    lookup,
    lookup_few,
    split_by_any_bloom_filter,
)
from studylake.operators.reshape import union_batches
from studylake.plans import silver
from studylake.settings import Settings
from studylake.sources.keyed_table import KeyedTable
from studylake.sources.scratch import Materializer

# Lab results and deviations may have duplicate ids in Silver.
SILVER_KEYS = {name: (dataset.key,) for name, dataset in DATASETS.items()}
SILVER_KEYS |= {
    "lab_results": ARRIVAL_ORDER_COLUMNS,
    "protocol_deviations": ARRIVAL_ORDER_COLUMNS,
}
QUARANTINE_KEY = ("dataset", "failure_rule", *ARRIVAL_ORDER_COLUMNS)


class RevalidationResult(NamedTuple):
    """A dataset's affected Silver and quarantine rows, before and after a run."""

    before: DataFrame
    after: DataFrame
    logged: DataFrame | None = None
    violations: DataFrame | None = None


class Revalidation(LazyMapping[RevalidationResult]):
    """Per-dataset changes that `incoming` records cause in the `stored` tables, read as they were before `label`."""

    def __init__(
        self,
        incoming: Tables,
        stored: Mapping[str, KeyedTable],
        quarantine: DataFrame,
        label: str,
        settings: Settings,
        keep: Materializer,
    ):
        super().__init__(incoming, self._reassess)
        self._arrivals = incoming
        self._stored = stored
        self._quarantine = quarantine
        self._label = label
        self._settings = settings
        self._keep = keep
        self._moved = LazyMapping(("sites", "subjects"), self._entered_or_left)

    def quarantine(self) -> tuple[DataFrame, DataFrame]:
        """Return the affected quarantine rows before and after the run."""
        results = [result for result in self.values() if result.logged is not None]
        before = union_batches(result.logged for result in results)
        return before, self._keep(
            silver.to_quarantine_schema(*(result.violations for result in results))
        )

    def _reassess(self, name: str) -> RevalidationResult:
        incoming = DATASETS[name].complete(self._arrivals[name])
        if name in ("studies", "sites"):
            before = self._keep(self._matching(name, incoming))
            cleaned = silver.clean_records(incoming, DATASETS[name], self._settings)
            candidates = silver.to_bronze_schema(union_batches([before, cleaned]))
            return RevalidationResult(
                before,
                self._keep(silver.deduplicate_and_clean(candidates, DATASETS[name])),
            )

        # Materialize the incoming records: they are read several times and are often a filter over all of Bronze.
        incoming = self._keep(incoming)
        before, quarantined = self._affected(name, incoming)
        existing_dfs = [
            silver.to_bronze_schema(before),
            silver.from_quarantine_schema(quarantined, before.columns),
        ]
        duplicate_candidates, unique_records = split_duplicate_candidates(
            union_batches([*existing_dfs, incoming]), ARRIVAL_ORDER_COLUMNS
        )
        records = self._keep(
            duplicate_candidates.dropDuplicates(
                list(ARRIVAL_ORDER_COLUMNS)
            ).unionByName(unique_records)
        )
        checked = self._check(name, records)
        if name != "visits":
            # Materialize subjects because each child dataset also reads them.
            after = self._keep(checked.valid) if name == "subjects" else checked.valid
            return RevalidationResult(before, after, quarantined, checked.violations)
        duplicate_part, *unique_parts = checked.parts()
        deduped_dfs = [
            silver.resolve_late_visits(duplicate_part.valid, self._settings),
            *(part.valid for part in unique_parts),
        ]
        violations = silver.with_superseded_rule(
            duplicate_part, mostly_repeated=True
        ).violations
        return RevalidationResult(
            before, self._keep(union_batches(deduped_dfs)), quarantined, violations
        )

    def _affected(self, name: str, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the Silver and quarantine rows whose validation outcome may change."""
        key = DATASETS[name].key
        quarantined = self._quarantine.filter(col("dataset") == name)
        flagged = quarantined
        parent_changed = lit(False)
        retracted = None
        for field, parent in REFERENCES[name].items():
            flagged = flag_parent_exists(
                flagged, self._moved[parent], field, f"_moved_{field}"
            )
            parent_changed |= col(f"_moved_{field}")
        to_revalidate = flagged.filter(parent_changed).drop(
            "_moved_site_id", "_moved_subject_id"
        )
        if (
            "subject_id" in REFERENCES[name]
            and not self._moved["subjects"].filter("NOT entered").isEmpty()
        ):
            retracted = (
                self._moved["subjects"].filter("NOT entered").select("subject_id")
            )

        stored = self._stored[name].read(self._label)
        if SILVER_KEYS[name] == ARRIVAL_ORDER_COLUMNS:
            if retracted is None:
                return self._keep(stored.limit(0)), self._keep(to_revalidate)
            return self._keep(
                lookup_few(stored, retracted, ["subject_id"], "left_semi")
            ), self._keep(to_revalidate)

        # Duplicates of a subject and versions of a visit must be validated together.
        ids = self._keep(
            incoming.select(key)
            .union(to_revalidate.select(key))
            .distinct()
            .withColumn("_named", lit(True))
        )
        if retracted is None:
            before = self._keep(self._matching(name, ids))
        else:
            # Keep only ids already stored: most incoming ids are new, and a large run would saturate the Bloom filter.
            existing_ids = self._keep(
                lookup_few(stored.select(key), ids, [key], "inner", match_nulls=True)
            )
            # Visits are not keyed by subject, so finding orphans takes a full scan. Match the ids in the same scan.
            candidates, _ = split_by_any_bloom_filter(
                stored, {key: existing_ids, "subject_id": retracted}
            )
            flagged_candidates = flag_parent_exists(
                lookup(candidates, existing_ids, key, match_nulls=True),
                retracted,
                "subject_id",
                "_orphaned",
            )
            before = self._keep(
                flagged_candidates.filter("_named OR _orphaned").drop(
                    "_named", "_orphaned"
                )
            )
        affected_ids = ids.select(key).union(before.select(key))
        return before, self._keep(
            lookup_few(quarantined, affected_ids, [key], "left_semi", True)
        )

    def _check(self, name: str, records: DataFrame) -> silver.Checked:
        parents = {
            parent: self._keep(self._parents(parent, records))
            for parent in REFERENCES[name].values()
        }
        return silver.check_with_prefilter(
            name, records, parents, self._settings, self._keep
        )

    def _parents(self, name: str, children: DataFrame) -> DataFrame:
        """Return parent ids that are in Silver after the run, covering at least those referenced by `children`."""
        key, (before, after, *_) = DATASETS[name].key, self[name]
        unaffected_ids = lookup(
            self._matching(name, children).select(key),
            before.select(key),
            key,
            "left_anti",
            True,
        )
        return unaffected_ids.union(after.select(key))

    def _entered_or_left(self, name: str) -> DataFrame:
        """Return the ids that the run added to or removed from Silver, with `entered` true for additions."""
        key, (before, after, *_) = DATASETS[name].key, self[name]
        snapshots = before.select(key, lit(False).alias("entered")).union(
            after.select(key, lit(True))
        )
        snapshot_counts = snapshots.groupBy(key).agg(
            F.max("entered").alias("entered"), count("*").alias("states")
        )
        return self._keep(snapshot_counts.filter("states = 1"))

    def _matching(self, name: str, ids: DataFrame) -> DataFrame:
        return self._stored[name].read_matching(ids, self._label)
