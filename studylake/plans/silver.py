"""Silver layer: parse and validate raw Bronze records, and quarantine the invalid ones.

Rejections cascade. A site is known if it appears in Bronze, but a subject is known only if it
passed validation, so rejecting a subject also rejects its visits and lab results.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, datediff, desc, greatest, lit

from studylake.datasets import (
    ARRIVAL_ORDER_COLUMNS,
    DATASETS,
    LAB_RESULTS,
    LINEAGE_COLUMNS,
    PROTOCOL_DEVIATIONS,
    REFERENCES,
    SUBJECTS,
    VISITS,
    Dataset,
    Tables,
    get_declared_columns,
)
from studylake.functions.columns import column, quoted
from studylake.functions.parsing import normalize_status, parse_date, parse_late_flag
from studylake.lazy import LazyMapping
from studylake.operators.duplicates import (
    dedupe_keep_first,
    flag_duplicates,
    find_duplicate_keys,
    split_duplicate_candidates,
)
from studylake.operators.joins import (
    distinct_keys,
    flag_parent_exists,
    flag_bloom_matches,
    find_orphan_keys,
    split_by_any_bloom_filter,
)
from studylake.operators.reshape import union_batches
from studylake.operators.rules import (
    Rule,
    violates_any,
    keep_valid_rows,
    stringify_record,
    tag_quarantine,
    union_quarantine,
)
from studylake.session import map_concurrently
from studylake.settings import DEFAULTS, Settings
from studylake.sources.scratch import Materializer, stay_lazy

MISSING_SITE = "missing_site_id"
UNKNOWN_SITE = "unknown_site_id"
DUPLICATE_SUBJECT = "duplicate_subject_id"
UNKNOWN_SUBJECT = "unknown_subject_id"
EARLY_VISIT = "actual_date_outside_early_visit_window"
SUPERSEDED_VISIT = "duplicate_visit_id_superseded"
INVALID_LAB_STATUS = "invalid_lab_status"

VALIDATED_DATASETS = (SUBJECTS, VISITS, LAB_RESULTS, PROTOCOL_DEVIATIONS)
QUARANTINE = "quarantine_records"
QUARANTINE_COLUMNS = (
    "dataset",
    "failure_rule",
    *get_declared_columns(*VALIDATED_DATASETS),
    *LINEAGE_COLUMNS,
)

# Flag columns for rules that depend on other records, joined on before the rules are evaluated.
_SITE_KNOWN = "_site_known"
_SUBJECT_KNOWN = "_subject_known"
_ID_DUPLICATED = "_id_repeated"
_VALIDATION_FLAGS = (_SITE_KNOWN, _SUBJECT_KNOWN, _ID_DUPLICATED)
_FOREIGN_KEY_FLAGS = {"site_id": _SITE_KNOWN, "subject_id": _SUBJECT_KNOWN}

# Source columns that collide with the quarantine's reserved columns are stored under these names.
_RESERVED_COLUMN_RENAMES = {
    "dataset": "delivered_dataset",
    "failure_rule": "delivered_failure_rule",
}


@dataclass(frozen=True, eq=False)
class Checked:
    """Cleaned records with the validation flags needed to evaluate all their rules in a single pass."""

    dataset: Dataset
    records: DataFrame
    rules: Sequence[Rule]

    @property
    def valid(self) -> DataFrame:
        """The records that pass every rule."""
        return keep_valid_rows(self.records, self.rules).drop(*_VALIDATION_FLAGS)

    @property
    def suspects(self) -> DataFrame:
        """The records that may violate a rule."""
        return self.records

    @property
    def violations(self) -> DataFrame:
        """One row per record and violated rule."""
        records = self.suspects.withColumnsRenamed(_RESERVED_COLUMN_RENAMES)
        return tag_quarantine(records, self.dataset.name, self.rules).drop(
            *_VALIDATION_FLAGS
        )

    def parts(self) -> list["Checked"]:
        """Return the records as subsets. Only the first can contain rule violations or duplicate visit ids."""
        return [self]

    def only(self, *rule_names: str) -> "Checked":
        """Return a copy that applies only the named rules."""
        return replace(
            self, rules=[rule for rule in self.rules if rule.name in rule_names]
        )

    def kept(self, keep: Materializer) -> "Checked":
        """Return a copy with the records materialized by `keep`."""
        return replace(self, records=keep(self.records))


@dataclass(frozen=True, eq=False)
class Screened(Checked):
    """Checked records split into three subsets, of which only `sound` is re-read from the Bronze table.

    Attributes:
        doubtful: records that needed an exact lookup for a possible missing parent or duplicate subject id.
        flagged: other records that violate a rule or may have a duplicate visit id.
        sound: the remaining records, which are all valid.
    """

    doubtful: DataFrame
    flagged: DataFrame
    sound: DataFrame

    @classmethod
    def of(cls, rechecked: Checked, flagged: DataFrame, valid: DataFrame) -> "Screened":
        """Combine the three subsets, using the dataset and rules of `rechecked`."""
        parts = [rechecked.records, flagged, valid]
        return cls(rechecked.dataset, union_batches(parts), rechecked.rules, *parts)

    @property
    def valid(self) -> DataFrame:
        return (
            keep_valid_rows(self.suspects, self.rules)
            .unionByName(self.sound)
            .drop(*_VALIDATION_FLAGS)
        )

    @property
    def suspects(self) -> DataFrame:
        return self.doubtful.unionByName(self.flagged)

    def parts(self) -> list[Checked]:
        return [
            Checked(self.dataset, self.suspects, self.rules),
            Checked(self.dataset, self.sound, []),
        ]


def parse_dates(
    records: DataFrame, columns: Iterable[str], extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse string columns as dates. An unparseable value becomes null and does not reject the record."""
    return records.withColumns(
        {name: parse_date(F.col(name), extra_formats) for name in columns}
    )


def clean_records(
    records: DataFrame, dataset: Dataset, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse dates and flags and normalise the status. Ids and other columns are left unchanged."""
    cleaned_columns = {name: parse_late_flag(F.col(name)) for name in dataset.flags}
    if dataset.status:
        cleaned_columns[dataset.status] = normalize_status(
            F.col(dataset.status), dataset.known_statuses
        )
    return parse_dates(
        dataset.complete(records), dataset.dates, settings.extra_date_formats
    ).withColumns(cleaned_columns)


def rule_missing_site() -> Rule:
    """Build the rule that rejects records with a null `site_id`."""
    return Rule(MISSING_SITE, F.col("site_id").isNull())


def rule_early_visit(days: int) -> Rule:
    """Build the rule that rejects visits more than `days` ahead of schedule. A visit missing either date passes."""
    return Rule(EARLY_VISIT, datediff("scheduled_date", "actual_date") > days)


def rule_lab_status(allowed: Sequence[str]) -> Rule:
    """Build the rule that rejects lab results whose cleaned status is null or not in `allowed`."""
    return Rule(
        INVALID_LAB_STATUS, ~F.col("lab_status").isin(*allowed).eqNullSafe(True)
    )


def subject_rules() -> list[Rule]:
    """Return the subject rules, which require a known site and a unique id. Every copy of a duplicate fails."""
    return [
        rule_missing_site(),
        Rule(UNKNOWN_SITE, F.col("site_id").isNotNull() & ~F.col(_SITE_KNOWN)),
        Rule(DUPLICATE_SUBJECT, F.col(_ID_DUPLICATED)),
    ]


def visit_rules(settings: Settings = DEFAULTS) -> list[Rule]:
    """Return the visit rules, which require a valid subject, a known site and a plausible date for each version."""
    return [
        Rule(UNKNOWN_SUBJECT, ~F.col(_SUBJECT_KNOWN)),
        Rule(UNKNOWN_SITE, ~F.col(_SITE_KNOWN)),
        rule_early_visit(settings.early_visit_days),
    ]


def lab_rules(settings: Settings = DEFAULTS) -> list[Rule]:
    """Return the lab result rules, which require a valid subject and a supported status."""
    return [
        Rule(UNKNOWN_SUBJECT, ~F.col(_SUBJECT_KNOWN)),
        rule_lab_status(settings.lab_statuses),
    ]


def deviation_rules() -> list[Rule]:
    """Return the protocol deviation rules, which require a known site."""
    return [Rule(UNKNOWN_SITE, ~F.col(_SITE_KNOWN))]


def get_rules(name: str, settings: Settings = DEFAULTS) -> list[Rule]:
    """Return the rules that `check` applies to the named dataset."""
    if name in ("visits", "lab_results"):
        return (visit_rules if name == "visits" else lab_rules)(settings)
    return subject_rules() if name == "subjects" else deviation_rules()


def _flag_known_site(records: DataFrame, sites: DataFrame) -> DataFrame:
    return flag_parent_exists(
        records, distinct_keys(sites, "site_id"), "site_id", _SITE_KNOWN
    )


def _flag_known_subject(records: DataFrame, valid_subjects: DataFrame) -> DataFrame:
    return flag_parent_exists(records, valid_subjects, "subject_id", _SUBJECT_KNOWN)


def check_subjects(
    subjects: DataFrame, sites: DataFrame, settings: Settings = DEFAULTS
) -> Checked:
    """Validate Bronze subjects. `sites` may be the Bronze or Silver table; both contain the same ids."""
    records = flag_duplicates(
        clean_records(subjects, SUBJECTS, settings), "subject_id", _ID_DUPLICATED
    )
    return Checked(SUBJECTS, _flag_known_site(records, sites), subject_rules())


def check_visits(
    visits: DataFrame,
    valid_subjects: DataFrame,
    sites: DataFrame,
    settings: Settings = DEFAULTS,
) -> Checked:
    """Validate each Bronze visit version independently."""
    records = _flag_known_site(
        _flag_known_subject(clean_records(visits, VISITS, settings), valid_subjects),
        sites,
    )
    return Checked(VISITS, records, visit_rules(settings))


def check_lab_results(
    lab_results: DataFrame, valid_subjects: DataFrame, settings: Settings = DEFAULTS
) -> Checked:
    """Validate Bronze lab results. Duplicate result ids are allowed."""
    records = _flag_known_subject(
        clean_records(lab_results, LAB_RESULTS, settings), valid_subjects
    )
    return Checked(LAB_RESULTS, records, lab_rules(settings))


def check_protocol_deviations(
    deviations: DataFrame, sites: DataFrame, settings: Settings = DEFAULTS
) -> Checked:
    """Validate Bronze protocol deviations, which only require a known site."""
    records = _flag_known_site(
        clean_records(deviations, PROTOCOL_DEVIATIONS, settings), sites
    )
    return Checked(PROTOCOL_DEVIATIONS, records, deviation_rules())


def check(
    name: str, records: DataFrame, parents: Tables, settings: Settings = DEFAULTS
) -> Checked:
    """Validate the named dataset. `parents` holds the tables it references: `sites`, valid `subjects`, or both."""
    if name == "visits":
        return check_visits(records, parents["subjects"], parents["sites"], settings)
    if name == "lab_results":
        return check_lab_results(records, parents["subjects"], settings)
    return (check_subjects if name == "subjects" else check_protocol_deviations)(
        records, parents["sites"], settings
    )


def undelivered_ids(bronze: Tables) -> DataFrame:
    """Return the `field` and `id` of each foreign key with no parent in Bronze, in one pass over every table."""

    def unpivot_keys(name: str, *fields: str) -> DataFrame:
        return (
            DATASETS[name]
            .complete(bronze[name])
            .unpivot([], list(fields), "field", "id")
        )

    children = {name: fields for name, fields in REFERENCES.items() if name in bronze}
    parents = {
        parent: field
        for fields in children.values()
        for field, parent in fields.items()
    }
    foreign_keys = union_batches(
        unpivot_keys(name, *fields) for name, fields in children.items()
    )
    return find_orphan_keys(
        foreign_keys,
        union_batches(unpivot_keys(*parent) for parent in parents.items()),
        "id",
        ["field"],
    )


def check_with_prefilter(
    name: str,
    records: DataFrame,
    parents: Tables,
    settings: Settings = DEFAULTS,
    keep: Materializer = stay_lazy,
    orphan_keys: Tables | None = None,
) -> Checked:
    """Validate like `check`, shuffling only records that may have an unknown parent or a duplicate subject id.

    Those keys are found first, using only the id columns. Callers that already have the keys missing from
    each parent can pass them as `orphan_keys`. With `keep`, all quarantine candidates are then materialized
    in a single pass, and the result is a `Screened`.
    """
    dataset = DATASETS[name]
    references = REFERENCES[name].items()
    records = dataset.complete(records)
    invalid_keys = {
        parent: find_orphan_keys(
            records.filter(F.col(field).isNotNull()), parents[parent], field
        )
        for field, parent in references
        if orphan_keys is None
    }
    if dataset is SUBJECTS:
        invalid_keys["repeated"] = find_duplicate_keys(records, "subject_id")
    invalid_keys = (
        _materialize_tables(invalid_keys, keep) if invalid_keys else invalid_keys
    )
    orphan_keys = orphan_keys or invalid_keys

    # Bloom filters have no false negatives, so records that pass the prefilter need no exact lookup.
    flagged = clean_records(records, dataset, settings)
    for field, parent in references:
        flagged = _invert_unknown_flags(
            flag_bloom_matches(
                flagged, orphan_keys[parent], field, _FOREIGN_KEY_FLAGS[field]
            ),
            field,
        )
    lookup_conditions = [~F.col(_FOREIGN_KEY_FLAGS[field]) for field, _ in references]
    if dataset is SUBJECTS:
        flagged = flag_bloom_matches(
            flagged, invalid_keys["repeated"], "subject_id", _ID_DUPLICATED
        )
        lookup_conditions.append(F.col(_ID_DUPLICATED))
    prefiltered = Checked(dataset, flagged, get_rules(name, settings))
    needs_lookup = greatest(*lookup_conditions, lit(False))

    if keep is stay_lazy:
        rechecked = check_suspect_records(
            name, flagged.filter(needs_lookup), orphan_keys, settings
        )
        return replace(
            prefiltered,
            records=rechecked.records.unionByName(flagged.filter(~needs_lookup)),
        )
    suspects, valid = (split_versions if dataset is VISITS else set_aside)(
        prefiltered, keep
    )
    rechecked = check_suspect_records(
        name, suspects.records.filter(needs_lookup), orphan_keys, settings
    ).kept(keep)
    return Screened.of(rechecked, suspects.records.filter(~needs_lookup), valid.records)


def check_suspect_records(
    name: str, cleaned: DataFrame, orphan_keys: Tables, settings: Settings = DEFAULTS
) -> Checked:
    """Run `check` on cleaned records, joining to the small `orphan_keys` tables instead of the full parent tables."""
    typed_columns = (*DATASETS[name].dates, *DATASETS[name].flags)
    stringified = stringify_record(
        cleaned.drop(*_VALIDATION_FLAGS),
        keep=[col for col in cleaned.columns if col not in typed_columns],
    )
    # All dates are now ISO strings, including those whose year is only accepted by an extra format.
    checked = check(
        name,
        stringified,
        orphan_keys,
        replace(settings, extra_date_formats=("yyyy-MM-dd",)),
    )
    return replace(
        checked, records=_invert_unknown_flags(checked.records, *REFERENCES[name])
    )


def _invert_unknown_flags(records: DataFrame, *fields: str) -> DataFrame:
    """Convert "id is unknown" flags to "id is known" flags. A null id is never known."""
    return records.withColumns(
        {
            _FOREIGN_KEY_FLAGS[field]: F.col(field).isNotNull()
            & ~F.col(_FOREIGN_KEY_FLAGS[field])
            for field in fields
        }
    )


def set_aside(
    checked: Checked, keep: Materializer, **wanted: DataFrame
) -> list[Checked]:
    """Split records into suspects, materialized by `keep`, and the valid remainder.

    A record is suspect if it violates a rule or may contain a `wanted` value.
    """
    suspects, valid = split_by_any_bloom_filter(
        checked.records, wanted, violates_any(checked.rules)
    )
    return [replace(checked, records=part) for part in (keep(suspects), valid)]


def _materialize_tables(tables: Tables, keep: Materializer) -> Tables:
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(spark, lambda name: keep(tables[name]), tables)


def deduplicate_and_clean(
    records: DataFrame, dataset: Dataset, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep and clean the first record to arrive for each id. Later duplicates are dropped, not quarantined."""
    return clean_records(
        dedupe_keep_first(records, [dataset.key], ARRIVAL_ORDER_COLUMNS),
        dataset,
        settings,
    )


def visit_precedence_order(settings: Settings = DEFAULTS) -> list[Column]:
    """Return the sort order for visit versions: late corrections first, then latest run, then arrival order."""
    direction = asc if settings.tie_break == "first" else desc
    return [
        desc("is_late_arriving"),
        desc("ingested_at_utc"),
        *map(direction, ARRIVAL_ORDER_COLUMNS),
    ]


def resolve_late_visits(
    valid_versions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate visits, keeping the highest-precedence version of each.

    Only valid versions are ranked, so an invalid correction never replaces a valid original.
    """
    return dedupe_keep_first(
        valid_versions, ["visit_id"], visit_precedence_order(settings)
    )


def resolve_stored_visits(
    valid_versions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply `resolve_late_visits` without shuffling single-version visits. The input should be cheap to re-read."""
    duplicate_candidates, unique_visits = split_duplicate_candidates(
        valid_versions, ["visit_id"]
    )
    return resolve_late_visits(duplicate_candidates, settings).unionByName(
        unique_visits
    )


def split_versions(visits: Checked, keep: Materializer) -> list[Checked]:
    """Split visit versions into those that violate a rule or may be duplicates, and the valid, unique remainder."""
    return set_aside(
        visits, keep, visit_id=keep(find_duplicate_keys(visits.records, "visit_id"))
    )


def get_visit_upserts(
    stored: DataFrame, incoming: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the valid `incoming` versions that rank first for their visit when combined with `stored`.

    The stored version wins ties, so a version that is already stored is not upserted again.
    """
    candidates = union_batches(
        [stored.withColumn("_new", lit(False)), incoming.withColumn("_new", lit(True))]
    )
    deduplicated = dedupe_keep_first(
        candidates, ["visit_id"], [*visit_precedence_order(settings), "_new"]
    )
    return deduplicated.filter("_new").drop("_new")


def with_superseded_rule(visits: Checked, mostly_repeated: bool = False) -> Checked:
    """Add an audit-only rule that flags every valid version of a visit with multiple valid versions.

    The retained version is flagged too, so auditors can compare all versions side by side. Set
    `mostly_repeated` when most valid versions are duplicates, as in the first subset from
    `split_versions`, to avoid shuffling them.
    """
    is_rejected = violates_any(visits.rules)
    if mostly_repeated:
        valid = flag_duplicates(
            visits.records.filter(~is_rejected),
            "visit_id",
            _ID_DUPLICATED,
            mostly_repeated=True,
        )
        records = valid.unionByName(
            visits.records.filter(is_rejected).withColumn(_ID_DUPLICATED, lit(False))
        )
    else:
        records = flag_duplicates(
            visits.records, "visit_id", _ID_DUPLICATED, visits.valid
        )
    superseded_rule = Rule(SUPERSEDED_VISIT, F.col(_ID_DUPLICATED) & ~is_rejected)
    return Checked(VISITS, records, [*visits.rules, superseded_rule])


def to_quarantine_schema(*violations: DataFrame) -> DataFrame:
    """Union violations into the quarantine schema, with standard columns first and undeclared columns last."""
    combined = union_quarantine(violations, keep=["source_row"])
    existing_columns = combined.columns
    standard_columns = [
        name if name in existing_columns else lit(None).cast("string").alias(name)
        for name in QUARANTINE_COLUMNS
    ]
    return combined.select(
        *standard_columns,
        *(quoted(name) for name in existing_columns if name not in QUARANTINE_COLUMNS)
    )


def to_bronze_schema(cleaned: DataFrame) -> DataFrame:
    """Cast cleaned records back to strings. Cleaning the result reproduces the same records."""
    return stringify_record(cleaned, keep=["source_row"])


def from_quarantine_schema(quarantined: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert one dataset's quarantine rows back to records with `columns`, one row per violated rule."""
    return quarantined.select(
        *(
            column(_RESERVED_COLUMN_RENAMES.get(name, name)).alias(name)
            for name in columns
        )
    )


class Silver(LazyMapping[DataFrame]):
    """Mapping of dataset name to validated records, planned from the six Bronze tables on first access.

    By default nothing is materialized, so a report reads only the columns it uses. Callers that run
    several actions should pass `keep`, so that orphan keys are computed once for all datasets and only
    suspect records are materialized. If `stored` is given, validated records are read from it instead.

    Attributes:
        checked: all records with their validation flags, for the four datasets that have rules.
    """

    def __init__(
        self,
        bronze: Tables,
        settings: Settings = DEFAULTS,
        keep: Materializer = stay_lazy,
        stored: Tables | None = None,
    ):
        super().__init__(DATASETS, stored.__getitem__ if stored else self._validated)
        self.bronze = bronze
        self.settings = settings
        self.checked = LazyMapping(
            (dataset.name for dataset in VALIDATED_DATASETS if dataset.name in bronze),
            self._check,
        )
        self._keep = keep
        self._parents = LazyMapping(
            ("sites", "subjects"),
            lambda name: (bronze if name == "sites" else self)[name],
        )
        self._undelivered = LazyMapping(
            ["ids"], lambda _: keep(undelivered_ids(bronze))
        )
        self._unknown = LazyMapping(self._parents, self._unknown_ids)

    def visit_versions(self) -> list[Checked]:
        """Return the checked visits as subsets. Only the first can contain multiple versions of a visit."""
        return self.checked["visits"].parts()

    def quarantine(self) -> DataFrame:
        """Return one row per record and violated rule, across all ten rules."""
        duplicate_candidates, *unique_parts = self.visit_versions()
        checks = {
            **self.checked,
            "visits": with_superseded_rule(
                duplicate_candidates, mostly_repeated=bool(unique_parts)
            ),
        }
        return to_quarantine_schema(
            *(checked.violations for checked in checks.values())
        )

    def _validated(self, name: str) -> DataFrame:
        if name not in self.checked:
            return deduplicate_and_clean(
                self.bronze[name], DATASETS[name], self.settings
            )
        if name != "visits":
            return self.checked[name].valid
        duplicate_candidates, *unique_parts = (
            part.valid for part in self.visit_versions()
        )
        return union_batches(
            [resolve_late_visits(duplicate_candidates, self.settings), *unique_parts]
        )

    def _check(self, name: str) -> Checked:
        if self._keep is stay_lazy:
            return check(name, self.bronze[name], self._parents, self.settings)
        return check_with_prefilter(
            name,
            self.bronze[name],
            self._parents,
            self.settings,
            self._keep,
            self._unknown,
        )

    def _unknown_ids(self, parent: str) -> DataFrame:
        """Return the invalid foreign keys for `parent`: ids missing from Bronze, plus those of rejected subjects."""
        key = DATASETS[parent].key
        orphan_keys = (
            self._undelivered["ids"]
            .filter(F.col("field") == key)
            .select(F.col("id").alias(key))
        )
        if parent == "sites":
            return orphan_keys
        checked = self.checked[parent]
        return self._keep(
            distinct_keys(
                orphan_keys.union(
                    checked.suspects.filter(violates_any(checked.rules)).select(key)
                ),
                key,
            )
        )
