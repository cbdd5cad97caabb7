"""Schemas of the six source datasets, including their date, status and numeric columns.

A study has sites; a site has subjects and protocol deviations; a subject has visits and lab
results. Child records include the ids of their ancestors. All source columns arrive as strings.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Tables = Mapping[str, DataFrame]

# Added to every record at ingestion.
LINEAGE_COLUMNS = ("ingested_at_utc", "source_file", "ingestion_date", "source_row")

# Uniquely identify a Bronze record. Sorting by these columns gives the arrival order.
ARRIVAL_ORDER_COLUMNS = ("source_file", "source_row")


@dataclass(frozen=True)
class Dataset:
    """Declared schema of a source dataset. Extra source columns pass through as strings.

    `known_statuses` are the expected values of the `status` column, and `optional` columns are
    present only in some batch types.
    """

    name: str
    columns: tuple[str, ...]
    dates: tuple[str, ...]
    status: str | None = None
    known_statuses: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The primary key column."""
        return self.columns[0]

    @property
    def landed_schema(self) -> str:
        """The Bronze schema as a DDL string: declared columns followed by lineage columns."""
        return ", ".join(
            f"{name} {'bigint' if name == 'source_row' else 'string'}"
            for name in self.columns + LINEAGE_COLUMNS
        )

    def nothing_landed(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the Bronze schema."""
        return spark.createDataFrame([], self.landed_schema).limit(0)

    def complete(self, df: DataFrame) -> DataFrame:
        """Add any declared columns missing from `df` as null string columns."""
        existing_columns = set(df.columns)
        missing_columns = {
            name: lit(None).cast("string")
            for name in self.columns
            if name not in existing_columns
        }
        return df.withColumns(missing_columns) if missing_columns else df

    def declared(self, df: DataFrame) -> DataFrame:
        """Select only the declared and lineage columns, in schema order."""
        return self.complete(df).select(*self.columns, *LINEAGE_COLUMNS)


STUDIES = Dataset(
    "studies",
    (
        "study_id",
        "study_name",
        "therapeutic_area",
        "phase",
        "planned_enrolment",
        "start_date",
    ),
    dates=("start_date",),
    numbers=("planned_enrolment",),
)

SITES = Dataset(
    "sites",
    (
        "site_id",
        "study_id",
        "country",
        "region",
        "target_enrolment",
        "activation_date",
        "site_status",
    ),
    dates=("activation_date",),
    status="site_status",
    known_statuses=("active", "pending_activation", "closed", "on_hold"),
    numbers=("target_enrolment",),
)

SUBJECTS = Dataset(
    "subjects",
    (
        "subject_id",
        "site_id",
        "study_id",
        "consent_date",
        "subject_status",
        "age_band",
        "sex",
    ),
    dates=("consent_date",),
    status="subject_status",
    known_statuses=("screening", "active", "completed", "withdrawn", "screen_failed"),
)

VISITS = Dataset(
    "visits",
    (
        "visit_id",
        "subject_id",
        "site_id",
        "study_id",
        "visit_name",
        "scheduled_date",
        "actual_date",
        "completion_status",
        "source_system",
        "is_late_arriving",
    ),
    dates=("scheduled_date", "actual_date"),
    status="completion_status",
    known_statuses=("completed", "missed", "overdue"),
    flags=("is_late_arriving",),
    optional=("source_system", "is_late_arriving"),
)

LAB_RESULTS = Dataset(
    "lab_results",
    (
        "result_id",
        "subject_id",
        "study_id",
        "test_code",
        "collection_date",
        "lab_status",
    ),
    dates=("collection_date",),
    status="lab_status",
    known_statuses=("complete", "pending", "missing"),
)

PROTOCOL_DEVIATIONS = Dataset(
    "protocol_deviations",
    (
        "deviation_id",
        "site_id",
        "study_id",
        "category",
        "reported_date",
        "deviation_status",
    ),
    dates=("reported_date",),
    status="deviation_status",
    known_statuses=("open", "under_review", "closed"),
)

# Exit forms recording when a subject left. Ingested as a separate table, outside the six datasets.
SUBJECT_EXITS = Dataset(
    "subject_exits",
    ("subject_id", "exit_date", "exit_status"),
    dates=("exit_date",),
    status="exit_status",
    known_statuses=("withdrawn", "screen_failed", "completed"),
)

DATASETS = {
    dataset.name: dataset
    for dataset in (STUDIES, SITES, SUBJECTS, VISITS, LAB_RESULTS, PROTOCOL_DEVIATIONS)
}

# Foreign key columns checked during validation, each mapped to its parent dataset.
REFERENCES = {
    "subjects": {"site_id": "sites"},
    "visits": {"site_id": "sites", "subject_id": "subjects"},
    "lab_results": {"subject_id": "subjects"},
    "protocol_deviations": {"site_id": "sites"},
}


def get_declared_columns(*datasets: Dataset) -> list[str]:
    """Return the distinct declared columns of `datasets`, in order of first appearance."""
    return list(dict.fromkeys(name for dataset in datasets for name in dataset.columns))
