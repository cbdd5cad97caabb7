"""A small synthetic clinical trial with a wide range of data quality issues.

IDs are sampled from small pools to produce duplicate keys, and rows are skewed towards one site,
one subject and one visit ID. Run order is independent of file order.
"""

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from studylake.datasets import DATASETS, LINEAGE_COLUMNS, SUBJECT_EXITS

BRONZE_DATASETS = {**DATASETS, SUBJECT_EXITS.name: SUBJECT_EXITS}
RUN_TIMESTAMPS = [f"2025-0{month}-01T02:00:00.000000+00:00" for month in (1, 2, 3, 4)]

BATCH_DATES = ["2024-03-04", "2024-03-18", "2024-07-08", "2024-02-30", None]
EDGE_CASE_TEXT = [
    "",
    " ",
    'a, "b"',
    "two\nlines",
    "back\\slash",
    "Östra",
    "\U0001f9ea",
    "\N{FULLWIDTH TILDE}",
    None,
]
EDGE_CASE_DATES = [
    "2024-02-30",
    "2024-6-1",
    "2024-06-01 ",
    "01/06/2024",
    "2024",
    "1900-01-01",
    "2099-12-31",
    "",
    None,
]
TARGETS = [
    "3",
    "8",
    "16",
    "40",
    "60.0",
    "20.5",
    "2e1",
    " 40 ",
    "0",
    "-1",
    "tbd",
    "1,200",
    "99999999999",
    None,
]


class DirtyTrialGenerator:
    """Generates records for all bronze datasets from a single seed."""

    SIZES = {
        "studies": 14,
        "sites": 40,
        "subjects": 130,
        "visits": 700,
        "lab_results": 250,
        "protocol_deviations": 160,
    }
    SIZES[SUBJECT_EXITS.name] = 200

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def mostly(self, typical_values, edge_cases, edge_case_rate=0.15):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else typical_values
        )

    def identifier(self, prefix: str, pool_size: int, hot_key_rate: float = 0.3):
        number = (
            0
            if self.random.random() < hot_key_rate
            else self.random.randrange(1, pool_size)
        )
        return self.mostly(
            [f"{prefix}-{number}"],
            [None, "", f" {prefix.lower()}-{number}", f"{prefix}-X"],
            0.08,
        )

    def day(self, base_date: date = date(2024, 1, 1), day_offsets: range = range(520)):
        return self.mostly(
            [str(base_date + timedelta(self.random.choice(day_offsets)))],
            EDGE_CASE_DATES,
            0.1,
        )

    def status(self, known_statuses):
        value = self.random.choice(known_statuses)
        return self.mostly(
            [value],
            [
                value.upper(),
                f"\t{value}\N{NO-BREAK SPACE}",
                f" {value}\n",
                "completed",
                "",
                None,
            ],
        )

    def record(self, name: str) -> dict:
        dataset = BRONZE_DATASETS[name]
        site_id = self.identifier("SITE", 22)
        default_study_id = f"STUDY-{sum(map(ord, site_id or '')) % 6}"
        scheduled_date = date(2024, 1, 1) + timedelta(self.random.randrange(0, 520, 7))
        values = {
            "study_id": (
                self.identifier("STUDY", 7)
                if name == "studies"
                else self.mostly([default_study_id], ["", None])
            ),
            "site_id": site_id,
            "subject_id": self.identifier(
                "PT", 150, 0.0 if name == "subjects" else 0.3
            ),
            "visit_id": self.identifier("VISIT", 400, 0.2),
            "study_name": self.mostly(
                ["Alder", "alder", "Birch", "All studies"], EDGE_CASE_TEXT, 0.4
            ),
            "planned_enrolment": self.random.choice(TARGETS),
            "target_enrolment": self.random.choice(TARGETS),
            "visit_name": self.mostly(
                ["Screening", "Baseline", "Week 4", "Week 12", "Unscheduled"],
                EDGE_CASE_TEXT,
            ),
            "scheduled_date": self.day(scheduled_date, range(1)),
            "actual_date": self.day(scheduled_date, range(-5, 9)),
            "is_late_arriving": self.mostly(
                [None], ["True", "TRUE", "true", "False", " true", "1"], 0.45
            ),
            "category": self.mostly(["missed_visit", "dosing_error"], EDGE_CASE_TEXT),
        }
        if dataset.status:
            values[dataset.status] = self.status(dataset.known_statuses)
        for column in dataset.columns:
            if column not in values:
                values[column] = (
                    self.day()
                    if column in dataset.dates
                    else self.mostly(["a", "b", "B"], EDGE_CASE_TEXT)
                )
        return {column: values[column] for column in dataset.columns}

    def records(self, name: str) -> list[dict]:
        records = [self.record(name) for _ in range(self.SIZES[name])]
        if name == "subjects":
            for i, record in enumerate(records[:100]):
                record["subject_id"] = f"PT-{i}"
            records[0]["site_id"] = "SITE-0"
        return records

    def landed(self, name: str) -> list[dict]:
        rows = self.records(name)
        for row, source_row in zip(rows, self.random.sample(range(5000), len(rows))):
            batch_date = self.random.choice(BATCH_DATES)
            source_file = f"raw/{name}/ingestion_date={batch_date}/{self.random.choice(['a', 'B', 'é'])}.csv"
            row.update(
                zip(
                    LINEAGE_COLUMNS,
                    (
                        self.random.choice(RUN_TIMESTAMPS),
                        source_file,
                        batch_date,
                        source_row,
                    ),
                )
            )
        return rows

    def raw_lines(self, name: str) -> list[dict]:
        records, lines = self.records(name), []
        files = [
            "ingestion_date=2024-03-04/_a.csv",
            ".old [1]/50% a+b.csv",
            "ingestion_date=1/ingestion_date=2/é:.csv",
        ]
        for file_index, file in enumerate(files):
            header = [
                column
                for column in DATASETS[name].columns
                if file_index or column not in DATASETS[name].optional
            ]
            header += ["site remark"] * (file_index == 1)
            self.random.shuffle(header)
            csv_buffer = io.StringIO()
            writer = csv.DictWriter(
                csv_buffer,
                header,
                "NA",
                "ignore",
                lineterminator="\r\n" if file_index == 2 else "\n",
            )
            writer.writeheader()
            writer.writerows(records[file_index :: len(files)])
            for line_no, line in enumerate(csv_buffer.getvalue().split("\n"), start=1):
                lines.append(
                    {
                        "source_file": f"raw/{name}/{file}",
                        "line_no": line_no,
                        "line_text": line,
                    }
                )
        return lines


def write_table(folder: Path, name: str, rows: list[dict]) -> None:
    """Write `rows` to `<name>.parquet` using the schema of the named table."""
    columns = (
        (*BRONZE_DATASETS[name].columns, *LINEAGE_COLUMNS)
        if name in BRONZE_DATASETS
        else ("source_file", "line_no", "line_text")
    )
    schema = pa.schema(
        (column, pa.int64() if column in ("source_row", "line_no") else pa.string())
        for column in columns
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def write_dirty_trial(folder: Path, seed: int) -> str:
    """Write the bronze tables and the raw landing file lines to `folder`, and return its path."""
    generator = DirtyTrialGenerator(seed)
    for name in DATASETS:
        write_table(folder, name, generator.landed(name))
    lines = [line for name in DATASETS for line in generator.raw_lines(name)]
    generator.random.shuffle(lines)
    write_table(folder, "landing_lines", lines)
    write_table(folder, SUBJECT_EXITS.name, generator.landed(SUBJECT_EXITS.name))
    return str(folder)
