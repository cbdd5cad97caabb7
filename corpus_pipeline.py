"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is
the data directory containing `documents.parquet` and `benchmark.parquet`. All stages except the last
only filter rows and preserve any extra columns. Every stage processes the full text, accepts null and
duplicate ids, and returns an empty DataFrame for empty input.

Run as a script to write the final sequences: `corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER`.
With `--work FOLDER`, rerunning the command resumes after the last completed stage.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from studylake.llm.decontamination import drop_contaminated
from studylake.llm.exact_dedup import drop_exact_duplicates
from studylake.llm.language_id import filter_by_language_score, learn_languages
from studylake.llm.packing import assemble_sequences, pack_documents
from studylake.llm.resuming import CheckpointStore
from studylake.llm.simhash import drop_near_duplicates
from studylake.session import build_session
from studylake.sources.files import Location
from studylake.sources.scratch import new_scratch_folder, workspace
from studylake.sources.tables import scan_parquet, sink_parquet


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents that match no known language.

    Null texts, empty texts and texts with no letters are dropped. A null or incorrect `lang` alone does not drop a row.
    """
    return filter_by_language_score(docs, learn_languages(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, by smallest id. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited. Null and empty texts are kept."""
    return drop_contaminated(docs, scan_parquet(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments of 2048-token sequences, with their ids. Null text yields only the end token."""
    return pack_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result in the shared scratch directory."""
    docs = scan_parquet(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage_fn) = STAGES
    with workspace(spark, "corpus") as staging_dir:
        for name, stage_fn in filter_stages:
            docs = sink_parquet(stage_fn(spark, docs, sf_dir), staging_dir / name)
        return sink_parquet(
            final_stage_fn(spark, docs, sf_dir), new_scratch_folder(spark, final_name)
        )


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, work: str
) -> dict[str, DataFrame]:
    """Like `run`, but checkpoint each stage in the `work` directory and reuse existing checkpoints.

    Returns the results keyed by stage name, in order. Fails if `work` was initialized with different input files.
    """
    checkpoints = CheckpointStore(
        spark, work, [f"{sf_dir}/documents.parquet", f"{sf_dir}/benchmark.parquet"]
    )
    docs = scan_parquet(spark, sf_dir, "documents")
    results = {}
    for name, stage_fn in STAGES:
        docs = results[name] = checkpoints.table(
            name, partial(stage_fn, spark, docs, sf_dir)
        )
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Pack the documents in a data folder into padded sequences and write them as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--work",
        help="keep each stage's result in this folder, and go on from what it holds",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    segments_df = (
        run_with_checkpoints(spark, args.data, args.work)["packing"]
        if args.work
        else run(spark, args.data)
    )
    sink_parquet(assemble_sequences(segments_df), args.output)


if __name__ == "__main__":
    main()
