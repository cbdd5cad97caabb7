"""Run one text operator on a Parquet table or on archives, and write its result to a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from studylake.llm import language_id, language_model, warc
from studylake.llm.chat import format_conversations
from studylake.llm.decontamination import MatchRules, find_contamination
from studylake.llm.exact_dedup import DedupIndex
from studylake.llm.licenses import scan_licenses
from studylake.llm.packing import assemble_sequences, pack_documents
from studylake.llm.sharding import assign_shards, write_shards
from studylake.llm.simhash import near_duplicates
from studylake.session import build_session
from studylake.sources.files import Location
from studylake.sources.tables import sink_parquet

# Returns the table to store, unless it has written the output itself.
Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def run_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write pages (page_id, url, html) as WARC archives."""
    warc.write_archives(spark.read.parquet(args.input), args.output)


def run_salvage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover the records of WARC archives, and log the bytes that hold none."""
    warc.salvage_archives(spark, args.input, args.output).groupBy(
        "reason"
    ).count().show(truncate=False)


def run_learn_languages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn language profiles from documents that have a lang."""
    language_id.save_profiles(
        spark, language_id.learn_languages(spark.read.parquet(args.input)), args.output
    )


def run_identify_languages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add each document's language and its score."""
    return language_id.identify_languages(
        spark.read.parquet(args.input), language_id.load_profiles(spark, args.model)
    )


def run_exact_duplicates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Say for each document which of the texts equal to it stays."""
    return DedupIndex(spark, args.input, args.index).ingest().decisions()


def run_near_duplicates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give each document's SimHash and its group of near copies."""
    return near_duplicates(
        spark.read.parquet(args.input), args.shingle_words, args.max_distance
    )


def run_contamination(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the benchmark items that each document holds."""
    rules = MatchRules(edit_rate=args.edit_rate)
    return find_contamination(
        spark.read.parquet(args.input), spark.read.parquet(args.benchmark), rules
    )


def run_licenses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add each document's licence notices and tags."""
    return scan_licenses(spark.read.parquet(args.input))


def run_train_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a language model on all documents."""
    language_model.save_language_model(
        language_model.train_language_model(spark.read.parquet(args.input)), args.output
    )


def run_score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give each document's log probability and perplexity."""
    model = language_model.load_language_model(spark, args.model)
    return language_model.score_texts(spark.read.parquet(args.input), model)


def run_chat(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fold a log of chat events into formatted conversations with loss spans."""
    return format_conversations(
        spark.read.parquet(args.input), turns_per_part=args.turns_per_part
    )


def run_pack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tokenize documents and pack similar ones into sequences."""
    return assemble_sequences(
        pack_documents(spark.read.parquet(args.input), args.tokenizer, args.length),
        args.length,
    )


def run_shard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write documents as balanced shards."""
    write_shards(
        assign_shards(spark.read.parquet(args.input), args.shards, slack=args.slack),
        args.output,
    )


def build_parser() -> argparse.ArgumentParser:
    """The arguments of every command."""
    parser = argparse.ArgumentParser(prog="studylake.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> argparse.ArgumentParser:
        name = command.__name__.removeprefix("run_").replace("_", "-")
        added = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        added.add_argument("input", help="file or folder to read")
        added.add_argument("output", help="new folder for the result")
        added.set_defaults(command=command)
        return added

    for command in (
        run_archive,
        run_salvage,
        run_licenses,
        run_learn_languages,
        run_train_model,
    ):
        add(command)
    add(run_identify_languages).add_argument(
        "--model", required=True, help="output of learn-languages"
    )
    add(run_score).add_argument("--model", required=True, help="output of train-model")
    add(run_exact_duplicates).add_argument(
        "--index", help="keep the state here, so that only new files are hashed"
    )
    near = add(run_near_duplicates)
    near.add_argument("--shingle-words", type=int, default=3)
    near.add_argument(
        "--max-distance",
        type=int,
        default=3,
        help="most bits in which linked fingerprints differ",
    )
    contamination = add(run_contamination)
    contamination.add_argument(
        "--benchmark", required=True, help="Parquet table of item_id and text"
    )
    contamination.add_argument(
        "--edit-rate",
        type=float,
        default=MatchRules.edit_rate,
        help="most edits per word",
    )
    add(run_chat).add_argument(
        "--turns-per-part",
        type=int,
        default=1000,
        help="cut longer conversations into parts",
    )
    pack = add(run_pack)
    pack.add_argument(
        "--tokenizer",
        help="tokenizers file; default: byte_bpe_50k.json in $TOKENIZER_DIR",
    )
    pack.add_argument("--length", type=int, default=2048, help="tokens per sequence")
    shard = add(run_shard)
    shard.add_argument("--shards", type=int, required=True)
    shard.add_argument(
        "--slack",
        type=float,
        default=0.0,
        help="share by which a shard may exceed the mean",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An output that exists is refused before any work is done."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    if (result := args.command(spark, args)) is not None:
        sink_parquet(result, args.output)
