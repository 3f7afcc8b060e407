"""Apply one corpus operator to a Parquet table, and write its whole result to a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rainfare.llm.decontamination import LeakRule, drop_contaminated
from rainfare.llm.embedding_dedup import link_near_duplicates
from rainfare.llm.jaccard_join import drop_near_duplicates
from rainfare.llm.language import fit_language_model, identify_languages
from rainfare.llm.line_dedup import remove_repeated_lines
from rainfare.llm.packing import pack_by_retrieval
from rainfare.llm.pii import find_personal_data
from rainfare.llm.sharding import write_shards
from rainfare.llm.shingles import Similarity
from rainfare.llm.substring_dedup import remove_repeated_substrings
from rainfare.llm.token_counts import CountCache, count_tokens
from rainfare.llm.tokenizer import Vocabulary
from rainfare.session import build_session
from rainfare.sinks import folders

_TOKENIZER_HELP = "name of a .json or .model file in $TOKENIZER_DIR"


def shard(docs: DataFrame, args: argparse.Namespace) -> None:
    """Shuffle documents into shards with equal numbers of rows."""
    write_shards(docs, args.output, args.shards, seed=args.seed)


def languages(docs: DataFrame, args: argparse.Namespace) -> None:
    """Add each document's predicted language and its score."""
    model = fit_language_model(docs.sparkSession.read.parquet(args.labelled))
    identify_languages(docs, model).write.parquet(args.output)


def personal_data(docs: DataFrame, args: argparse.Namespace) -> None:
    """List the spans of personal data in each document."""
    find_personal_data(docs, min_probability=args.min_probability).write.parquet(
        args.output
    )


def dedup_lines(docs: DataFrame, args: argparse.Namespace) -> None:
    """Remove the lines that are within a few edits of an earlier one."""
    remove_repeated_lines(docs, args.max_edits, args.min_length).write.parquet(
        args.output
    )


def dedup_substrings(docs: DataFrame, args: argparse.Namespace) -> None:
    """Remove every long string of bytes that occurred earlier."""
    remove_repeated_substrings(docs, args.min_length).write.parquet(args.output)


def dedup_documents(docs: DataFrame, args: argparse.Namespace) -> None:
    """Keep one document of each group with similar word shingles."""
    drop_near_duplicates(docs, Similarity(args.words, args.threshold)).write.parquet(
        args.output
    )


def link_embeddings(vectors: DataFrame, args: argparse.Namespace) -> None:
    """Group the similar embeddings of each label."""
    link_near_duplicates(vectors, args.cosine).write.parquet(args.output)


def decontaminate(docs: DataFrame, args: argparse.Namespace) -> None:
    """Drop the documents that hold a benchmark item, verbatim or edited."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    drop_contaminated(docs, benchmark, LeakRule(share=args.share)).write.parquet(
        args.output
    )


def token_counts(docs: DataFrame, args: argparse.Namespace) -> None:
    """Count each document's tokens, encoding only the texts that the cache lacks."""
    cache = CountCache(docs.sparkSession, args.cache)
    count_tokens(docs, Vocabulary.load(args.tokenizer), cache).write.parquet(
        args.output
    )


def pack(docs: DataFrame, args: argparse.Namespace) -> None:
    """Pack related documents into training sequences."""
    pack_by_retrieval(
        docs, Vocabulary.load(args.tokenizer), args.end_id, args.window
    ).write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An output folder that exists is refused before any work is done."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session(f"corpus-{args.command}")
    if folders.exists(spark, args.output):
        parser.error(f"the output folder exists already: {args.output}")
    args.run(spark.read.parquet(args.input), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m rainfare.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        run: Callable[[DataFrame, argparse.Namespace], None],
        **options: tuple[object, str],
    ) -> None:
        """An option is its default and its meaning. With a type in place of the default, it is required."""
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        command.add_argument("input", help="Parquet file or folder")
        command.add_argument("output", help="new folder for the result")
        for name, (default, meaning) in options.items():
            flag = f"--{name.replace('_', '-')}"
            if isinstance(default, type):
                command.add_argument(flag, type=default, required=True, help=meaning)
            else:
                command.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help=f"{meaning} ({default})",
                )

    add(shard, shards=(int, "number of shards"), seed=(0, "decides the order"))
    add(languages, labelled=(str, "documents with a column lang to learn from"))
    add(
        personal_data,
        min_probability=(0.5, "that a span of an uncertain kind must exceed"),
    )
    add(
        dedup_lines,
        max_edits=(2, "between similar lines"),
        min_length=(30, "shorter lines must be equal"),
    )
    add(dedup_substrings, min_length=(100, "bytes of the shortest repeat"))
    add(
        dedup_documents,
        words=(5, "per shingle"),
        threshold=(0.8, "least Jaccard index of a link"),
    )
    add(link_embeddings, cosine=(0.93, "least cosine of a link"))
    add(
        decontaminate,
        benchmark=(str, "table of item_id and text"),
        share=(0.5, "of an item that makes a leak"),
    )
    add(
        token_counts,
        tokenizer=(str, _TOKENIZER_HELP),
        cache=(str, "folder of counts, which later runs reuse"),
    )
    add(
        pack,
        tokenizer=(str, _TOKENIZER_HELP),
        end_id=(int, "follows each document"),
        window=(2048, "tokens per sequence"),
    )
    return parser
