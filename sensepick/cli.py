"""Command-line interface. Run `python -m sensepick <command> --help` for details on each job."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensepick import plans
from sensepick.functions.tokens import EnglishTokenizer, Tokenizer, unicode_words
from sensepick.jobs import answering, indexing
from sensepick.session import get_session
from sensepick.settings import Settings
from sensepick.sources.tables import read_stop_words
from sensepick.streaming import pages, searches
from sensepick.streaming.micro_batches import TriggerConfig


def run_query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a predefined query on a folder of tables. Show the first rows or write all to Parquet."""
    queries = plans.catalog()
    if name not in queries:
        raise SystemExit(f"no query {name!r}; choose from {', '.join(sorted(queries))}")
    result = queries[name](spark, tables)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


COMMANDS: dict[str, Callable] = {
    "search": answering.search_end_to_end,
    "search-text": answering.search_text_dump,
    "import-text": indexing.import_text_dump,
    "validate": indexing.validate_corpus,
    "index": indexing.index_corpus,
    "train": indexing.build_index,
    "refresh": indexing.refresh_index,
    "factorize": indexing.factorize_index,
    "fold-in": indexing.fold_in_edits,
    "merge-edits": indexing.merge_article_edits,
    "answer": answering.answer_requests,
    "answer-log": answering.resolve_query_log,
    "update-cache": answering.upsert_answer_cache,
    "stream-answers": searches.start_answering,
    "stream-route-counts": searches.start_counting_routes,
    "stream-titles": pages.start_title_index,
    "stream-edit-topics": pages.start_classifying_edits,
    "stream-idf": pages.start_fitting_idf,
    "query": run_query,
}

# Help text for the jobs' string parameters, each exposed as a CLI option of the same name.
OPTION_HELP = {
    "dump": "Parquet table of pages",
    "text_folder": "folder of text files with one page per line",
    "requests": "Parquet table of keyword and category requests",
    "log": "Parquet table or folder of search form submissions",
    "edit_feed": "Parquet table or folder of page edits",
    "labels": "Parquet table of editors' topics; without it, topics are learned",
    "index": "folder of a stored index",
    "output": "folder to write to",
    "name": "name of the query",
    "tables": "folder with one <table>.parquet per input table",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="sensepick", description="Category-aware article search."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_parameter_options(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    job, spark = COMMANDS[args.command], get_session()
    param_names = list(inspect.signature(job).parameters)[1:]
    result = job(
        spark, **{name: _resolve_argument(name, args, spark) for name in param_names}
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def _add_parameter_options(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name in OPTION_HELP:
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            _to_cli_flag(parameter.name),
            required=is_required,
            help=OPTION_HELP[parameter.name],
        )
    elif parameter.name == "tokenizer":
        parser.add_argument(
            "--tokenizer", choices=("english", "unicode"), default="english"
        )
        if parameter.default is parameter.empty:
            parser.add_argument(
                "--stop-words", help="Parquet table; default: Spark's English list"
            )
    elif parameter.name == "settings":
        for field in dataclasses.fields(Settings):
            parser.add_argument(
                _to_cli_flag(field.name),
                type=field.type,
                default=field.default,
                help="default: %(default)r",
            )
    elif parameter.name == "min_parts":
        help_text = "least number of splits to read the files in; default: %(default)r"
        parser.add_argument(
            "--min-parts", type=int, default=parameter.default, help=help_text
        )
    elif parameter.name == "pace":
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all that are waiting"
        )
        parser.add_argument(
            "--interval", help="such as '30 seconds'; default: end when caught up"
        )


def _resolve_argument(
    name: str, args: argparse.Namespace, spark: SparkSession
) -> object:
    if name == "tokenizer":
        return _build_tokenizer(args, spark)
    if name in ("settings", "pace"):
        config_cls = Settings if name == "settings" else TriggerConfig
        return config_cls(
            *(getattr(args, field.name) for field in dataclasses.fields(config_cls))
        )
    return getattr(args, name)


def _build_tokenizer(args: argparse.Namespace, spark: SparkSession) -> Tokenizer | None:
    if args.tokenizer == "unicode":
        return unicode_words
    if "stop_words" not in args:
        # The job reads a stored index, which has its own stop words.
        return None
    if args.stop_words:
        return EnglishTokenizer(read_stop_words(spark, args.stop_words))
    return EnglishTokenizer(StopWordsRemover.loadDefaultStopWords("english"))


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
