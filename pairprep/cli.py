"""Run one job from the command line. A path that ends in .csv is CSV; any other is Parquet."""

import pkgutil
from argparse import ArgumentParser, Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pairprep.commands import CommandRegistry, Options, option
from pairprep.functions.missing import CONTENT_NOT_FOUND, FETCH_FAILED
from pairprep.functions.tokens import MAX_LENGTH
from pairprep.functions.urls import SearchEndpoint
from pairprep.functions.vocabulary import SpecialTokens, Vocabulary
from pairprep.models.interface import FINE_TUNED, ORIGINAL, Model, TrainingSettings
from pairprep.models.loading import load_model, network_scorer
from pairprep.operators import generation
from pairprep.operators.pages import Fetch, stored_fetch
from pairprep.operators.search import Search, stored_search
from pairprep.plans import collection, inference, maintenance, preparation, training
from pairprep.plans.workflow import STAGE_OUTPUTS, Trainer, Workflow
from pairprep.sources import layouts, web
from pairprep.sources.files import read_rows, write_rows
from pairprep.sources.keyed_table import KeyedTable
from pairprep.sources.lookup_table import LookupTable
from pairprep.streaming import collection as collection_streams
from pairprep.streaming import features, prompts, scores
from pairprep.streaming.feed import Feed

commands = CommandRegistry("pairprep", __doc__)
main = commands.run


def _add_web_options(parser: ArgumentParser) -> None:
    search_group = parser.add_mutually_exclusive_group(required=True)
    search_group.add_argument(
        "--replies", metavar="PATH", help="answer searches from this log"
    )
    search_group.add_argument(
        "--endpoint", nargs=2, metavar=("URL", "ENGINE"), help="search live"
    )
    parser.add_argument(
        "--key-variable", help="the executors' variable that holds the search key"
    )
    parser.add_argument(
        "--fetches", metavar="PATH", help="take pages from this log, not the web"
    )
    parser.add_argument(
        "--transport", type=pkgutil.resolve_name, help="your function to fetch pages"
    )
    parser.add_argument(
        "--max-page-bytes", type=int, help="count a larger page as a failed fetch"
    )
    for name, arg_type in {"connections": int, "per_second": float}.items():
        flag = f"--{name.replace('_', '-')}"
        default = getattr(web.Budget, name)
        parser.add_argument(
            flag, type=arg_type, default=default, help="the limit for each host"
        )
    parser.add_argument(
        "--host-budget",
        action="append",
        default=[],
        nargs=3,
        metavar=("HOST", "CONNECTIONS", "PER_SECOND"),
        help="other limits for one host, such as the search service",
    )


def _build_web_clients(spark: SparkSession, args: Namespace) -> tuple[Search, Fetch]:
    host_budgets = {
        host.lower(): web.Budget(int(n), float(rate))
        for host, n, rate in args.host_budget
    }
    budget = web.Budget(args.connections, args.per_second, host_budgets)
    if args.replies:
        search = stored_search(read_rows(spark, args.replies, layouts.SEARCH_REPLIES))
    else:
        transport = web.HttpTransport(key_variable=args.key_variable)
        search = web.live_search(
            transport, SearchEndpoint(*args.endpoint), budget=budget
        )
    if args.fetches:
        return search, stored_fetch(
            read_rows(spark, args.fetches, layouts.PAGE_FETCHES)
        )
    transport = args.transport or web.HttpTransport(max_bytes=args.max_page_bytes)
    return search, web.live_fetch(transport, budget=budget)


def _add_vocabulary_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--vocabulary", metavar="PATH", help="a byte-level BPE tokenizer.json"
    )
    metavars = ("START", "PAD", "END", "SIZE")
    parser.add_argument(
        "--markers", nargs=4, type=int, metavar=metavars, help="its special ids"
    )


def _load_vocabulary(spark: SparkSession, args: Namespace) -> Vocabulary:
    if bool(args.vocabulary) != bool(args.markers):
        raise SystemExit("--vocabulary and --markers go together")
    if args.vocabulary:
        return Vocabulary.from_file(
            spark, args.vocabulary, SpecialTokens(*args.markers)
        )
    return Vocabulary.installed(spark)


_TUNING_SETTINGS = {
    "epochs": (int, "passes over all examples"),
    "width": (int, "tasks that share an epoch; by default more for more examples"),
    "rounds": (
        int,
        "about how often in an epoch the tasks merge what they have learned",
    ),
    "learning_rate": (float, "the rate after the warm-up"),
    "logging_steps": (int, "steps per row of the loss log"),
}


def _add_tuning_options(parser: ArgumentParser) -> None:
    for name, (arg_type, help_text) in _TUNING_SETTINGS.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, help=help_text
        )


def _build_training_settings(
    args: Namespace, defaults: TrainingSettings
) -> TrainingSettings:
    overrides = {name: getattr(args, name) for name in _TUNING_SETTINGS}
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _model_option(name: str, required: bool = True) -> Options:
    help_text = "[plain:]NETWORK_FOLDER, transformers:NAME, python:LOADER[=FOLDER] or first-words:N"
    return option(name, required=required, metavar="MODEL", help=help_text)


def _load_models(spark: SparkSession, args: Namespace) -> dict[str, Model]:
    return {
        ORIGINAL: load_model(spark, args.original),
        FINE_TUNED: load_model(spark, args.tuned),
    }


_MODEL_OPTIONS = (_model_option("--original"), _model_option("--tuned"))
_MAX_LENGTH_OPTION = option("--max-length", type=int, default=MAX_LENGTH)
_LABEL_PAD_ID_OPTION = option(
    "--label-pad-id", type=int, help="-100 leaves padding out of the loss"
)
_EPOCHS_OPTION = option("--epochs", type=int, default=TrainingSettings.epochs)
_KEEP_CASE_OPTION = option(
    "--keep-case", dest="lower", action="store_false", help="do not lower-case"
)
_DROP_FAILED_OPTION = option(
    "--drop-failed",
    dest="sentinels",
    action="store_const",
    const=(CONTENT_NOT_FOUND, FETCH_FAILED),
    default=(CONTENT_NOT_FOUND,),
    help="treat failed fetches as missing",
)
_INTERVAL_OPTION = option(
    "--interval", help='keep running, with a batch every e.g. "1 minute"'
)
_EXPIRE_AFTER_OPTION = option(
    "--expire-after",
    type=int,
    metavar="WRITES",
    help="remove this run's table parts once they have been obsolete for so many writes",
)


def _build_feed(spark: SparkSession, args: Namespace) -> Feed:
    expire_after = getattr(args, "expire_after", None)
    return Feed(
        spark, args.inbox, args.checkpoint, args.interval, expire_after=expire_after
    )


@commands.job("keywords output", _add_web_options)
def collect(spark: SparkSession, args: Namespace) -> None:
    """Collect articles for JSON keyword lists."""
    collection.collect_articles(
        spark, args.keywords, args.output, *_build_web_clients(spark, args)
    )


@commands.job("pairs articles output", _DROP_FAILED_OPTION)
def combine(spark: SparkSession, args: Namespace) -> None:
    """Merge existing pairs and articles into one corpus."""
    preparation.combine_corpus(
        spark, args.pairs, args.articles, args.output, args.sentinels
    )


@commands.job("input output", _KEEP_CASE_OPTION)
def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean a combined corpus."""
    preparation.clean_corpus(spark, args.input, args.output, args.lower)


@commands.job("input output", _KEEP_CASE_OPTION)
def clean_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Clean a directory of CSV files with differing headers, quarantining malformed records."""
    preparation.clean_delivered_files(spark, args.input, args.output, args.lower)


@commands.job("pairs articles output", _DROP_FAILED_OPTION, _KEEP_CASE_OPTION)
def prepare(spark: SparkSession, args: Namespace) -> None:
    """Combine and clean in one pass."""
    paths = (args.pairs, args.articles, args.output)
    preparation.prepare_corpus(spark, *paths, args.sentinels, args.lower)


@commands.job(
    "input output", _add_vocabulary_options, _MAX_LENGTH_OPTION, _LABEL_PAD_ID_OPTION
)
def tokenize(spark: SparkSession, args: Namespace) -> None:
    """Tokenize a cleaned corpus into fixed-length features."""
    preparation.tokenize_corpus(
        spark,
        args.input,
        args.output,
        _load_vocabulary(spark, args),
        args.max_length,
        args.label_pad_id,
    )


@commands.job("input output", _add_vocabulary_options, _MAX_LENGTH_OPTION)
def batch(spark: SparkSession, args: Namespace) -> None:
    """Stack features into shuffled training batches and ordered validation batches."""
    special_tokens = _load_vocabulary(spark, args).markers
    training.write_batches(
        spark, args.input, args.output, special_tokens, max_length=args.max_length
    )


@commands.job(
    "input output",
    _add_vocabulary_options,
    _MAX_LENGTH_OPTION,
    option("--base", metavar="PATH", help="a saved token model to go on from"),
    option(
        "--validation",
        metavar="PATH",
        help="features to validate on; by default the input",
    ),
    _EPOCHS_OPTION,
)
def fine_tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the token model, a baseline for the loss, and save its best checkpoint."""
    return training.fine_tune(
        spark,
        args.input,
        args.output,
        _load_vocabulary(spark, args),
        TrainingSettings(epochs=args.epochs),
        base_dir=args.base,
        validation_path=args.validation,
        max_length=args.max_length,
    )


@commands.job("input output", _add_vocabulary_options)
def export_networks(spark: SparkSession, args: Namespace) -> None:
    """Export each network in a weights table to a model directory."""
    weights = read_rows(spark, args.input, layouts.NETWORK_WEIGHTS)
    training.export_networks(weights, args.output, _load_vocabulary(spark, args))


@commands.job(
    "input base output",
    _add_vocabulary_options,
    _MAX_LENGTH_OPTION,
    _add_tuning_options,
)
def tune_network(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fine-tune a saved network and save its best checkpoint, resuming any interrupted run."""
    tuning_args = (
        args.input,
        args.output,
        _load_vocabulary(spark, args),
        _build_training_settings(args, TrainingSettings()),
    )
    return training.tune_network(
        spark, *tuning_args, base_dir=args.base, max_length=args.max_length
    )


@commands.job(
    "input output",
    _add_vocabulary_options,
    _MAX_LENGTH_OPTION,
    option("--models", nargs="+", required=True, metavar="FOLDER"),
    option(
        "--loader",
        type=pkgutil.resolve_name,
        default=network_scorer,
        help="your function from a folder to a scorer",
    ),
)
def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report each saved model's loss on stored features and save a copy of the best model."""
    model_dirs = {path: path for path in args.models}
    special_tokens = _load_vocabulary(spark, args).markers
    return training.validate_models(
        spark,
        model_dirs,
        args.input,
        args.output,
        args.loader,
        special_tokens,
        args.max_length,
    )


@commands.job("input output", _model_option("--model"))
def generate(spark: SparkSession, args: Namespace) -> None:
    """Generate predictions for a table's input column with one model."""
    inference.generate(
        spark, args.model, load_model(spark, args.model), args.input, args.output
    )


@commands.job("input output", *_MODEL_OPTIONS)
def compare(spark: SparkSession, args: Namespace) -> None:
    """Generate responses from both models for a log of prompt requests."""
    requests = read_rows(spark, args.input, layouts.PROMPT_REQUESTS)
    write_rows(
        generation.compare_answers(requests, _load_models(spark, args)), args.output
    )


@commands.job("input output", *_MODEL_OPTIONS)
def evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report both models' ROUGE F1 on evaluation pairs."""
    return inference.evaluate_models(
        spark, args.input, _load_models(spark, args), args.output
    )


@commands.job(
    "keywords pairs output",
    _add_web_options,
    _add_vocabulary_options,
    option(
        "--examples",
        metavar="PATH",
        help="go on to fine-tune, and evaluate on these pairs",
    ),
    option("--base", metavar="PATH", help="the folder of the model to tune"),
    _model_option("--original", required=False),
    option(
        "--trainer",
        type=pkgutil.resolve_name,
        default=Trainer(),
        help="your own Trainer",
    ),
    option(
        "--sample",
        action="append",
        default=[],
        help="a prompt for both models to answer",
    ),
    _add_tuning_options,
    _MAX_LENGTH_OPTION,
    _LABEL_PAD_ID_OPTION,
    _DROP_FAILED_OPTION,
    option("--force", action="append", default=[], choices=list(STAGE_OUTPUTS)),
)
def workflow(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run the stages in order, reusing the output of completed stages."""
    if not bool(args.examples) == bool(args.base) == bool(args.original):
        raise SystemExit("--examples, --base and --original go together")
    paths = args.keywords, args.pairs, args.output
    trainer = replace(
        args.trainer, settings=_build_training_settings(args, args.trainer.settings)
    )
    options = trainer, args.max_length, args.label_pad_id, args.sentinels
    pipeline = Workflow(
        spark,
        *paths,
        *_build_web_clients(spark, args),
        _load_vocabulary(spark, args),
        *options,
    )
    if args.examples:
        original_model = load_model(spark, args.original)
        return pipeline.run_to_report(
            args.base, original_model, args.examples, args.sample, args.force
        )
    pipeline.run_to_features(args.force)
    return None


@commands.job("articles fetches output")
def repair(spark: SparkSession, args: Namespace) -> None:
    """Backfill articles whose fetch failed from later successful fetches."""
    articles = read_rows(spark, args.articles, layouts.STORED_ARTICLES)
    fetches = read_rows(spark, args.fetches, layouts.PAGE_FETCHES)
    maintenance.repair_failed_articles(articles, fetches, args.output)


@commands.job("pairs articles output")
def append(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append a batch of articles to the stored corpus and report corpus growth."""
    maintenance.initialize_corpus(
        read_rows(spark, args.pairs, layouts.PAIRS), args.output
    )
    new_articles = read_rows(spark, args.articles, layouts.STORED_ARTICLES)
    maintenance.append_articles(new_articles, args.output)
    return maintenance.corpus_growth(spark, args.output).orderBy("day", ascending=False)


@commands.job("table", option("--older-than", type=int, default=0, metavar="WRITES"))
def obsolete_parts(spark: SparkSession, args: Namespace) -> None:
    """Print the paths of a keyed table's obsolete parts for retention cleanup."""
    for path in KeyedTable(spark, args.table, schema="", key=()).obsolete_parts(
        args.older_than
    ):
        print(path)


@commands.job("input predictions output", *_MODEL_OPTIONS)
def resume(spark: SparkSession, args: Namespace) -> None:
    """Generate only the predictions missing from a prediction log."""
    examples = read_rows(spark, args.input, layouts.STORED_EVAL_PAIRS)
    logged_predictions = read_rows(spark, args.predictions, layouts.PREDICTIONS)
    maintenance.resume_generation(
        examples, logged_predictions, _load_models(spark, args), args.output
    )


@commands.job("fetches output")
def index_pages(spark: SparkSession, args: Namespace) -> None:
    """Store each link's current text, laid out for stream-articles to look links up in."""
    fetches = read_rows(spark, args.fetches, layouts.PAGE_FETCHES)
    collection_streams.current_page_texts(fetches, args.output)


def _add_page_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--pages", metavar="PATH", help="what index-pages has stored"
    )
    source_group.add_argument(
        "--fetches", metavar="PATH", help="a fetch log to index at every start"
    )


@commands.job("inbox checkpoint output", _add_page_options, _INTERVAL_OPTION)
def stream_articles(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Build articles from a stream of search responses."""
    if args.pages:
        page_texts = LookupTable.open(spark, args.pages)
    else:
        fetches = read_rows(spark, args.fetches, layouts.PAGE_FETCHES)
        page_texts = collection_streams.current_page_texts(fetches)
    return collection_streams.collect_articles(
        _build_feed(spark, args), page_texts, args.output
    )


@commands.job("inbox checkpoint output", _INTERVAL_OPTION, _EXPIRE_AFTER_OPTION)
def stream_pages(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Upsert each URL's current text from a stream of page fetches."""
    return collection_streams.update_article_store(
        _build_feed(spark, args), args.output
    )


@commands.job(
    "inbox checkpoint output",
    _INTERVAL_OPTION,
    _add_vocabulary_options,
    _MAX_LENGTH_OPTION,
)
def stream_features(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Clean and tokenize a stream of articles."""
    vocabulary = _load_vocabulary(spark, args)
    return features.append_features(
        _build_feed(spark, args), args.output, vocabulary, args.max_length
    )


@commands.job("inbox checkpoint output", _INTERVAL_OPTION, *_MODEL_OPTIONS)
def stream_answers(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Generate responses from both models for a stream of prompts."""
    return prompts.answer_prompts(
        _build_feed(spark, args), args.output, _load_models(spark, args)
    )


@commands.job(
    "inbox checkpoint output",
    _INTERVAL_OPTION,
    _EXPIRE_AFTER_OPTION,
    _add_vocabulary_options,
)
def stream_traffic(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Count incoming prompts and their tokens by hour."""
    return prompts.track_traffic(
        _build_feed(spark, args), args.output, _load_vocabulary(spark, args)
    )


@commands.job(
    "inbox checkpoint examples output", _INTERVAL_OPTION, _EXPIRE_AFTER_OPTION
)
def stream_scores(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update each model's mean ROUGE F1 from a stream of predictions."""
    examples = read_rows(spark, args.examples, layouts.STORED_EVAL_PAIRS)
    return scores.track_scores(_build_feed(spark, args), examples, args.output)


@commands.job("data output", option("name", help="for example corpus.corpus_funnel"))
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of the standard tables and write the result."""
    query_fn = pkgutil.resolve_name(f"{__package__}.queries.{args.name}")
    write_rows(query_fn(spark, args.data), args.output)
