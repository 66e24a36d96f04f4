"""Run a corpus operator from the command line, reading Parquet and writing to a new directory."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from pairprep import storage
from pairprep.commands import CommandRegistry, option
from pairprep.functions.vocabulary import read_installed_tokenizer
from pairprep.llm import (
    bpe,
    context_mixing,
    decontamination,
    jaccard,
    language,
    licenses,
    preferences,
    ranking,
    repetition,
    sharding,
    spelling,
    substrings,
    urls,
)
from pairprep.llm.columns import use_small_batches

commands = CommandRegistry("pairprep.llm", __doc__)

_TOKENIZER_OPTION = option(
    "--tokenizer", metavar="PATH", help="a byte-level BPE tokenizer.json"
)
_RULES_OPTION = option(
    "--rules",
    metavar="PATH",
    help='JSON such as [["block", "example.com", "/ads/"]], or for long lists a path ending in '
    ".parquet with the columns verdict, host and path",
)


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(args.input)


def _load_tokenizer(spark: SparkSession, args: Namespace) -> bpe.Tokenizer:
    if args.tokenizer:
        return bpe.Tokenizer.from_file(spark, args.tokenizer)
    return bpe.Tokenizer.from_json(spark, read_installed_tokenizer())


def _load_rules(spark: SparkSession, args: Namespace) -> list[urls.Rule] | DataFrame:
    if args.rules and args.rules.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(args.rules)
    return (
        [urls.Rule(*fields) for fields in storage.read_json(spark, args.rules)]
        if args.rules
        else []
    )


def _read_labelled_urls(spark: SparkSession, args: Namespace) -> DataFrame:
    df = _read_input(spark, args)
    return urls.label_by_rules(df, _load_rules(spark, args)) if args.rules else df


@commands.job("input output")
def fit_languages(spark: SparkSession, args: Namespace) -> None:
    """Train and save a language identification model, using the lang column as the label."""
    language.fit_language_model(_read_input(spark, args)).save(spark, args.output)


@commands.job(
    "input model output",
    option("--min-score", type=float, default=language.MIN_SCORE),
    option("--keep", nargs="+", metavar="LANG", help="only these languages"),
)
def filter_languages(spark: SparkSession, args: Namespace) -> None:
    """Keep documents written in one of the model's languages."""
    model = language.LanguageModel.load(spark, args.model)
    documents = _read_input(spark, args)
    filtered = language.drop_unidentified(
        documents, model, args.min_score, languages=args.keep
    )
    filtered.write.parquet(args.output)


@commands.job("input output")
def filter_quality(spark: SparkSession, args: Namespace) -> None:
    """Drop short, repetitive or symbol-heavy documents."""
    repetition.drop_low_quality(_read_input(spark, args)).write.parquet(args.output)


@commands.job(
    "input output",
    option("--shingle-words", type=int, default=jaccard.SHINGLE_WORDS),
    option("--threshold", type=float, default=jaccard.THRESHOLD),
)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Keep one document per cluster of near-duplicates."""
    deduplicated = jaccard.drop_near_duplicates(
        _read_input(spark, args), args.shingle_words, args.threshold
    )
    deduplicated.write.parquet(args.output)


@commands.job(
    "input output", option("--min-words", type=int, default=substrings.MIN_WORDS)
)
def cut_repeats(spark: SparkSession, args: Namespace) -> None:
    """Remove long duplicate passages from the documents."""
    substrings.remove_repeats(_read_input(spark, args), args.min_words).write.parquet(
        args.output
    )


@commands.job("input index")
def index(spark: SparkSession, args: Namespace) -> None:
    """Add documents to a search index, creating it if it does not exist."""
    ranking.add_to_index(_read_input(spark, args), args.index)


@commands.job(
    "input index output", option("--results", type=int, default=ranking.DEFAULT_TOP_K)
)
def search(spark: SparkSession, args: Namespace) -> None:
    """Rank the indexed documents for each query, given by the query_id and text columns."""
    results = ranking.search_index(
        spark.read.parquet(args.index), _read_input(spark, args), args.results
    )
    results.write.parquet(args.output)


@commands.job(
    "input output",
    option("--min-length", type=int, default=spelling.MIN_LENGTH),
    option("--min-count", type=int, default=spelling.MIN_COUNT),
    option("--ratio", type=float, default=spelling.RATIO),
)
def group_spellings(spark: SparkSession, args: Namespace) -> None:
    """List the corpus words, mapping possible misspellings to their more frequent form."""
    thresholds = args.min_length, args.min_count, args.ratio
    spelling.spelling_variants(_read_input(spark, args), *thresholds).write.parquet(
        args.output
    )


@commands.job(
    "input benchmark output",
    option("--window", type=int, default=decontamination.WINDOW_WORDS),
    option("--min-hit-percent", type=float, default=decontamination.MIN_HIT_PERCENT),
)
def decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that overlap with a benchmark."""
    inputs = _read_input(spark, args), spark.read.parquet(args.benchmark)
    decontaminated = decontamination.drop_contaminated(
        *inputs, args.window, args.min_hit_percent
    )
    decontaminated.write.parquet(args.output)


@commands.job(
    "input output",
    option(
        "--templates",
        metavar="PATH",
        help='more, as JSON: [["label", "notice text", 0.8]]',
    ),
)
def scan_licenses(spark: SparkSession, args: Namespace) -> None:
    """List the license names and notices in each document."""
    custom_templates = (
        storage.read_json(spark, args.templates) if args.templates else []
    )
    templates = [
        *licenses.TEMPLATES,
        *(licenses.Template(*fields) for fields in custom_templates),
    ]
    licenses.scan_licenses(_read_input(spark, args), templates).write.parquet(
        args.output
    )


@commands.job("input output")
def fit_compression(spark: SparkSession, args: Namespace) -> None:
    """Train a context-mixing model on all documents and save it."""
    context_mixing.fit_mixing_model(_read_input(spark, args)).save(spark, args.output)


@commands.job("input model output")
def score(spark: SparkSession, args: Namespace) -> None:
    """Add each document's bits per byte under a context-mixing model."""
    model = context_mixing.MixingModel.load(spark, args.model)
    context_mixing.score_documents(_read_input(spark, args), model).write.parquet(
        args.output
    )


@commands.job("input output", _RULES_OPTION)
def fit_urls(spark: SparkSession, args: Namespace) -> None:
    """Train and save a URL classifier, with labels from rules if given, else the blocked column."""
    urls.fit_url_model(_read_labelled_urls(spark, args)).save(spark, args.output)


@commands.job("input output", _RULES_OPTION)
def validate_urls(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the fit-urls classifier on hosts held out from training."""
    urls.validate_url_model(_read_labelled_urls(spark, args)).write.parquet(args.output)


@commands.job("input model output", _RULES_OPTION)
def judge_urls(spark: SparkSession, args: Namespace) -> None:
    """Classify each page's URL and add the verdict to its row."""
    model = urls.UrlModel.load(spark, args.model)
    urls.classify_urls(
        _read_input(spark, args), _load_rules(spark, args), model
    ).write.parquet(args.output)


@commands.job("input output")
def format_preferences(spark: SparkSession, args: Namespace) -> None:
    """Split chosen and rejected conversations into a prompt and two masked completions."""
    preferences.format_preferences(_read_input(spark, args)).write.parquet(args.output)


@commands.job("input output", _TOKENIZER_OPTION)
def encode(spark: SparkSession, args: Namespace) -> None:
    """Replace each document's text with its token ids."""
    encoded = bpe.encode_documents(
        _read_input(spark, args), _load_tokenizer(spark, args)
    )
    encoded.drop("text").write.parquet(args.output)


@commands.job("input output", _TOKENIZER_OPTION)
def decode(spark: SparkSession, args: Namespace) -> None:
    """Replace each document's token ids with the decoded text."""
    text = _load_tokenizer(spark, args).decode("ids")
    _read_input(spark, args).withColumn("text", text).drop("ids").write.parquet(
        args.output
    )


@commands.job(
    "input output",
    option("--shards", type=int, required=True),
    option("--seed", type=int, default=0),
)
def shard(spark: SparkSession, args: Namespace) -> None:
    """Shuffle the documents deterministically into equal-sized shards."""
    sharding.write_shards(
        _read_input(spark, args), args.output, args.shards, seed=args.seed
    )
