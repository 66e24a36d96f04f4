"""URL classification by host rules, falling back to gradient-boosted trees when no rule matches.

The trees use only lexical URL features, so they generalize to unlisted hosts (Ma et al. 2009).
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairprep import storage
from pairprep.llm.columns import ascii_lower, temp_column_name
from pairprep.operators.joins import salted_join

MAX_RULES = 1_000
_URLS_PER_TASK = 10_000
_SMOOTHING_WEIGHT = 20
_FOLDS, _NO_FOLD = 5, -1


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def host(url: Column | str) -> Column:
    """Extract the host after the first ``://``, up to ``/``, ``?`` or ``#``; empty if missing."""
    return ascii_lower(F.regexp_extract(F.nvl(url, F.lit("")), "://([^/?#]*)", 1))


def path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.nvl(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def longest_matching_rule(
    url_host: Column, url_path: Column, rules: Sequence[Rule]
) -> Column:
    """Return ``(rule, verdict)`` of the longest matching rule, or null. Ties resolve to block."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"Pass more than {MAX_RULES} rules as a table")
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict), reverse=True
    )
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in sorted_rules))
    rule_array = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )

    def matches_url(rule: Column) -> Column:
        in_domain = (url_host == rule["host"]) | url_host.endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return in_domain & url_path.startswith(rule["path"])

    def to_match_struct(rule: Column) -> Column:
        name = F.concat(rule["host"], rule["path"])
        return F.struct(name.alias("rule"), rule["verdict"].alias("verdict"))

    return F.get(F.transform(F.filter(rule_array, matches_url), to_match_struct), 0)


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _join_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Materialize the longest match as ``(place, fitting)`` per matched ``(place, host, path)``.

    Each URL yields one candidate per domain suffix and distinct rule path length for that domain,
    regardless of how many rules the domain has. Hot domain and rule keys are salted.
    """
    rules = rules.selectExpr("verdict", "host", "nvl(path, '/') AS path").dropna()
    max_dots = rules.select(F.zeroifnull(F.max(_count(F.col("host"), ".")))).first()[0]
    label_counts = F.sequence(
        F.lit(1), F.least(_count(F.col("host"), "."), F.lit(max_dots)) + 1
    )
    domains = urls.withColumn("labels", F.explode(label_counts))
    domains = domains.selectExpr(
        "place", "path", "substring_index(host, '.', -labels) AS host"
    )
    path_lengths = rules.groupBy("host").agg(
        F.collect_set(F.length("path")).alias("lengths")
    )
    # "?" never occurs in a URL's host or path, so it is a safe delimiter for the join key.
    candidates = (
        salted_join(domains, path_lengths, "host", ["place"], "inner")
        .withColumn("length", F.explode("lengths"))
        .selectExpr("place", "concat(host, '?', left(path, length)) AS start")
    )
    priority = F.expr(
        "struct(length(concat(host, path)), verdict, concat(host, path) AS rule)"
    )
    prefixes = rules.groupBy(F.expr("concat(host, '?', path) AS start"))
    prefixes = prefixes.agg(F.max(priority).alias("fitting"))
    matches = salted_join(
        storage.materialize(candidates, "url-starts"),
        prefixes,
        "start",
        ["place"],
        "inner",
    )
    longest_matches = matches.groupBy("place").agg(F.max("fitting").alias("fitting"))
    return storage.materialize(longest_matches, "url-rules")


@storage.releases_scratch
def _with_matching_rule(
    df: DataFrame, parts: Column, rules: Sequence[Rule] | DataFrame, output_col: str
) -> DataFrame:
    """Add struct ``output_col`` with the ``rule`` and ``verdict`` of the longest matching rule."""
    if not isinstance(rules, DataFrame):
        return df.withColumn(
            output_col, longest_matching_rule(parts["host"], parts["path"], rules)
        )
    join_key = F.concat(parts["host"], parts["path"]).alias("place")
    urls = df.groupBy(
        join_key, parts["host"].alias("host"), parts["path"].alias("path")
    ).count()
    urls = storage.materialize(urls, "url-places")
    joined = salted_join(
        df.select(join_key, F.struct("*").alias("row")),
        _join_longest_rules(urls, rules),
        "place",
        identity=["to_json(row)"],
        key_counts=urls.select("place", "count"),
    )
    return joined.select("row.*", F.col("fitting").alias(output_col))


def _entropy(text: Column) -> Column:
    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - probability * F.log2(probability)

    entropy = F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term
    )
    return F.when(F.length(text) > 0, entropy).otherwise(0.0)


def lexical_features(
    url: Column, url_host: Column, url_path: Column
) -> dict[str, Column]:
    """Compute numeric lexical features of a URL. All three inputs must be non-null."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(url_host),
        "path_length": F.length(url_path),
        "host_depth": _count(url_host, "."),
        "path_depth": _count(url_path, "/"),
        "host_hyphens": _count(url_host, "-"),
        "digit_ratio": _count(url, "0123456789") / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(url_host),
        "parameters": _count(query, "&") + (query != "").cast("int"),
        "query_length": F.length(query),
        "escapes": _count(url, "%"),
    }


def _affixes(parts: Column) -> list[Column]:
    """Return hashes of the TLD, the last two host labels, the extension and the first directory."""
    affixes = [
        F.substring_index(parts["host"], ".", -1),
        F.substring_index(parts["host"], ".", -2),
        F.regexp_extract(parts["path"], r"\.([^./]*)\z", 1),
        F.regexp_extract(parts["path"], "^/([^/]*)/", 1),
    ]
    return [
        F.xxhash64(F.lit(affix_type), affix) for affix_type, affix in enumerate(affixes)
    ]


def _parts(url: str) -> Column:
    return F.struct(
        F.nvl(url, F.lit("")).alias("url"),
        host(url).alias("host"),
        path(url).alias("path"),
    )


def _with_features(
    df: DataFrame,
    parts: Column,
    rates: DataFrame,
    base_rate: float,
    output_col: str,
    fold: Column | None = None,
) -> DataFrame:
    """Add vector ``output_col`` with the lexical features and the block rate of each affix.

    If ``fold`` is given, ``rates`` must be keyed by a hash of the affix and the fold.
    """
    features = list(
        lexical_features(parts["url"], parts["host"], parts["path"]).values()
    )
    temp_cols = []
    for affix in _affixes(parts):
        key_col = temp_column_name()
        rate_col = temp_column_name()
        join_key = affix if fold is None else F.xxhash64(affix, fold)
        df = df.join(
            F.broadcast(rates.toDF(key_col, rate_col)),
            join_key == F.col(key_col),
            "left",
        )
        features.append(F.nvl(rate_col, F.lit(base_rate)))
        temp_cols += [key_col, rate_col]
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return df.withColumn(output_col, vector).drop(*temp_cols)


class UrlModel(NamedTuple):
    """The fitted trees (None if all labels were equal) and the block rates of the training URLs."""

    trees: GBTClassificationModel | None
    affix_rates: DataFrame
    base_rate: float

    def save(self, spark: SparkSession, model_dir: str) -> None:
        self.affix_rates.write.parquet(storage.join_path(model_dir, "affix_rates"))
        if self.trees is not None:
            self.trees.save(storage.join_path(model_dir, "trees"))
        storage.write_json(
            spark, storage.join_path(model_dir, "base_rate.json"), self.base_rate
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "UrlModel":
        trees_path = storage.join_path(model_dir, "trees")
        return cls(
            (
                GBTClassificationModel.load(trees_path)
                if storage.exists(spark, trees_path)
                else None
            ),
            spark.read.parquet(storage.join_path(model_dir, "affix_rates")),
            storage.read_json(spark, storage.join_path(model_dir, "base_rate.json")),
        )

    def with_probability(
        self, df: DataFrame, parts: Column, output_col: str
    ) -> DataFrame:
        if self.trees is None:
            return df.withColumn(output_col, F.lit(self.base_rate))
        features = temp_column_name()
        probs = temp_column_name()
        df = _with_features(df, parts, self.affix_rates, self.base_rate, features)
        params = {self.trees.featuresCol: features, self.trees.probabilityCol: probs}
        params |= {self.trees.rawPredictionCol: "", self.trees.predictionCol: ""}
        df = self.trees.transform(df, params)
        return df.withColumn(output_col, vector_to_array(F.col(probs))[1]).drop(
            features, probs
        )


def label_by_rules(
    pages: DataFrame, rules: Sequence[Rule] | DataFrame, *, url_column: str = "url"
) -> DataFrame:
    """Return ``(url, blocked)`` training labels for the rows that match a rule."""
    parts = pages.select(_parts(url_column).alias("parts"))
    matches = _with_matching_rule(parts, F.col("parts"), rules, "fitting")
    return matches.selectExpr(
        "parts.url", "fitting.verdict = 'block' AS blocked"
    ).dropna()


def _training_sample(labelled: DataFrame, max_urls: int) -> DataFrame:
    """Materialize ``(parts, label, draw, fold)`` for the distinct rows with the smallest hashes."""
    labelled = labelled.select("url", "blocked").dropna()
    distinct_count = labelled.select(F.approx_count_distinct("url")).first()[0]
    hashed = labelled.withColumn("draw", F.pmod(F.xxhash64("*"), F.lit(2**52)))
    # Prefilter using the approximate count to avoid shuffling most rows that cannot be sampled.
    candidates = hashed.where(
        F.col("draw") / 2**52 * distinct_count < 2 * max_urls
    ).distinct()
    selected = candidates.orderBy("draw").limit(max_urls)
    sample = selected.select(
        _parts("url").alias("parts"), F.expr("double(blocked) AS label"), "draw"
    )
    fold = F.pmod(F.hash("parts.url"), F.lit(_FOLDS))
    return storage.materialize(sample.withColumn("fold", fold), "url-sample")


def _affix_block_rates(sample: DataFrame, base_rate: float) -> DataFrame:
    """Materialize each affix's out-of-fold and full-sample block rates, keyed by ``left_out``.

    Smoothing keeps rare affixes close to the base rate.
    """
    rate = (F.sum("label") + _SMOOTHING_WEIGHT * base_rate) / (
        F.count("*") + _SMOOTHING_WEIGHT
    )
    rates = (
        sample.select(
            "label",
            "fold",
            F.explode(F.array(*_affixes(F.col("parts")))).alias("affix"),
        )
        .withColumn("left_out", F.explode(F.lit([_NO_FOLD, *range(_FOLDS)])))
        .where("left_out != fold")
        .groupBy("affix", "left_out")
        .agg(rate.alias("rate"), F.count("*").alias("urls"))
    )
    return storage.materialize(rates.where("urls >= 5").drop("urls"), "affix-rates")


@storage.releases_scratch
def fit_url_model(
    labelled: DataFrame, *, max_urls: int = 50_000, trees: int = 12, depth: int = 4
) -> UrlModel:
    """Train on ``(url, blocked)`` rows, after dropping rows with nulls and deduplicating.

    Training uses a hash-based sample of at most ``max_urls`` URLs, which also bounds the size of
    the broadcast affix rate table. During training, each URL gets its rates from the other four
    folds to prevent target leakage. If all labels are equal, the model always predicts that
    label; with no training data, it blocks nothing.
    """
    sample = _training_sample(labelled, max_urls)
    sample_size, base_rate = sample.selectExpr("count(*)", "nvl(avg(label), 0)").first()
    rates_by_fold = _affix_block_rates(sample, base_rate)
    rates = rates_by_fold.where(F.col("left_out") == _NO_FOLD).select("affix", "rate")
    if base_rate in (0, 1):
        return UrlModel(None, rates, base_rate)

    # The fitted trees depend on partition layout, so partition and sort by hash for determinism.
    num_partitions = sample_size // _URLS_PER_TASK + 1
    partitioned = sample.repartitionById(
        num_partitions, F.expr(f"int(draw % {num_partitions})")
    )
    ordered = partitioned.sortWithinPartitions("draw")
    oof_rates = rates_by_fold.select(F.xxhash64("affix", "left_out"), "rate")
    examples = _with_features(
        ordered, F.col("parts"), oof_rates, base_rate, "features", F.col("fold")
    )
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, checkpointInterval=-1, seed=0
    )
    return UrlModel(classifier.fit(examples), rates, base_rate)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    model: UrlModel,
    *,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict``.

    The matching rule sets the verdict, ``allow`` or ``block``. If none matches, ``rule`` is null
    and the URL is blocked if the model's probability exceeds 0.5. A URL that is null or lacks
    ``://`` has an empty host and path. All rows are kept and same-named columns are overwritten.

    A list of up to ``MAX_RULES`` rules needs no shuffle. A ``(verdict, host, path)`` DataFrame of
    any size is joined instead; a null path defaults to ``/`` and rows with other nulls are ignored.
    """
    parts_col = temp_column_name()
    rule_col = temp_column_name()
    parts = F.col(parts_col)
    matched_rule = F.col(rule_col)
    df = _with_matching_rule(
        pages.withColumn(parts_col, _parts(url_column)), parts, rules, rule_col
    )
    prediction = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    output_cols = {
        "host": parts["host"],
        "path": parts["path"],
        "rule": matched_rule["rule"],
        "verdict": F.coalesce(matched_rule["verdict"], prediction),
    }
    df = model.with_probability(df, parts, "block_probability")
    return df.withColumns(output_cols).drop(parts_col, rule_col)


@storage.releases_scratch
def validate_url_model(
    labelled: DataFrame, *, one_host_in: int = 5, **fit_kwargs: int
) -> DataFrame:
    """Run ``fit_url_model`` with ``fit_kwargs`` and return one row of metrics on held-out hosts.

    One in ``one_host_in`` hosts is held out by hash, and all their distinct labelled rows are
    classified. The result has ``hosts`` and ``urls`` counts, ``accuracy``, its macro average over
    hosts (``host_accuracy``), and ``precision`` and ``recall`` for the block class.
    ``baseline_accuracy`` is the accuracy of always predicting the majority training label.
    Metrics with a zero denominator are null.
    """
    if one_host_in < 2:
        raise ValueError("Some hosts must be left to learn from")
    df = labelled.select("url", F.col("blocked").cast("boolean")).dropna()
    is_held_out = F.xxhash64(host("url")) % one_host_in == 0
    model = fit_url_model(df.where(~is_held_out), **fit_kwargs)
    predictions = classify_urls(df.where(is_held_out).distinct(), [], model)
    host_counts = predictions.groupBy("host").agg(
        F.count("*").alias("urls"),
        F.expr("count_if(blocked = (verdict = 'block')) AS correct"),
        F.expr("count_if(blocked) AS bad"),
        F.expr("count_if(verdict = 'block') AS flagged"),
        F.expr("count_if(blocked AND verdict = 'block') AS caught"),
        F.count_if(F.col("blocked") == (model.base_rate > 0.5)).alias("usual"),
    )
    return host_counts.selectExpr(
        "count(*) AS hosts",
        "nvl(sum(urls), 0) AS urls",
        "sum(correct) / sum(urls) AS accuracy",
        "avg(correct / urls) AS host_accuracy",
        "try_divide(sum(caught), sum(flagged)) AS precision",
        "try_divide(sum(caught), sum(bad)) AS recall",
        "sum(usual) / sum(urls) AS baseline_accuracy",
    )
