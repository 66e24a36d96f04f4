"""Tests for URL classification. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pairprep.llm import urls
from pairprep.llm.queries import URL_RULES
from pairprep.session import create_small_dataframe
from tests.support.compare import apply, assert_same_rows
from tests.support.samples import generate_random_strings

LABELLED_SCHEMA = "url string, blocked boolean"


def plain_verdict(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def generate_labelled_urls(count, seed):
    rng = random.Random(seed)

    def random_word(alphabet="aeioulnrst"):
        return "".join(rng.choices(alphabet, k=rng.randint(4, 9)))

    for i in range(count):
        spam_urls = [
            f"http://{random_word()}-{random_word()}-win.example.org/{random_word()}",
            f"https://{random_word()}.example.org/{random_word()}?id={random_word('0123456789')}&a=1&b=2",
            f"https://{random_word()}.example.biz/{random_word()}",
        ]
        benign_url = (
            f"https://{random_word()}.example.org/{random_word()}"
            + rng.choice(["", "?page=2", ".html"])
        )
        yield (rng.choice(spam_urls), True) if i % 2 else (benign_url, False)


def test_rule_verdicts_match_reference(spark):
    hosts = generate_random_strings(
        ["www.", "Example.", "example.", "com", "net", "É", ":80"], 3_000, 3
    )
    paths = generate_random_strings(
        ["/en/", "/es/", "/fr", "/", "?", "#", "://", "\n"], 3_000, 3, seed=1
    )
    input_urls = [
        None,
        "",
        "example.com/en/",
        "x" * 100_000,
        *map("http://{}{}".format, hosts, paths),
    ]
    input_urls += ["https://a.www.example.com/en/1"] * 2
    pages_df = create_small_dataframe(
        spark, [(url, 1, 2) for url in input_urls], "url string, host int, verdict int"
    )
    empty_model = urls.fit_url_model(create_small_dataframe(spark, [], LABELLED_SCHEMA))
    classified_df = urls.classify_urls(pages_df, URL_RULES, empty_model)
    expected = [
        (*parts, verdict or "allow")
        for *parts, verdict in map(plain_verdict, input_urls)
    ]
    assert_same_rows(classified_df.select("host", "path", "rule", "verdict"), expected)
    assert urls.classify_urls(pages_df.limit(0), [], empty_model).isEmpty()


def test_large_rule_table_verdicts_match_reference(spark):
    hosts = generate_random_strings(
        ["www.", "Example.", "example.", "com", "net", ".", ":80"], 3_000, 3
    )
    paths = generate_random_strings(
        ["/en/", "/es/", "/fr", "/", "?", "#"], 3_000, 3, seed=1
    )
    input_urls = [
        None,
        "",
        f"http://{'a.' * 50_000}com/",
        *map("http://{}{}".format, hosts, paths),
    ]
    input_urls += [f"https://a.example.com/en/?copy={i}" for i in range(2_500)]
    unmatched_rules = [
        ("block", "example.com", f"/old/{i}") for i in range(5 * urls.MAX_RULES)
    ]
    edge_case_rules = [
        ("allow", "net", "/es/"),
        ("allow", "com", None),
        (None, "net", "/"),
    ]
    edge_case_rules += [("block", None, "/"), ("block", "co", "m/")]
    rule_rows = [*map(tuple, URL_RULES * 2), *unmatched_rules, *edge_case_rules]
    rules_df = create_small_dataframe(
        spark, rule_rows, "verdict string, host string, path string"
    )
    pages_df = create_small_dataframe(
        spark, [(url, 1, 2) for url in input_urls], "url string, place int, row int"
    )
    empty_model = urls.fit_url_model(create_small_dataframe(spark, [], LABELLED_SCHEMA))
    classified_df = urls.classify_urls(pages_df, rules_df, empty_model)
    expected = [
        (*parts, verdict or "allow", 1, 2)
        for *parts, verdict in map(plain_verdict, input_urls)
    ]
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict", "place", "row"),
        expected,
    )
    assert urls.label_by_rules(pages_df, rules_df.limit(0)).isEmpty()


def test_lexical_features(spark):
    def build_feature_struct(url):
        feature_columns = urls.lexical_features(url, urls.host(url), urls.path(url))
        return F.struct(
            *(column.alias(name) for name, column in feature_columns.items())
        )

    url = "http://a-b.example/x/12?q=1&r=%20#s&t"
    features, empty_url_features = apply(spark, build_feature_struct, [url, ""])
    entropy = -sum(
        n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
    )
    expected = {
        "length": 37,
        "path_depth": 2,
        "digit_ratio": 5 / 37,
        "parameters": 2,
        "entropy": entropy,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert set(empty_url_features.values()) == {0}


def test_model_classifies_held_out_urls_and_rules_take_precedence(spark):
    training_rows = [
        *generate_labelled_urls(1_500, seed=0),
        (None, True),
        ("http://unlabelled", None),
    ]
    model = urls.fit_url_model(
        create_small_dataframe(spark, training_rows, LABELLED_SCHEMA),
        max_urls=600,
        trees=4,
    )
    held_out_df = create_small_dataframe(
        spark, [*generate_labelled_urls(500, seed=1), (None, None)], LABELLED_SCHEMA
    )
    classified_df = urls.classify_urls(
        held_out_df.withColumn("features", F.lit(0)), [], model
    )
    assert (
        classified_df.selectExpr("avg(int(blocked = (verdict = 'block')))").first()[0]
        > 0.98
    )
    overridden_df = urls.classify_urls(held_out_df, [urls.Rule("allow", "biz")], model)
    assert_same_rows(
        overridden_df.where("host LIKE '%.biz'").select("verdict").distinct(),
        [("allow",)],
    )


def test_predictions_match_reference_traversal_of_saved_trees(spark, tmp_path):
    def predict_tree(tree_id, features, node_id=0):
        node = nodes[tree_id, node_id]
        if node["leftChild"] < 0:
            return node["prediction"]
        split = node["split"]
        goes_left = (
            features[split["featureIndex"]] <= split["leftCategoriesOrThreshold"][0]
        )
        return predict_tree(
            tree_id, features, node["leftChild" if goes_left else "rightChild"]
        )

    indexed_rows = enumerate(generate_labelled_urls(400, seed=0))
    noisy_rows = [(url, blocked != (i % 7 == 0)) for i, (url, blocked) in indexed_rows]
    model = urls.fit_url_model(
        create_small_dataframe(spark, noisy_rows, LABELLED_SCHEMA), trees=3
    )
    model.save(spark, str(tmp_path))
    node_rows = pq.read_table(tmp_path / "trees" / "data").to_pylist()
    nodes = {
        (row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in node_rows
    }
    pages_df = create_small_dataframe(
        spark, list(generate_labelled_urls(200, seed=2)), LABELLED_SCHEMA
    )
    features_df = urls._with_features(
        pages_df, urls._parts("url"), *model[1:], "features"
    )
    expected = []
    for row in features_df.collect():
        margin = sum(
            weight * predict_tree(n, row.features)
            for n, weight in enumerate([1, 0.3, 0.3])
        )
        probability = 1 / (1 + math.exp(-2 * margin))
        expected.append(
            (row.url, probability, "block" if probability > 0.5 else "allow")
        )
    classified_df = urls.classify_urls(pages_df, [], model)
    assert_same_rows(
        classified_df.select("url", "block_probability", "verdict"), expected
    )


def test_training_uses_out_of_fold_target_encoding(spark, monkeypatch):
    def spy_fit(classifier, training_df, original_fit=urls.GBTClassifier.fit):
        captured_rows.extend(
            training_df.select("parts.path", "label", "fold", "features").collect()
        )
        return original_fit(classifier, training_df)

    rng, captured_rows = random.Random(0), []
    rows = [
        (f"http://a.example/{n % 30:02}/{n}", rng.random() < 0.5) for n in range(210)
    ]
    monkeypatch.setattr(urls.GBTClassifier, "fit", spy_fit)
    base_rate = urls.fit_url_model(
        create_small_dataframe(spark, rows, LABELLED_SCHEMA), trees=1
    ).base_rate
    assert len(captured_rows) == len(rows)
    for example in captured_rows:
        same_prefix_rows = [
            row for row in captured_rows if row.path[:4] == example.path[:4]
        ]
        out_of_fold_labels = [
            row.label for row in same_prefix_rows if row.fold != example.fold
        ]
        smoothed_rate = (sum(out_of_fold_labels) + 20 * base_rate) / (
            len(out_of_fold_labels) + 20
        )
        assert example.features[-1] == pytest.approx(
            smoothed_rate if len(out_of_fold_labels) >= 5 else base_rate
        )


def test_validation_reports_metrics_on_held_out_hosts(spark):
    # The top-level domain is the only learnable signal, and 10% of the labels are flipped.
    rows = [
        (f"http://site{site:02}.{tld}/{page}", (tld == "biz") != (page == site % 10))
        for site in range(60)
        for tld in ["biz" if site % 3 else "org"]
        for page in range(10)
    ]
    labelled_df = create_small_dataframe(
        spark, [*rows, *rows[:99], (None, True), ("http://a/", None)], LABELLED_SCHEMA
    )
    held_out_mask = apply(
        spark, lambda url: F.xxhash64(urls.host(url)) % 3 == 0, list(dict(rows))
    )
    confusion_matrix = Counter(
        (".biz" in url, blocked)
        for (url, blocked), is_held_out in zip(rows, held_out_mask)
        if is_held_out
    )
    blocked_count = confusion_matrix[True, True] + confusion_matrix[False, True]
    (report,) = urls.validate_url_model(
        labelled_df, one_host_in=3, trees=1, depth=1
    ).collect()
    expected_metrics = (
        0.9,
        0.9,
        0.9,
        confusion_matrix[True, True] / blocked_count,
        blocked_count / confusion_matrix.total(),
    )
    assert tuple(report) == pytest.approx(
        (confusion_matrix.total() // 10, confusion_matrix.total(), *expected_metrics)
    )
    assert_same_rows(
        urls.validate_url_model(labelled_df.limit(0)), [(0, 0, *[None] * 5)]
    )
