import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from pairprep.llm import jaccard
from pairprep.llm.components import connected_components
from pairprep.llm.jaccard import drop_near_duplicates, similarity_components
from pairprep.llm.prefix_tree import link_tile
from pairprep.session import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    blank_words,
    make_documents,
    apply_random_edits,
    generate_text,
)
from tests.support.compare import assert_same_rows


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def brute_force(texts, width, threshold):
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(blank_words, texts)
    ]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if is_similar(shingles[a], shingles[b], threshold)
    ]
    roots = reference_components(ids, edges)
    return [(doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in ids]


def make_near_duplicate_texts():
    """Generate duplicates, near-threshold variants, an overlap chain and texts sharing a passage."""
    base = generate_text(150, "base")
    passage = generate_text(90, "passage")
    texts = [*EDGE_CASE_TEXTS, *[base.upper()] * 30]
    texts += [apply_random_edits(base, 1 + seed % 5, seed) for seed in range(90)]
    chain = generate_text(400, "chain").split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    texts += [f"{generate_text(seed % 25, seed)} {passage}" for seed in range(60)]
    texts += [
        apply_random_edits(generate_text(20_000, "long"), n_edits, n_edits)
        for n_edits in (0, 100, 2_000)
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"), [(4, 0.85, 256), (5, 0.8, 8)]
)
def test_components_match_brute_force(spark, width, threshold, block_sets):
    texts = make_near_duplicate_texts()
    result_df = similarity_components(
        make_documents(spark, texts), width, threshold, block_sets=block_sets
    )
    assert_same_rows(result_df, brute_force(texts, width, threshold))


def test_finds_sparse_edges_across_blocks_of_large_groups(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(5, 10)))
        for _ in range(300)
    ]
    result_df = similarity_components(
        make_documents(spark, texts), 1, 0.7, block_sets=10
    )
    assert_same_rows(result_df, brute_force(texts, 1, 0.7))


def test_templated_pages_scale_linearly_with_bounded_tile_size(spark, monkeypatch):
    def links_spy(tiles_df, *args, original=jaccard._links):
        tile_sizes.extend(
            size for _, size in tiles_df.groupBy("tile").count().collect()
        )
        return original(tiles_df, *args)

    tile_sizes = []
    template = generate_text(200, "template")
    monkeypatch.setattr(jaccard, "_links", links_spy)
    prefixes = (
        " ".join(f"p{page}w{word}" for word in range(10 + page % 24))
        for page in range(600)
    )
    texts = [f"{prefix} {template}" for prefix in prefixes]
    result_df = similarity_components(
        make_documents(spark, texts), 4, 0.85, block_sets=50
    )
    assert_same_rows(result_df, brute_force(texts, 4, 0.85))
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 3 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    texts = [
        make_text("a", 20),
        make_text("a", 23),
        make_text("b", 19),
        make_text("b", 22),
    ]
    result_df = similarity_components(make_documents(spark, texts), 4, 0.85)
    assert_same_rows(result_df, [(0, 17, 0), (1, 20, 0), (2, 16, 2), (3, 19, 3)])


@pytest.mark.parametrize("seed", range(40))
def test_trie_components_match_brute_force(seed):
    rng = random.Random(seed)
    weights = [rng.randint(1, 4) for _ in range(9)]
    rows, sets = [], []
    for label in range(25):
        tokens = sorted(rng.sample(range(9), rng.randint(1, 8)))
        unshared_tokens = {label} if rng.randrange(2) else set()
        sets.append(
            {(token, n) for token in tokens for n in range(weights[token])}
            | unshared_tokens
        )
        token_structs = [
            {"holders": token, "token": -token, "weight": weights[token]}
            for token in tokens
        ]
        roles = {role: rng.random() < 0.6 for role in ("stored", "probing")}
        rows.append(
            {"label": label, "size": len(sets[-1]), "tokens": token_structs} | roles
        )
    pairs = (
        (a, b)
        for a in range(25)
        for b in range(25)
        if rows[a]["stored"] and rows[b]["probing"]
    )
    expected = reference_components(
        range(25), [(a, b) for a, b in pairs if is_similar(sets[a], sets[b], 0.75)]
    )
    assert_same_rows(
        link_tile(pa.Table.from_pylist(rows), Fraction(3, 4)), expected.items()
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5_000, leaf) for leaf in range(100, 1_500)),
        (7, 7),
        (99, 99),
    ]
    result_df = connected_components(
        create_small_dataframe(spark, edges, "one bigint, other bigint")
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 1_500), 5_000)
    ]
    assert_same_rows(result_df, expected)


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    text = generate_text(200, 1)
    other_text = generate_text(200, 2)
    expected = [
        (-5, text, "x"),
        (3, other_text, None),
        (8, None, "x"),
        (9, None, "x"),
        (None, text, "x"),
    ]
    duplicates = [
        (1, apply_random_edits(text, 1, 0), "x"),
        (2, text, "x"),
        (2, text, "x"),
        (3, other_text, None),
    ]
    df = create_small_dataframe(
        spark, expected + duplicates, "doc_id bigint, text string, component_id string"
    )
    assert_same_rows(drop_near_duplicates(df), expected)


def test_empty_input_has_no_components(spark):
    assert similarity_components(make_documents(spark, [])).isEmpty()


def make_template_pages(count):
    """Generate pages, including near-duplicates, from a template with 30 four-valued slots."""
    rng = random.Random(0)
    boilerplate = [f"a{n} b{n} c{n} d{n} e{n}" for n in range(30)]
    pages = [rng.choices("wxyz", k=30) for _ in range(count)]
    for page in pages[: count // 8]:
        page[:] = rng.choice(pages)
        for slot in rng.sample(range(30), rng.randint(2, 6)):
            page[slot] = rng.choice("wxyz")
    return [" ".join(map(" ".join, zip(boilerplate, page))) for page in pages]


def test_splitting_large_groups_by_next_token_preserves_components(spark, monkeypatch):
    def split_spy(sides_df, *args, original=jaccard._split_large_grids):
        split_df = original(sides_df, *args)
        tile_row_counts.extend(
            jaccard._tiles_across_blocks(df, 3).count() for df in (sides_df, split_df)
        )
        return split_df

    tile_row_counts = []
    texts = make_template_pages(700)
    monkeypatch.setattr(jaccard, "_split_large_grids", split_spy)
    result_df = similarity_components(
        make_documents(spark, texts), 4, 0.85, block_sets=3
    )
    expected = brute_force(texts, 4, 0.85)
    assert_same_rows(result_df, expected)
    assert sum(doc_id != root for doc_id, _, root in expected) > 30
    assert tile_row_counts[1] < tile_row_counts[0] / 2
