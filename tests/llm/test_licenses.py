import random
from functools import cache
from operator import itemgetter

from pairprep.llm.licenses import BASE_PHRASES, NOTICES, Template, scan_licenses
from pairprep.session import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    plain_words,
    generate_text,
)
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.samples import generate_random_strings

FRAGMENTS = [
    "MIT ",
    "mit-",
    "License",
    "license ",
    "Apache\n",
    "general ",
    "PUBLIC_",
    "é",
    " ",
    "x ",
]


def test_phrase_matches_have_exact_word_offsets(spark):
    templates = [*BASE_PHRASES, Template("word", "x"), Template("long", "x x x mit")]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(FRAGMENTS, 3_000, 14),
        "MIT License " * 3_000,
    ]
    results = collect_by_id(scan_licenses(make_documents(spark, texts), templates))
    for doc_id, words in enumerate(map(plain_words, texts)):
        expected = sorted(
            (start, start + len(phrase) - 1, index)
            for index, phrase in enumerate(
                plain_words(template.text) for template in templates
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        )
        assert [
            tuple(span.values())[:3] for span in results[doc_id]["spans"]
        ] == expected
        assert results[doc_id]["n_words"] == len(words)


def test_matches_edited_notice_but_not_scattered_fragments(spark):
    words = plain_words(
        next(notice.text for notice in NOTICES if notice.label == "mit")
    )
    edited = [*words[:9], "natural", "or", "legal", *words[9:20], *words[21:]]
    scattered = [*words[:14], generate_text(50, 1), *words[14:]]
    swapped = [
        word
        for i in range(0, 24, 8)
        for word in words[i + 4 : i + 8] + words[i : i + 4]
    ]
    texts = [
        f"{generate_text(10, 0)} {' '.join(variant)}"
        for variant in (words * 2, edited, scattered, swapped)
    ]
    results = collect_by_id(scan_licenses(make_documents(spark, texts)))
    spans = [
        [
            (s["first_word"], s["last_word"], s["coverage"])
            for s in results[doc_id]["spans"]
        ]
        for doc_id in range(4)
    ]
    n_words = len(words)
    assert spans[0] == [(10, 9 + n_words, 1.0), (10 + n_words, 9 + 2 * n_words, 1.0)]
    assert spans[1:] == [[(10, 9 + len(edited), (n_words - 1) / n_words)], [], []]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(1, "the MIT license", 0, "x")] * 3 + [
        (None, "MIT license", 0, "x"),
        (2, None, None, None),
    ]
    df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, n_words int, spans string"
    )
    result_df = scan_licenses(df).select("doc_id", "n_words", "spans.label")
    assert_same_rows(result_df, [(1, 3, ["mit"]), (2, 0, [])])


def test_handles_empty_input_or_no_templates(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()
    assert_same_rows(
        scan_licenses(make_documents(spark, ["MIT license"]), []), [(0, 2, [])]
    )


def test_scan_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(scan_licenses(make_documents(spark, ["text"])))
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan


def reference_alignment_length(words, notice):
    """Return the most words covered by an ordered chain of shared trigrams with bounded drift."""
    matches = [
        (doc_pos, notice_pos)
        for doc_pos in range(len(words) - 2)
        for notice_pos in range(len(notice) - 2)
        if words[doc_pos : doc_pos + 3] == notice[notice_pos : notice_pos + 3]
    ]

    @cache
    def best_length_at(doc_pos, notice_pos):
        steps = (
            (doc_pos - i, notice_pos - j, (i, j))
            for i, j in matches
            if i < doc_pos and j < notice_pos
        )
        valid_steps = (
            step
            for step in steps
            if abs(step[0] - step[1]) <= min(0.3 * len(notice), 8)
        )
        return max(
            (best_length_at(*prev) + min(3, *deltas) for *deltas, prev in valid_steps),
            default=3,
        )

    return max((best_length_at(*match) for match in matches), default=0)


def test_coverage_matches_best_alignment_despite_surrounding_fragments(spark):
    def sample_fragment(notice):
        start = rng.randrange(len(notice) - 2)
        return notice[start : start + rng.randint(3, 6)]

    rng, cases = random.Random(0), []
    for template_id in rng.choices(range(5), k=600):
        notice = plain_words(NOTICES[template_id].text)
        words = list(notice)
        for i in rng.choices(range(len(notice)), k=rng.randrange(4)):
            words[i : i + 1] = rng.choice(
                [[], ["other"], ["an", "other", *words[i : i + 1]]]
            )
        cases += [
            (template_id, words),
            (template_id, sample_fragment(notice) + words + sample_fragment(notice)),
        ]
    results = collect_by_id(
        scan_licenses(
            make_documents(spark, [" ".join(words) for _, words in cases]), NOTICES
        )
    )
    coverages = []
    for doc_id, (template_id, words) in enumerate(cases):
        notice, spans = plain_words(NOTICES[template_id].text), results[doc_id]["spans"]
        best_coverage = reference_alignment_length(words, notice) / len(notice)
        template_coverages = (
            span["coverage"] for span in spans if span["template"] == template_id
        )
        coverages.append(max(template_coverages, default=0))
        assert coverages[-1] == (best_coverage if best_coverage >= 0.7 else 0), words
    assert all(
        baseline <= noisy for baseline, noisy in zip(coverages[::2], coverages[1::2])
    )


def test_span_boundaries_match_alignment(spark):
    apache, *_, mit, _ = (notice.text for notice in NOTICES)
    texts = [f"Free of charge. {mit}", f"Apache License, Version 2.0\n{apache}"]
    texts.append(f"{mit} {'free of charge ' * 20_000}{mit}")
    results = collect_by_id(scan_licenses(make_documents(spark, texts), NOTICES))
    get_span_fields = itemgetter("first_word", "last_word", "coverage")
    spans = [
        list(map(get_span_fields, results[doc_id]["spans"])) for doc_id in range(3)
    ]
    assert [len(plain_words(notice)) for notice in (mit, apache)] == [29, 31]
    assert spans == [[(3, 31, 1)], [(5, 35, 1)], [(0, 28, 1), (60_029, 60_057, 1)]]
