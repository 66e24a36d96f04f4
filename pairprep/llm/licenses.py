"""Detect licence names and notices by n-gram alignment, using only built-in Spark functions.

Every word n-gram is hashed and joined to its occurrences in the templates. Hits from the same match
have the same offset between text position and template position, called the diagonal. An inserted
or deleted word shifts the diagonal by one, so neighbouring diagonals are merged into bands. Hits
are verified word by word. A span is the best chain of hits that advances in both the text and the
template, so a spurious hit nearby cannot corrupt it.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairprep.llm.columns import ascii_lower, select_versioned_texts
from pairprep.operators.logs import latest_per_key
from pairprep.session import create_small_dataframe

GRAM_WORDS = 3
MAX_DRIFT = 8
MAX_TEMPLATE_CHARACTERS = 8 << 20

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A chain of one or more exact-match segments, with the diagonal of the last segment.
_CHAIN_TYPE = "struct<last_word: int, words: int, first_word: int, diagonal: int>"


class Template(NamedTuple):
    """A text to search for, and the minimum fraction of its words that must match in order."""

    label: str
    text: str
    min_coverage: float = 1.0


# The names of the three most common software licences.
BASE_PHRASES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)
# The names of other licences and reservations of rights.
OTHER_PHRASES = (
    Template("agpl", "Affero General Public License"),
    Template("lgpl", "Lesser General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("bsd", "BSD License"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("reserved", "All rights reserved"),
)
# The opening sentences of standard licence notices, which often appear with minor edits.
NOTICES = (
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        0.7,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        0.7,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        0.7,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        0.7,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        0.7,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.8,
    ),
)
TEMPLATES = (*BASE_PHRASES, *OTHER_PHRASES, *NOTICES)


def _explode_ngrams(texts: DataFrame, gram_words: int) -> DataFrame:
    """Explode ``text`` into one row per word, with ``n_words``, ``position`` and n-gram ``run``.

    A text with no words produces one row with a null position.
    """
    words = F.regexp_extract_all(ascii_lower(F.nvl("text", F.lit(""))), F.lit(_WORD), 0)
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(f"word{offset}")
        for offset in range(gram_words)
    ]
    return (
        texts.withColumn("words", words)
        .withColumn("n_words", F.size("words").cast("bigint"))
        .select(
            "*", F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "run")
        )
        .drop("text", "words")
    )


def _ngram_words(length: int) -> list[Column]:
    return [F.col("run")[f"word{offset}"] for offset in range(length)]


def _hash_ngram(length: int) -> Column:
    return F.xxhash64(F.lit(length), *_ngram_words(length))


def _template_ngrams(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    """Return one row per template n-gram. A template shorter than ``gram_words`` is one n-gram."""
    if sum(len(t.text) for t in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARACTERS} characters at a time"
        )
    templates_df = create_small_dataframe(
        spark,
        [(index, *template) for index, template in enumerate(templates)],
        "template int, label string, text string, min_coverage double",
    )
    length = F.least("n_words", F.lit(gram_words)).cast("int")
    template = F.struct(
        "template", "label", "min_coverage", "n_words", length.alias("gram")
    )
    hashes = F.array(*(_hash_ngram(i + 1) for i in range(gram_words)))
    return (
        _explode_ngrams(templates_df, gram_words)
        .where(F.col("position") + length <= F.col("n_words"))
        .select(
            template.alias("of"),
            F.col("position").alias("place"),
            F.element_at(hashes, length).alias("hash"),
            F.slice(F.array(*_ngram_words(gram_words)), 1, length).alias("expected"),
        )
    )


def _match_template_ngrams(
    texts: DataFrame, ngrams: DataFrame, gram_words: int
) -> DataFrame:
    """Return template n-gram hits, plus each text's first n-gram to preserve its word count."""
    lengths = sorted(
        length for (length,) in ngrams.select("of.gram").distinct().collect()
    )
    hashes = F.array(*map(_hash_ngram, lengths or [gram_words]))
    actual_words = F.slice(F.array(*_ngram_words(gram_words)), 1, F.col("of.gram"))
    return (
        _explode_ngrams(texts, gram_words)
        .withColumn("hash", F.explode(hashes))
        .join(F.broadcast(ngrams), "hash", "left")
        .where("place IS NOT NULL OR nvl(position, 0) = 0")
        .withColumn("diagonal", F.expr("position - place"))
        .withColumn(
            "vote", F.when(actual_words == F.col("expected"), F.col("position"))
        )
        .select("doc_id", "version", "n_words", "of", "diagonal", "vote")
    )


def _merge_hits_into_segments(hits: Column) -> Column:
    """Merge a diagonal's sorted hit positions into contiguous exact-match segments."""
    first_hits = F.filter(
        hits, lambda pos, index: ~F.get(hits, index - 1).eqNullSafe(pos - 1)
    )
    last_hits = F.filter(
        hits, lambda pos, index: ~F.get(hits, index + 1).eqNullSafe(pos + 1)
    )

    def build_segment(first: Column, last: Column) -> Column:
        end = last + F.col("of.gram")
        return F.struct(end - 1, end - first, first, "diagonal").cast(_CHAIN_TYPE)

    return F.zip_with(first_hits, last_hits, build_segment)


def _best_chains(segments: Column, max_drift: Column) -> Column:
    """Return a band's chains that meet the minimum coverage, keeping the best where they overlap.

    Uses dynamic programming over the segments, ordered by end position. Each segment extends the
    chain that yields the most matched words, preferring the shortest on ties, and contributes only
    the words past that chain's end in both the text and the template. Chains too far back to be
    extended are pruned.
    """

    def extend_chain(chain: Column, segment: Column) -> Column:
        distance = segment["last_word"] - chain["last_word"]
        shift = segment["diagonal"] - chain["diagonal"]
        added_words = F.least(segment["words"], distance, distance - shift)
        extended = segment.withField("words", chain["words"] + added_words)
        can_extend = (added_words > 0) & (F.abs(shift) <= max_drift)
        return F.when(can_extend, extended.withField("first_word", chain["first_word"]))

    def record_chain(state: Column, chain: Column) -> Column:
        matches = state["found"]
        last_match = F.try_element_at(state["found"], F.lit(-1))
        overlaps = F.nvl(chain["first_word"] <= last_match["last_word"], F.lit(False))
        is_accepted = chain["words"] / F.col("of.n_words") >= F.col("of.min_coverage")
        is_accepted &= ~overlaps | (chain["words"] > last_match["words"])
        retained = F.slice(matches, 1, F.size(matches) - overlaps.cast("int"))
        cutoff = chain["last_word"] - F.col("of.n_words") - max_drift
        active_chains = F.filter(
            state["recent"], lambda prev: prev["last_word"] >= cutoff
        )
        return F.struct(
            F.array_append(active_chains, chain).alias("recent"),
            F.when(is_accepted, F.array_append(retained, chain))
            .otherwise(matches)
            .alias("found"),
        )

    def process_segment(state: Column, segment: Column) -> Column:
        extended = F.transform(
            state["recent"], lambda chain: extend_chain(chain, segment)
        )
        return F.aggregate(
            F.array(F.array_max(F.array_append(extended, segment))), state, record_chain
        )

    empty_chains = F.array().cast(f"array<{_CHAIN_TYPE}>")
    initial_state = F.struct(empty_chains.alias("recent"), empty_chains.alias("found"))
    return F.aggregate(segments, initial_state, process_segment)["found"]


def _chain_to_span(chain: Column) -> Column:
    return F.struct(
        *(
            chain[name].cast("bigint").alias(name)
            for name in ("first_word", "last_word")
        ),
        *(F.col("of")[name].alias(name) for name in ("template", "label")),
        (chain["words"] / F.col("of.n_words")).alias("coverage"),
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    gram_words: int = GRAM_WORDS,
    max_drift: int = MAX_DRIFT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(doc_id, n_words, spans)`` with the template matches in each document.

    Texts are ASCII-lowercased and tokenized on ASCII punctuation and whitespace. Each span holds
    the zero-based ``first_word`` and ``last_word``, the ``template`` index and ``label``, and the
    ``coverage`` of the template's words. Overlapping spans are all returned. A template that allows
    missing words also allows the same number of consecutive insertions, up to ``max_drift``.

    A null text has no words and no spans. Rows with a null id are ignored, and rows with the same
    id are treated as one document (see ``select_versioned_texts``). Other columns are ignored, and
    empty input produces empty output. Texts are scanned in full, but only matching n-grams are
    shuffled, and only once.
    """
    ngrams = _template_ngrams(documents.sparkSession, templates, gram_words)
    hits = _match_template_ngrams(
        select_versioned_texts(documents, id_column, text_column), ngrams, gram_words
    )
    doc_keys = ["doc_id", "version", "n_words"]
    diagonals = hits.repartition("doc_id").groupBy(*doc_keys, "of", "diagonal")
    diagonals = diagonals.agg(F.sort_array(F.collect_set("vote")).alias("votes"))

    window = Window.partitionBy(*doc_keys, "of").orderBy("diagonal")
    drift = F.least(F.expr("(1 - of.min_coverage) * of.n_words"), F.lit(max_drift))
    bands = (
        diagonals.withColumn(
            "is_apart", F.col("diagonal") - F.lag("diagonal").over(window) > drift
        )
        .withColumn("band", F.count_if("is_apart").over(window))
        .groupBy(*doc_keys, "of", "band")
        .agg(
            F.sort_array(
                F.flatten(F.collect_list(_merge_hits_into_segments(F.col("votes"))))
            ).alias("stretches")
        )
        .withColumn(
            "spans",
            F.transform(_best_chains(F.col("stretches"), drift), _chain_to_span),
        )
    )
    spans = F.sort_array(F.flatten(F.collect_list("spans")))
    doc_spans = bands.groupBy(*doc_keys).agg(spans.alias("spans"))
    return latest_per_key(doc_spans, ["doc_id"], ["version"]).drop("version")
