"""Predefined reports that run each corpus operator on a full table in a data directory."""

import hashlib
from collections.abc import Buffer, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairprep.functions.vocabulary import read_installed_tokenizer
from pairprep.llm import (
    arrays,
    bpe,
    context_mixing,
    decontamination,
    jaccard,
    language,
    licenses,
    ranking,
    repetition,
    sharding,
    substrings,
    unigram,
    urls,
)
from pairprep.llm.columns import select_versioned_texts
from pairprep.llm.key_counts import count_keys
from pairprep.llm.tables import read_corpus_table, read_documents
from pairprep.operators.logs import latest_per_key
from pairprep.storage import materialize

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
URL_RULES = (
    urls.Rule("allow", "com"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def _is_held_out(n_folds: int) -> Column:
    return F.nvl(F.crc32(F.col("doc_id").cast("string")) % n_folds == 2, F.lit(False))


def _concat_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard.similarity_components(read_documents(spark, data_dir), 4, 0.85)


def _round_trip_digests(codec: bpe.PairCodec, texts: pa.Array) -> pa.Array:
    def compute_digests(buffers: Iterable[Buffer]) -> pa.Array:
        return pa.array(
            [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
        )

    id_lists = codec.encode(texts)
    return arrays.to_struct_array(
        n_tokens=id_lists.value_lengths().cast(pa.int64()),
        ids_sha256=compute_digests(
            ids.values.to_numpy().astype("<u4") for ids in id_lists
        ),
        decoded_sha256=compute_digests(
            text.as_buffer() for text in codec.decode(id_lists)
        ),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests for comparing runs."""
    tokenizer = bpe.Tokenizer.from_json(spark, read_installed_tokenizer())
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    digests = tokenizer.apply(_round_trip_digests, "text", schema).alias("digests")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, with match positions for the three most common licenses.

    The score is the coverage of the best-matching template, or 0 if none matches.
    """
    scanned = licenses.scan_licenses(read_documents(spark, data_dir))
    base_spans = F.filter(
        "spans", lambda span: span["template"] < len(licenses.BASE_PHRASES)
    )
    return scanned.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        _concat_distinct(F.col("base.label")).alias("base_labels"),
        _concat_distinct(F.col("spans.label")).alias("labels"),
        F.nvl(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and summarize the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.nvl(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with context mixing and a unigram baseline, using a 1/7 holdout."""
    texts = select_versioned_texts(read_documents(spark, data_dir), "doc_id", "text")
    training = texts.where(~_is_held_out(7))
    contexts = context_mixing.Contexts()
    word_counts, ngram_counts = count_keys(
        training, unigram.word_keys, contexts.gram_keys
    )
    unigram_model = unigram.from_counts(word_counts, training.count())
    scored = context_mixing.score_documents(
        texts, context_mixing.from_counts(ngram_counts, contexts)
    )
    scored = scored.withColumn(
        "profile", unigram.word_profile("text", unigram_model)
    ).drop("text")
    scored = latest_per_key(materialize(scored, "scores"), ["doc_id"], ["version"])
    return unigram.with_unigram_score(scored, unigram_model).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 40 shards of equal row count, with each row's size and checksum."""
    text = F.nvl("text", F.lit(""))
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest, SHARDS).select(
        *manifest.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality filters."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return repetition.measure_quality(documents).drop("text")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text; a quarter is held out of training."""
    training = read_corpus_table(spark, data_dir, "documents").where(~_is_held_out(4))
    model = language.fit_language_model(training)
    predictions = language.identify_language(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules or a tree model trained on rule-labeled URLs."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = urls.fit_url_model(urls.label_by_rules(pages, URL_RULES))
    classified = urls.classify_urls(pages, URL_RULES, model)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by integer BM25 score."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    ranked = ranking.rank_documents(
        read_documents(spark, data_dir), items, 20, query_id="item_id"
    )
    return ranked.withColumnRenamed("query_id", "item_id")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated passages of 35 or more words and hash the remaining text."""
    deduped = substrings.remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text"), 35
    )
    normalized = F.trim(
        F.regexp_replace(F.nvl("text", F.lit("")), r"[\t-\r ]{2,}+|[\t-\r]", " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )
