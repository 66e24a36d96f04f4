import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers

import corpus_pipeline
from pairprep import storage
from pairprep.functions.vocabulary import read_installed_tokenizer
from pairprep.session import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    apply_random_edits,
    generate_text,
)
from tests.support.compare import assert_same_rows, collect_tuples


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    benchmark_text = generate_text(30, "item")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    valid_docs = [
        (generate_text(150 + seed, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    valid_docs.append((generate_text(30_000, "unlabelled"), None))
    rejected_by_stage = {
        "language_id": [(None, "en"), ("12 34 " * 40, None)],
        "quality_rules": [
            (generate_text(20, "short"), "en"),
            (f"{generate_text(4, 'loop')} " * 30, "en"),
        ],
        "jaccard_join": [
            valid_docs[0],
            (apply_random_edits(valid_docs[1][0], 1, 0), "en"),
        ],
        "decontamination": [(f"{generate_text(100, 'own')} {benchmark_text}", "en")],
    }
    tagged_docs = [(*doc, None) for doc in valid_docs]
    tagged_docs += [
        (*doc, stage) for stage, docs in rejected_by_stage.items() for doc in docs
    ]
    rows = [(doc_id, *doc) for doc_id, doc in enumerate(tagged_docs)]
    schema = "doc_id bigint, text string, lang string, score string"

    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(
            spark, create_small_dataframe(spark, rows, schema), str(tmp_path)
        )
        rows = [row for row in rows if row[-1] != name]
        assert result_df.columns == ["doc_id", "text", "lang", "score"]
        assert_same_rows(result_df, rows)
    assert len(rows) == len(valid_docs)


def test_intermediate_table_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    pq.write_table(pa.table({"text": ["raw"]}), tmp_path / "documents.parquet")
    input_paths, exists_by_stage = [], []

    def stub_stage(spark, docs_df, sf_dir):
        input_paths.append(docs_df.inputFiles()[0])
        exists_by_stage.append([storage.exists(spark, path) for path in input_paths])
        return docs_df.selectExpr(f"text || ' {len(input_paths)}' AS text")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("step", stub_stage)] * 4)
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), [("raw 1 2 3 4",)])
    assert exists_by_stage[-1] == [True, False, False, True]


def test_full_pipeline_tokenizes_deduplicated_documents(spark, corpus):
    tokenizer = tokenizers.Tokenizer.from_buffer(read_installed_tokenizer())
    texts = {doc.doc_id: doc.text for doc in corpus.rows("documents")}
    rows = collect_tuples(corpus_pipeline.run(spark, corpus.path))
    assert len({texts[row[0]] for row in rows}) == len(rows) >= len(texts) / 2
    for doc_id, ids, n_tokens, round_trip in rows:
        assert (
            ids == tokenizer.encode(texts[doc_id]).ids
            and n_tokens == len(ids)
            and round_trip
        )


def test_final_stage_tokenizes_nulls_duplicates_and_long_texts(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer.from_buffer(read_installed_tokenizer())
    rows = [
        (i % 3 or None, text, "clash") for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string, ids string")
    encoded = [(doc_id, tokenizer.encode(text or "").ids) for doc_id, text, _ in rows]
    _, stage = corpus_pipeline.STAGES[-1]
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert_same_rows(stage(spark, df, str(tmp_path)), expected)
