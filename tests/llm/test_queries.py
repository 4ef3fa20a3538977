"""Tests for the built-in queries and the pipeline, using sample tables plus edge-case rows."""

import html
import re
import zlib
from concurrent.futures import Future, ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.llm import queries
from ledgerloom.llm.__main__ import QUERIES, main
from ledgerloom.llm.tokenizing import resolve_tokenizer_path
from ledgerloom.runtime.scratch import staged
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from tests.support import physical_plan, sample_data_dir

QUERIES_WITH_SQL = (
    queries.url_verdicts,
    queries.nearest_embeddings,
    queries.near_duplicate_components,
)
FOREIGN_LANGUAGE_DOC_ID = 9_000
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": n, "text": text}
        for n, text in enumerate(
            ["Это совсем другой язык", *EDGE_CASE_TEXTS], start=FOREIGN_LANGUAGE_DOC_ID
        )
    ],
    "labels": [{"doc_id": 9_001}, {"doc_id": 9_999, "toxic": 1}],
    "pages": [
        {"page_id": 9_000},
        {"page_id": 9_001, "url": "HTTP://EXAMPLE.ORG/en/1", "html": ""},
    ],
    "embeddings": [{"vec_id": 9_000}, {"vec_id": 9_100, "embedding": [1.0, None]}],
}


@pytest.fixture(scope="module")
def tables() -> dict[str, pa.Table]:
    samples = {
        name: pq.read_table(f"{sample_data_dir('sf0.01')}/{name}.parquet")
        for name in EDGE_CASE_ROWS
    }
    return {
        name: pa.concat_tables(
            [table, pa.Table.from_pylist(EDGE_CASE_ROWS[name], table.schema)]
        )
        for name, table in samples.items()
    }


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def runs(spark, data_dir) -> dict[object, Future]:
    def run_query(query) -> pa.Table:
        result_df = query(spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoop|BatchEvalPython", physical_plan(result_df)
        )
        return result_df.toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {query: pool.submit(run_query, query) for query in QUERIES.values()}


@pytest.fixture(scope="module")
def beside(runs, tables):
    """Return a helper that joins a query result to an input table, asserting equal key sets."""

    def join_with_input(query, table_name="documents"):
        result_pdf = runs[query].result().to_pandas()
        input_pdf = tables[table_name].to_pandas()
        join_key = input_pdf.columns[0]
        assert set(result_pdf[join_key]) == set(input_pdf[join_key])
        return result_pdf.merge(input_pdf, on=join_key, suffixes=("", "_given"))

    return join_with_input


def test_extracted_text_matches_article(beside):
    for page in beside(queries.page_main_text, "pages").itertuples():
        article = (page.html or "").partition("<article>")[2].partition("</article>")[0]
        blocks = [
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        ]
        assert page.text == "\n".join(" ".join(block) for block in blocks if block)


def test_predicts_language_of_held_out_documents(beside):
    pdf = beside(queries.predicted_languages)
    assert list(pdf.held_out) == [zlib.crc32(b"%d" % n) % 4 == 2 for n in pdf.doc_id]
    held_out_pdf = pdf[pdf.held_out & pdf.lang.notna()]
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.98
    assert pdf.score.between(0, 1).all()


def test_detects_held_out_toxic_documents(beside, tables):
    pdf = beside(queries.toxicity_scores)
    assert pdf.score.between(0, 1).all() and (pdf.predicted == (pdf.score >= 0.3)).all()
    held_out_pdf = pdf[pdf.held_out].merge(tables["labels"].to_pandas())
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.7
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() < 0.03


def test_mix_samples_each_source_close_to_target(beside):
    pdf = beside(queries.source_mix)
    assert list(pdf["size"]) == [len(split_words(text)) for text in pdf.text]
    sources_pdf = pdf.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first"}
    )
    assert sources_pdf.target.sum() == pytest.approx(1.5 * pdf["size"].sum())
    assert list(sources_pdf.taken) == pytest.approx(
        list(sources_pdf.target), rel=0.02, abs=2
    )


def test_all_words_are_packed(beside):
    chunks_pdf = beside(queries.packed_sequences)
    docs_pdf = chunks_pdf.groupby("doc_id").agg({"n_tokens": "sum", "text": "first"})
    assert list(docs_pdf.n_tokens) == [
        len(split_words(text)) + 1 for text in docs_pdf.text
    ]


def test_checksums_match_tokenizer_output(beside):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    start = 0
    for row in (
        beside(queries.token_store_round_trip).sort_values("doc_id").itertuples()
    ):
        ids = np.array(
            [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        assert (row.start, row.n_tokens, row.ids_crc32) == (
            start,
            len(ids),
            zlib.crc32(ids),
        )
        start += len(ids)


def test_quality_rules_agree_with_labels(beside, tables):
    pdf = beside(queries.quality_verdicts)
    is_base_failure = (pdf.n_words < 10) | (100 * pdf.n_repeat_words > 20 * pdf.n_words)
    assert (pdf.base_failed == is_base_failure).all() and not pdf.kept[
        is_base_failure
    ].any()
    labelled_pdf = pdf.merge(tables["labels"].to_pandas())
    assert (labelled_pdf.kept == labelled_pdf.quality).mean() > 0.95


def test_cli_saves_query_result(data_dir, runs, tmp_path):
    main(["quality_verdicts", "--data", data_dir, "--save", f"{tmp_path}/saved"])
    saved = pq.read_table(tmp_path / "saved")
    expected = runs[queries.quality_verdicts].result()
    assert saved.sort_by("doc_id").to_pylist() == expected.sort_by("doc_id").to_pylist()


def test_pipeline_applies_each_stage(spark, data_dir, tables, monkeypatch):
    outputs = {}

    def staged_spy(df, name):
        staged_df = staged(df, name)
        outputs[name] = staged_df.toArrow().to_pandas()
        return staged_df

    monkeypatch.setattr(corpus_pipeline, "staged", staged_spy)
    corpus_pipeline.run(spark, data_dir)
    non_toxic_pdf, lang_filtered_pdf, deduped_pdf, mixed_pdf, packed_pdf = (
        outputs.values()
    )
    assert list(mixed_pdf.columns) == tables["documents"].column_names
    labels_pdf = tables["labels"].to_pandas()
    retention_rates = (
        labels_pdf.doc_id.isin(non_toxic_pdf.doc_id).groupby(labels_pdf.toxic).mean()
    )
    assert retention_rates[0] > 0.98 and retention_rates[1] < 0.15
    rejected_ids = set(non_toxic_pdf.doc_id) - set(lang_filtered_pdf.doc_id)
    assert (
        rejected_ids >= set(range(FOREIGN_LANGUAGE_DOC_ID, FOREIGN_LANGUAGE_DOC_ID + 4))
        and min(rejected_ids) == FOREIGN_LANGUAGE_DOC_ID
    )
    assert (
        deduped_pdf.text.is_unique
        and 0.85 * len(lang_filtered_pdf)
        < len(deduped_pdf)
        < lang_filtered_pdf.text.nunique()
    )
    n_words = [
        sum(len(split_words(text)) for text in pdf.text)
        for pdf in (deduped_pdf, mixed_pdf)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], rel=0.01)
    assert packed_pdf.n_tokens.sum() == n_words[1] + len(mixed_pdf)


def test_pipeline_handles_empty_tables(spark, tables, tmp_path):
    for name, table in tables.items():
        pq.write_table(table[:0], tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_handles_duplicate_rows_null_ids_and_extra_columns(
    spark, tables, tmp_path
):
    sample_docs = tables["documents"][:60]
    null_id_docs = pa.Table.from_pylist(
        [{"text": "the and of the"}], sample_docs.schema
    )
    docs = pa.concat_tables([sample_docs, sample_docs, null_id_docs])
    for name in ("row", "score", "size", "copies", "label"):
        docs = docs.append_column(name, pa.repeat("own", len(docs)))
    pq.write_table(tables["labels"], tmp_path / "labels.parquet")
    df = spark.createDataFrame(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = staged(stage(spark, df, str(tmp_path)), name)
    mixed_pdf = df.toArrow().to_pandas()
    assert list(mixed_pdf.columns) == docs.column_names and set(mixed_pdf.copies) == {
        "own"
    }
    assert mixed_pdf.doc_id.value_counts().max() == 2 and mixed_pdf.doc_id.isna().any()
