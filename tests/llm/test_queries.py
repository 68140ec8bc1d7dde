"""Test the jobs and the pipeline on the sample corpus, and the pipeline stages on edge-case rows."""

import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.conftest import get_test_data_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_same_rows, collect_sorted_rows
from touchline.llm import queries, queries_sql
from touchline.runtime import materialize


@pytest.fixture(scope="module")
def corpus() -> str:
    return get_test_data_path("sf0.01")


@pytest.mark.parametrize(
    "job, label, fold, accuracy",
    [
        (queries.quality_scores, "quality", (5, 0), 0.98),
        (queries.toxicity_scores, "toxic", (3, 1), 0.95),
    ],
)
def test_classifiers_meet_held_out_accuracy_without_label_leakage(
    spark, corpus, tmp_path, job, label, fold, accuracy
):
    labels_pdf = pq.read_table(f"{corpus}/labels.parquet").to_pandas()
    is_held_out = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]
    )
    scores = job(spark, corpus).toArrow()
    joined_pdf = labels_pdf.merge(scores.to_pandas())
    assert joined_pdf.held_out.equals(is_held_out)
    assert (joined_pdf.predicted == joined_pdf[label])[
        joined_pdf.held_out
    ].mean() >= accuracy

    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    labels_pdf.assign(**{label: labels_pdf[label] ^ is_held_out}).to_parquet(
        tmp_path / "labels.parquet"
    )
    assert_same_rows(job(spark, tmp_path), scores)


def test_archived_pages_match_sql(spark, corpus, tmp_path):
    duplicated_pages_sql = f"SELECT page_id + copy * 10000 AS page_id, url, html FROM '{corpus}/pages.parquet', range(2) AS _(copy)"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE pages AS {duplicated_pages_sql}; COPY pages TO '{tmp_path}/pages.parquet'"
        )
        expected = connection.sql(queries_sql.ARCHIVED_PAGES).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, tmp_path), expected)


def test_embedding_neighbours_meet_recall_target(spark, corpus):
    embeddings = pq.read_table(f"{corpus}/embeddings.parquet").sort_by("vec_id")
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.array(embeddings["embedding"].to_pylist())
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (ids[row], vec_id)
        for row in np.flatnonzero(ids % 20 == 0)
        for vec_id in ids[np.argsort(-scores[row])[:20]]
    }
    actual = collect_sorted_rows(
        queries.embedding_neighbours(spark, corpus), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_byte_level_encoders_produce_same_token_counts(spark, corpus):
    token_counts_df = queries.stored_token_ids(spark, corpus).selectExpr(
        "doc_id", "n_tokens - 1 AS n_tokens"
    )
    text_hashes_df = queries.read_table(spark, corpus, "documents").selectExpr(
        "doc_id", "sha2(text, 256) AS decoded_sha256"
    )
    assert_same_rows(
        queries.encoding_round_trip(spark, corpus).drop("ids_sha256"),
        token_counts_df.join(text_hashes_df, "doc_id"),
    )


def test_pipeline_packs_deduplicated_clean_documents(spark, corpus):
    packed_pdf = corpus_pipeline.run(spark, corpus).toPandas()
    docs_pdf = pq.read_table(f"{corpus}/documents.parquet").to_pandas()
    retained_texts = docs_pdf.text[docs_pdf.doc_id.isin(packed_pdf.doc_id)]
    labelled_pdf = docs_pdf.merge(pq.read_table(f"{corpus}/labels.parquet").to_pandas())
    is_clean = (labelled_pdf.quality == 1) & (labelled_pdf.toxic == 0)
    is_retained = labelled_pdf.text.isin(retained_texts)
    assert (
        retained_texts.is_unique
        and is_retained[is_clean].mean() > 0.99
        and is_retained[~is_clean].mean() < 0.06
    )
    assert packed_pdf.groupby("sequence_id").length.sum().max() <= 2048


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_stages_handle_edge_cases_and_filters_only_remove_rows(spark, corpus, rows):
    input_df = materialize(
        documents(spark, [(doc_id and -abs(doc_id), text) for doc_id, text in rows])
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = stage(spark, input_df, corpus)
        assert filtered_df.schema == input_df.schema and set(
            filtered_df.collect()
        ) <= set(input_df.collect())
    assert pack(spark, input_df, corpus).where("piece = 0").count() == len(rows)
