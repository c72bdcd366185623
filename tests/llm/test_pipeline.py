"""Per-stage and end-to-end pipeline tests on a synthetic corpus with bad rows for each filter."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerwatch.workspace import materialize
from tests.llm import corpus
from tests.llm.brute_force import assert_contiguous_packing
from tests.llm.corpus import (
    TOXIC_WORDS,
    to_sorted_tuples,
    replace_words,
    documents,
    make_edge_case_docs,
    reference_token_ids,
    prose,
)
from tests.support import to_pandas

CLEAN_DOCS = [(i, prose(i), f"site{i % 4}") for i in range(100, 200)]
TOXIC_DOCS = [(i, f"{prose(i)} {TOXIC_WORDS[i % 3]}", "site0") for i in range(200, 245)]
DUPLICATE_DOCS = [
    (300, prose(100), "site1"),
    (301, replace_words(prose(101), [60], 0), None),
]
LOW_QUALITY_DOCS = [
    (400, "buy now " * 100, "site0"),
    (401, prose(401).replace(" ", " $$$ "), "site1"),
]
DOCS = [
    *CLEAN_DOCS,
    *TOXIC_DOCS,
    *DUPLICATE_DOCS,
    *LOW_QUALITY_DOCS,
    *make_edge_case_docs(),
]


def write_tables(folder, docs):
    labels = [{"doc_id": doc[0], "toxic": int(doc in TOXIC_DOCS)} for doc in docs]
    pq.write_table(corpus.to_arrow_documents(docs), folder / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(labels, corpus.LABEL_SCHEMA), folder / "labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("corpus"), DOCS)


@pytest.fixture(scope="module")
def steps(spark, folder):
    stage_dfs = [documents(spark, DOCS)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    return stage_dfs


def ids(docs):
    return Counter(row.doc_id for row in docs.collect())


def test_each_filter_drops_only_expected_documents(steps):
    raw_ids, high_quality_ids, non_toxic_ids, deduplicated_ids = map(ids, steps[:4])
    assert raw_ids - high_quality_ids == Counter(
        [400, 401, 20, 21, 22, 24, 25, -5, None]
    )
    assert high_quality_ids - non_toxic_ids == Counter(range(200, 245))
    assert non_toxic_ids - deduplicated_ids == Counter([300, 301, 26, 27])


def test_rows_pass_through_unchanged(steps):
    for stage_df in steps[1:5]:
        assert stage_df.dtypes == steps[0].dtypes
        assert set(map(repr, to_sorted_tuples(stage_df))) <= set(
            map(repr, to_sorted_tuples(steps[0]))
        )


def test_mixing_resamples_documents_and_packing_preserves_all_tokens(steps):
    deduplicated_df, mixed_df, packed_df = steps[3:]
    assert ids(deduplicated_df) - ids(mixed_df) and max(ids(mixed_df).values()) > 1
    n_tokens = sum(
        len(reference_token_ids("word_bpe_49k.json", row.text, 0))
        for row in mixed_df.collect()
    )
    assert to_pandas(packed_df).length.sum() == n_tokens
    assert_contiguous_packing(to_pandas(packed_df), 2048)


def test_sequences_follow_curriculum_order(spark, folder):
    variable_length_docs = [
        (i, prose(i, 50 + i % 20), f"site{i % 3}") for i in range(3000)
    ]
    mixed_df = materialize(
        corpus_pipeline.mix_sources(
            spark, documents(spark, variable_length_docs), folder
        )
    )
    packed_pdf = to_pandas(corpus_pipeline.pack_sequences(spark, mixed_df, folder))
    mean_positions = (
        (packed_pdf.sequence_id / packed_pdf.sequence_id.max())
        .groupby(packed_pdf.doc_id % 3)
        .mean()
    )
    # Expect the centroids of linear weight schedules that start at 2 and end at 0, 2 and 4.
    assert list(mean_positions) == pytest.approx([1 / 3, 1 / 2, 5 / 9], abs=0.03)


def test_every_stage_handles_unfiltered_edge_case_docs(spark, folder):
    docs_df = documents(spark, make_edge_case_docs())
    *stage_dfs, packed_df = (
        stage(spark, docs_df, folder) for _, stage in corpus_pipeline.STAGES
    )
    for stage_df in stage_dfs:
        assert (
            set()
            < set(map(repr, to_sorted_tuples(stage_df)))
            <= set(map(repr, to_sorted_tuples(docs_df)))
        )
    n_tokens = sum(
        len(reference_token_ids("word_bpe_49k.json", text, 0))
        for _, text, _ in make_edge_case_docs()
    )
    assert to_pandas(packed_df).length.sum() == n_tokens
    assert_contiguous_packing(to_pandas(packed_df), 2048)


def test_end_to_end_run_matches_stage_by_stage_output(spark, folder, steps):
    assert to_sorted_tuples(corpus_pipeline.run(spark, folder)) == to_sorted_tuples(
        steps[-1]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).isEmpty()
