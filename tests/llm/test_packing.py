"""Test that packing keeps all tokens, respects capacity and is no worse than best-fit decreasing."""

from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm import packing
from ledgerwatch.llm.queries import tokenizer_file
from ledgerwatch.llm.tables import row_order
from ledgerwatch.settings import SettingsError
from tests.llm.brute_force import assert_contiguous_packing
from tests.llm.corpus import (
    token_ids_to_bytes,
    to_sorted_tuples,
    documents,
    make_edge_case_docs,
    reference_token_ids,
)
from tests.support import to_pandas, collect_values

TOKENIZER = "word_bpe_49k.json"


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        if not any(space >= length for space in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    return len(free_space)


def count_planned_sequences(lengths, capacity):
    return sum(count for _, count in packing.plan_patterns(Counter(lengths), capacity))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_assigns_every_piece_exactly_once(lengths):
    plan = packing.plan_patterns(Counter(lengths), 30)
    assigned_counts = Counter(
        length for pattern, count in plan for length in pattern * count
    )
    assert assigned_counts == Counter(lengths)
    assert all(sum(pattern) <= 30 and count > 0 for pattern, count in plan)
    assert count_planned_sequences(lengths, 30) <= best_fit_decreasing(lengths, 30)


@pytest.mark.parametrize("exact_fills", [[51, 26, 23, 27, 27, 23, 23], [40, 30, 30]])
def test_exact_fit_pairs_and_triples_outperform_best_fit(exact_fills):
    lengths = exact_fills * 12
    assert (
        count_planned_sequences(lengths, 100)
        == sum(lengths) // 100
        < best_fit_decreasing(lengths, 100)
    )


def test_plan_for_trillion_pieces_is_compact_and_near_optimal():
    histogram = {
        length: Random(length).randrange(10**11) // length for length in range(1, 513)
    }
    plan = packing.plan_patterns(histogram, 512)
    lower_bound = sum(length * n for length, n in histogram.items()) / 512
    assert len(plan) < 2000 and sum(count for _, count in plan) < 1.001 * lower_bound


def test_sequences_preserve_token_ids_of_edge_case_docs(spark):
    expected = [
        (doc_id, start // 64, start, token_ids_to_bytes(token_ids[start : start + 64]))
        for doc_id, text, _ in make_edge_case_docs()
        for token_ids in [reference_token_ids(TOKENIZER, text, 0)]
        for start in range(0, len(token_ids), 64)
    ]
    pieces_df = packing.tokenize_and_split(
        documents(spark, make_edge_case_docs()), tokenizer_file(TOKENIZER), 0, 64
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    assert to_sorted_tuples(
        packed_df.select("doc_id", "piece", "start", "ids")
    ) == to_sorted_tuples(expected)
    packed_pdf = to_pandas(packed_df)
    assert_contiguous_packing(packed_pdf, 64)
    expected_sequences = (
        packed_pdf.sort_values("offset").groupby("sequence_id").ids.agg(b"".join)
    )
    assert dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    ) == dict(expected_sequences)


def test_packing_is_independent_of_partitioning_with_skew_and_conflicting_columns(
    spark,
):
    columns = "id AS doc_id", "0 AS piece", "if(id % 9 = 0, id % 7 + 1, 3) AS length"
    pieces_df = spark.range(900).selectExpr(
        *columns, "'a' AS rank", "'b' AS queue", "'c' AS offset"
    )
    packed_df = packing.pack_pieces(pieces_df, 10)
    assert_contiguous_packing(to_pandas(packed_df), 10)
    assert to_sorted_tuples(packed_df.select("rank", "queue")) == [("a", "b")] * 900
    assert to_sorted_tuples(packed_df) == to_sorted_tuples(
        packing.pack_pieces(pieces_df.repartition(5), 10)
    )


def test_reordering_follows_rank_and_preserves_sequence_count(spark):
    columns = (
        "id AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 5, pmod(hash(id), 32) + 1) AS length",
    )
    conflicting_columns = (
        "id * 7919 % 9000 AS rank",
        "'a' AS due",
        "'b' AS turn",
        "'c' AS row",
    )
    packed_df = packing.pack_pieces(
        spark.range(9000).selectExpr(*columns, *conflicting_columns), 32
    )
    reordered_df = packing.reorder_sequences(packed_df, "rank")
    assert to_sorted_tuples(
        reordered_df.drop("sequence_id", "offset")
    ) == to_sorted_tuples(packed_df.drop("sequence_id", "offset"))

    reordered_pdf = to_pandas(reordered_df)
    n_sequences = to_pandas(packed_df).sequence_id.nunique()
    assert_contiguous_packing(reordered_pdf, 32)
    assert set(reordered_pdf.sequence_id) == set(range(n_sequences))
    assert (
        reordered_pdf.sequence_id / n_sequences - reordered_pdf["rank"] / 9000
    ).abs().mean() < 0.03


def test_row_order_is_preserved_across_file_sizes_and_joins(spark, tmp_path):
    spark.range(0, 600, 1, 12).filter("id % 50 <= id / 12").write.parquet(
        f"{tmp_path}/parts"
    )
    spark.range(0, 600, 1, 2).write.option("maxRecordsPerFile", 70).parquet(
        f"{tmp_path}/cut"
    )
    uneven_df, split_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("parts", "cut")
    )
    for df in (
        uneven_df,
        split_df,
        uneven_df.join(split_df, "id").orderBy("id"),
        spark.range(20),
    ):
        row_ids = collect_values(
            df.selectExpr("id", f"{row_order(df)} AS turn"), "id", by="turn"
        )
        assert row_ids == sorted(row_ids)


def test_empty_input_returns_no_sequences(spark):
    pieces_df = packing.tokenize_and_split(
        documents(spark, []), tokenizer_file(TOKENIZER), 0, 64
    )
    assert packing.assemble_sequences(packing.pack_pieces(pieces_df, 64)).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(SettingsError, match="between 1 and 10"):
        packing.plan_patterns({length: 1}, 10)
