"""Test source targets against a reference allocation, and positions against schedule integrals."""

from collections import Counter

import numpy as np
import pytest

from ledgerwatch.llm.mixing import mix_sources
from ledgerwatch.llm.queries import build_curriculum
from tests.llm.brute_force import allocate_capped_budget
from tests.llm.corpus import to_sorted_tuples, documents, make_edge_case_docs
from tests.support import to_pandas, collect_values

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def test_edge_case_docs_meet_capped_targets(either):
    docs_df = documents(either, make_edge_case_docs())
    mix = build_curriculum(docs_df)
    targets = allocate_capped_budget(make_edge_case_docs())
    assert dict(mix.documents.select("source", "target").collect()) == pytest.approx(
        targets
    )
    draws = mix.draws.collect()
    doc_rows = mix.documents.collect()
    for source, target in targets.items():
        sampled_size = sum(draw.size for draw in draws if draw.source == source)
        assert (
            abs(sampled_size - target)
            <= max(doc.size for doc in doc_rows if doc.source == source) / 2
        )
    draw_counts = Counter((draw.doc_id, draw.source) for draw in draws)
    assert max(draw_counts.values()) == 3 and min(draw.size for draw in draws) > 0

    arranged_df = mix.arrange(docs_df)
    assert arranged_df.columns == docs_df.columns
    expected = (
        row
        for row in docs_df.collect()
        for _ in range(draw_counts[row.doc_id, row.source])
    )
    assert to_sorted_tuples(arranged_df) == to_sorted_tuples(expected)


def test_draws_are_independent_of_partitioning(spark):
    docs_df = documents(spark, make_edge_case_docs())
    assert to_sorted_tuples(build_curriculum(docs_df).draws) == to_sorted_tuples(
        build_curriculum(docs_df.repartition(7)).draws
    )


def test_every_source_follows_its_schedule(spark):
    schedules = {
        "falls": [3.0, 0.0],
        "flat": [1.0],
        "pauses": [2.0, 0.0, 0.0, 4.0],
        "off": [],
    }
    sources = [*schedules, "unlisted"]
    docs_df = documents(
        spark, [(i, "four words of text", sources[i % 5]) for i in range(1000)]
    )
    mix = mix_sources(
        docs_df, spark.createDataFrame(schedules.items(), SCHEDULE_SCHEMA), budget=3500
    )
    draws = to_pandas(mix.draws).sort_values("start")
    assert (
        list(draws.start) == list(range(0, 3500, 4))
        and draws.position.is_monotonic_increasing
    )
    assert dict(draws.source.value_counts()) == {
        "falls": 375,
        "flat": 250,
        "pauses": 250,
    }
    for source, rows in draws.groupby("source"):
        grid = np.linspace(0, rows.position, 2001)
        weights = np.interp(
            grid, np.linspace(0, 1, len(schedules[source])), schedules[source]
        )
        cumulative_target = 1000 * np.trapezoid(weights, grid, axis=0)
        np.testing.assert_allclose(
            cumulative_target, 4 * np.arange(len(rows)) + 2, atol=0.01
        )
    arranged_ids = [row.doc_id for row in mix.arrange(docs_df).collect()]
    assert arranged_ids == collect_values(mix.draws, "doc_id", by="start")


@pytest.mark.parametrize("docs", [[], [(1, None, None), (2, "", "site")]])
def test_empty_input_or_text_returns_no_draws(spark, docs):
    mix = build_curriculum(documents(spark, docs))
    assert collect_values(mix.documents, "target", by="doc_id") == [0] * len(docs)
    assert mix.draws.isEmpty()


def test_rejects_negative_weight(spark):
    schedules_df = spark.createDataFrame([("site", [1.0, -1.0])], SCHEDULE_SCHEMA)
    with pytest.raises(Exception, match="finite and not negative"):
        mix_sources(documents(spark, [(1, "text", "site")]), schedules_df)
