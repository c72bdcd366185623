"""Mix sources by weights that change over the course of training, with DataFrame operations only.

A source's schedule is piecewise linear, with weights at evenly spaced knots from the start of
training (0) to the end (1). Its integral determines how many words the source supplies. Documents
are put in a random order that repeats every epoch, and each is scheduled at the point where the
source's cumulative word demand reaches the document's midpoint.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import (
    TEXT,
    WORD,
    wrap_in_struct,
    null_safe_join,
    prepare_lookup_table,
    number,
    with_prefix_sums,
)
from ledgerwatch.settings import SettingsError
from ledgerwatch.workspace import materialize

DOCUMENT_KEYS = ("doc_id", "source")

_TRAINING_ORDER = ("position", "source", "doc_id")
_KNOTS = """CASE WHEN exists(schedule, w -> w IS NULL OR w < 0 OR w >= double('inf'))
                 THEN raise_error('the weights of a schedule must be finite and not negative')
                 WHEN size(schedule) > 1 THEN schedule
                 ELSE array_repeat(coalesce(get(schedule, 0), 0D), 2) END"""
_AREAS = """aggregate(sequence(1, size(knots) - 1), array(0D), (areas, i) ->
                      array_append(areas, areas[i - 1] + (knots[i - 1] + knots[i]) / 2))"""


@dataclass(frozen=True)
class Mix:
    """A sampling plan: which documents are used in training, how often and in what order.

    Attributes:
        documents: all documents: ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``.
        draws: one row per document draw: ``doc_id``, ``source``, ``size``, zero-based ``epoch``,
            ``position`` between 0 and 1, and ``start``, its word offset in the training stream.
    """

    documents: DataFrame
    draws: DataFrame

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return the document rows, once per draw, range-partitioned and sorted in training order."""
        sampled_docs = null_safe_join(
            wrap_in_struct(docs, *DOCUMENT_KEYS), self.draws, DOCUMENT_KEYS
        )
        return sampled_docs.orderBy(*_TRAINING_ORDER, F.xxhash64("row.text")).select(
            "row.*"
        )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float | None = None,
    max_repeats: float = 3,
    seed: int = 0,
) -> Mix:
    """Build the sampling plan. Each source's word count is within half a document of its target.

    Null is treated as a regular source. Sources without a schedule and documents without words are
    never sampled. Rows with the same id and source count as one document and are sampled together.
    Empty input produces an empty mix. The result is deterministic regardless of partitioning.

    Args:
        docs: documents with ``doc_id``, ``source`` and ``text`` columns.
        schedules: one row per ``source``, with a ``schedule`` array of weights. A single weight
            defines a constant schedule.
        budget: the number of words to train on. Defaults to the corpus word count.
        max_repeats: caps each source at this multiple of its size. Any shortfall is
            redistributed among the other sources by weight.
    """
    if max_repeats <= 0 or (budget or 0) < 0:
        raise SettingsError(
            "max_repeats must be positive, and the budget must not be negative"
        )
    word_counts = docs.selectExpr(
        *DOCUMENT_KEYS, f"regexp_count({TEXT}, {WORD}) AS n_words"
    )
    doc_sizes = materialize(
        word_counts.groupBy(*DOCUMENT_KEYS).agg(F.expr("sum(n_words) AS size"))
    )
    sampling_order = ["source", f"xxhash64({seed}, doc_id)", "doc_id"]
    doc_offsets = materialize(with_prefix_sums(doc_sizes, sampling_order, ahead="size"))
    source_aggs = F.expr("sum(size) AS source_size"), F.expr(
        "min(ahead) AS source_start"
    )
    sources = _with_schedule_integrals(
        doc_offsets.groupBy("source").agg(*source_aggs), schedules
    )
    targets = prepare_lookup_table(_with_targets(sources, budget, max_repeats))
    documents = null_safe_join(doc_offsets, targets, ["source"])

    midpoint_expr = "epoch * source_size + ahead - source_start + size / 2"
    sampled_docs = (
        documents.selectExpr(
            "*", f"explode(sequence(0, {math.ceil(max_repeats) - 1})) AS epoch"
        )
        .filter(f"size > 0 AND {midpoint_expr} <= target")
        .selectExpr(
            "*", f"({midpoint_expr}) / target * element_at(areas, -1) AS demand"
        )
    )
    draws = _with_position(sampled_docs).select(
        *DOCUMENT_KEYS, "size", "epoch", "position"
    )
    return Mix(
        documents.select(*DOCUMENT_KEYS, "size", "source_size", "target"),
        with_prefix_sums(draws, _TRAINING_ORDER, start="size"),
    )


def _with_schedule_integrals(sources: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add ``areas``, the schedule's integral up to each knot, and ``weight``, its mean value."""
    typed_schedules = schedules.selectExpr(
        "source", "CAST(schedule AS array<double>) AS schedule"
    )
    return materialize(
        null_safe_join(sources, typed_schedules.distinct(), ["source"], "left")
        .selectExpr("source", "source_size", "source_start", f"{_KNOTS} AS knots")
        .selectExpr("*", f"{_AREAS} AS areas")
        .selectExpr("*", "element_at(areas, -1) / (size(knots) - 1) AS weight")
    )


def _with_targets(
    sources: DataFrame, budget: float | None, max_repeats: float
) -> DataFrame:
    """Add each source's ``target`` word count, allocating the budget by water-filling.

    The fill level is the number of words per unit of weight at which the capped shares sum to the
    budget. Sources saturate in order of cap / weight. Each possible split into saturated and
    unsaturated sources gives a level; wrong splits underestimate it, so the maximum is correct.
    """
    capped = sources.selectExpr(
        "*", f"source_size * {number(float(max_repeats))} AS cap"
    )
    n_words, capacity = capped.selectExpr(
        "sum(source_size)", "sum(if(weight > 0, cap, 0))"
    ).first()
    surplus = (capacity or 0) - ((n_words or 0) if budget is None else budget)
    cap_ratio_desc = ["-cap / weight", "source"]
    candidates = with_prefix_sums(
        capped.filter("weight > 0"), cap_ratio_desc, caps="cap", weights="weight"
    )
    level_expr = f"(caps + cap - {number(surplus)}) / (weights + weight)"
    fill_level = candidates.selectExpr(f"coalesce(max({level_expr}), 0D)").first()[0]
    return capped.selectExpr(
        "*", f"least(cap, weight * {number(fill_level)}) AS target"
    )


def _with_position(draws: DataFrame) -> DataFrame:
    """Add ``position`` by inverting the schedule's integral.

    Find the segment in which the integral reaches ``demand``, then solve that segment's quadratic.
    """
    sqrt_discriminant = (
        "sqrt(greatest(0, pow(knots[i], 2) + 2 * (knots[i + 1] - knots[i]) * rest))"
    )
    segment_fraction = f"least(1, 2 * rest / (knots[i] + {sqrt_discriminant}))"
    return (
        draws.selectExpr("*", "size(filter(areas, area -> area < demand)) - 1 AS i")
        .selectExpr("*", "demand - areas[i] AS rest")
        .selectExpr("*", f"(i + {segment_fraction}) / (size(knots) - 1) AS position")
    )
