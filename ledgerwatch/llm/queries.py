"""Predefined queries over a directory with the tables ``documents``, ``labels`` and ``embeddings``.

Each query applies one operator to a full table with production settings. Large outputs, such as
token ids, are reported as checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import licenses, mixing, near_dedup, packing, quality, sharding
from ledgerwatch.llm.language_model import LanguageModel
from ledgerwatch.llm.lattice import Vocabulary
from ledgerwatch.llm.neighbours import PrefixForest
from ledgerwatch.llm.tables import null_safe_join, row_order, with_prefix_sums
from ledgerwatch.llm.token_store import TokenStore
from ledgerwatch.llm.toxicity import ToxicityModel
from ledgerwatch.settings import SettingsError
from ledgerwatch.sources.tables import read_input
from ledgerwatch.workspace import scratch_path

SEQUENCE_TOKENS = 2048
N_SHARDS = 8
N_NEIGHBOURS = 20
# License phrases whose exact matches are also counted separately.
LITERAL_PHRASES = ("cc by", "general public license", "all rights reserved")

_FOLD_EXPR = "crc32(string(doc_id)) % 5"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_input(spark, f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Resolve a file name against the directory in the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sequence_layout(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path, 0, SEQUENCE_TOKENS, extra_cols
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def ordered_layout(docs: DataFrame) -> DataFrame:
    """Reorder :func:`sequence_layout` to follow document order, without adding sequences."""
    layout = sequence_layout(docs, f"{row_order(docs)} AS turn")
    return packing.reorder_sequences(layout, "turn").drop("turn")


def build_curriculum(docs: DataFrame) -> mixing.Mix:
    """Mix sources with weights that average 1, 2, 3, 1, ... over training, assigned in name order.

    All weights start equal; the lowest then decay to zero as the highest ramp up.
    """
    sources = docs.select("source").distinct()
    ranked = with_prefix_sums(sources, ["source IS NULL", "source"], rank="1")
    return mixing.mix_sources(
        docs, ranked.selectExpr("source", "array(2, rank % 3 * 2) schedule")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on an 80% split of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(f"{_FOLD_EXPR} != 0")
    return ToxicityModel.fit(read_table(spark, data_dir), labels)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few sequences as possible, returning one row per piece."""
    return sequence_layout(read_table(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    return sharding.assign_shards(read_table(spark, data_dir), N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "crc32 AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_dedup.cluster_near_duplicates(read_table(spark, data_dir)).drop(
        "digest"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the curriculum."""
    mix = build_curriculum(read_table(spark, data_dir))
    agg_exprs = (
        "sum(size) AS taken",
        "min(position) AS first_position",
        "min(start) AS first_start",
    )
    draw_stats = mix.draws.groupBy(*mixing.DOCUMENT_KEYS).agg(*map(F.expr, agg_exprs))
    return null_safe_join(
        mix.documents, draw_stats, mixing.DOCUMENT_KEYS, "left"
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
        "first_position",
        "first_start",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and rule results per document; ``base_failed`` flags short or repetitive text."""
    return quality.assess_quality(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('n_words', 'repeat_word_share')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


QUALITY_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS gram
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
    FROM windows WHERE gram IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1),
counts AS (
    SELECT *, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           n_lines - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(DISTINCT covered) FROM repeated WHERE doc_id = texts.doc_id)
               AS n_repeat_words,
           len([word FOR word IN words IF word IN {quality.case_variants(quality.STOP_WORDS)}])
               AS n_stop_words,
           len([line FOR line IN lines IF regexp_matches(line, '^\s*[-*•]\s')]) AS n_bullets,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS n_cut_off
    FROM texts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       concat_ws(',',
           if(n_words < 50, 'n_words', NULL),
           if(word_chars / greatest(n_words, 1) NOT BETWEEN 3 AND 12, 'mean_word_length', NULL),
           if(5 * n_symbols > n_words, 'symbols_per_word', NULL),
           if(10 * len(regexp_extract_all(body, '!')) > 3 * n_words, 'exclamations_per_word', NULL),
           if(50 * n_stop_words < greatest(n_words, 1), 'stop_word_share', NULL),
           if(2 * n_repeat_words > n_words, 'repeat_word_share', NULL),
           if(2 * n_dup_lines > n_lines, 'dup_line_share', NULL),
           if(10 * n_bullets > 9 * n_lines, 'bullet_line_share', NULL),
           if(10 * n_cut_off > 3 * n_lines, 'ellipsis_line_share', NULL)) AS failed_rules,
       failed_rules = '' AS kept
FROM counts"""


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license notices per document; the base columns cover only exact ``LITERAL_PHRASES``."""
    notices = licenses.find_notices(read_table(spark, data_dir))
    exact_matches = F.filter(
        "matches", lambda m: m.phrase.isin(*LITERAL_PHRASES) & (m.max_edits == 0)
    )
    spans = "transform(matches, m -> concat(m.label, ':', m.start, '-', m.end))"
    return notices.withColumn("base", exact_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
        f"array_join(array_distinct({spans}), ',') AS spans",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a compressed store, then read back a summary of each document."""
    docs = read_table(spark, data_dir)
    path = scratch_path(spark, "tokens")
    store = TokenStore.write(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on an 80% split."""
    docs = read_table(spark, data_dir)
    is_held_out = f"{_FOLD_EXPR} <=> 1"
    vocabulary = Vocabulary.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    model = LanguageModel.fit(docs.filter(f"NOT ({is_held_out})"), vocabulary)
    return model.score(docs).selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "word_score AS base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Held-out labels are excluded from training."""
    scores = train_toxicity_model(spark, data_dir).score(read_table(spark, data_dir))
    return scores.selectExpr(
        "doc_id",
        f"{_FOLD_EXPR} <=> 0 AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate nearest neighbours, by inner product, of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PrefixForest.build(vectors).search(
        vectors.filter("vec_id % 20 = 0"), N_NEIGHBOURS
    )
