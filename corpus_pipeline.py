"""Five-stage pipeline that turns raw documents into a packed training sequence layout.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. Its output is written as Parquet to the shared checkpoint directory and read back as the
next stage's ``docs``. All stages except the last preserve the document schema.

Every stage processes texts of any length without truncation and returns no rows for empty input.
Extra columns pass through unchanged, regardless of their names or nulls, until packing drops them.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.llm import near_dedup, quality, queries
from ledgerwatch.session import get_cli_session
from ledgerwatch.workspace import materialize, scratch_path, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule.

    Null and empty texts are dropped as too short. Duplicates and null ids get no special handling.
    """
    return quality.filter_by_quality(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``.

    Only the text is scored, so duplicate rows get the same result. A score of exactly 0.5 is toxic.
    Null and empty texts are kept unless the labels make toxic the default prediction. If there are
    no labels, all documents are kept.
    """
    return queries.train_toxicity_model(spark, sf_dir).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates.

    The document with the lowest id is kept, with nulls sorted last. Duplicate rows are reduced to
    one, and all null and empty texts count as a single cluster.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share, in curriculum order.

    Null counts as a separate source, and texts with no words are dropped. Rows with the same id and
    source are sampled together. Ties in curriculum order are broken by source and id.
    """
    return queries.build_curriculum(docs).arrange(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a sequence and offset to every chunk of every sampled document.

    Sequences are numbered in the documents' stored order, which is the curriculum order. Every row
    is packed, including duplicates and null ids. A null or empty text becomes a single EOS token.
    """
    return queries.ordered_layout(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the input directory."""
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the layout of the sequences")
    args = parser.parse_args()
    run(get_cli_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
