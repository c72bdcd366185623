"""Small test corpora. All text is synthetic, including the toxic words and license notices."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from ledgerwatch.llm.queries import tokenizer_file

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """row start length size score kept digest shard slot position epoch rank count node c
              words body ids piece offset toxic matches serial target _slice _other_doc_id
           """.split()
TOXIC_WORDS = ("grumbleworm", "vexpoodle", "zorkface")

_SYLLABLES = ("ka", "lo", "mi", "ren", "tas", "ul", "ven", "dor", "é", "sha")
_WORDS = ["the", "of", "and"] * 100 + [
    "".join(parts) for parts in product(_SYLLABLES, repeat=3)
]

Doc = tuple[int | None, str | None, str | None]


def prose(seed: int, n_words: int = 120) -> str:
    return " ".join(Random(seed).choices(_WORDS, k=n_words))


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words at ``positions`` with new words derived from ``tag`` and the position."""
    words = text.split()
    for position in positions:
        words[position] = f"new{tag}x{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_docs() -> list[Doc]:
    """Return ``(doc_id, text, source)`` tuples covering typical documents and edge cases."""
    return [
        *((i, prose(i, 60 + 17 * i), f"site{i % 4}") for i in range(20)),
        (20, None, "site0"),
        (21, "", "site1"),
        (22, " \t\r\n\x0b\x0c ", None),
        (23, prose(23, 30_000), "site2"),
        (24, "x" * 5000, "site3"),
        (
            25,
            "Straße naïve 日本語　🙂 İ é. \x00\x1c A,b\n\n  <|endoftext|> it's",
            None,
        ),
        (26, prose(3, 111), "Émile"),
        (27, prose(27), "site1"),
        (27, prose(27), "site1"),
        (28, prose(28), "site2"),
        (28, prose(29), "site2"),
        (-5, "one", "site0"),
        (None, prose(30), "site3"),
        (None, None, None),
    ]


def to_arrow_documents(docs: Sequence[Doc]) -> pa.Table:
    rows = [
        {"doc_id": doc_id, "text": text, "source": source}
        for doc_id, text, source in docs
    ]
    return pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)


def documents(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to test name collisions."""
    extra_columns = (
        f"'theirs' AS {name}" for name in [*CONFLICTING_COLUMNS, "`odd.name`"]
    )
    df = spark.createDataFrame(to_arrow_documents(docs)).repartition(3)
    return df.selectExpr("*", *extra_columns, "map('a', 1) AS tags")


def make_numbered_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(
        spark, [(doc_id, text, "site") for doc_id, text in enumerate(texts)]
    )


def to_sorted_tuples(rows: Iterable[Sequence] | DataFrame) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def token_ids_to_bytes(token_ids: Sequence[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()
