"""Small test corpora. All texts are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row document digest block bits node root size origin serial position score threshold language rejected start "
    "length words spans payload page original ids n_tokens token held_out count copies bucket table kept sequence "
    "file place offset _metadata"
).split()
SYLLABLES = ["ka", "lo", "mi", "ra", "the", "sün", "ét", "Vo", "qu", "ng", "日", "A"]


def generate_text(n_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def document(
    doc_id: int | None,
    text: str | None,
    source: str | None = "web",
    lang: str | None = "en",
) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_edge_case_documents() -> list[dict]:
    """Cover nulls in every column, empty, blank and very long texts, special characters, ties, duplicate rows/ids."""
    duplicate_doc = document(-7, generate_text(70, "twice"))
    return [
        document(-1, None, None, None),
        document(-2, ""),
        document(-3, " \t\r\n\x0b\x0c"),
        document(-4, "one", "Web"),
        document(
            -5, "  Two Parts \x1c\x00 ÉA  \n\n it's <|endoftext|> 🙂　 x  ", "", None
        ),
        document(-6, generate_text(40_000, "long"), None),
        duplicate_doc,
        duplicate_doc,
        document(-8, generate_text(60, "same id")),
        document(-8, generate_text(60, "other text")),
        document(None, duplicate_doc["text"]),
        document(None, generate_text(55, "no id"), "é"),
        document(2**62, "w" * 3000),
    ]


def frame(
    spark: SparkSession, rows: list[dict], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(pa.Table.from_pylist(rows, schema))
    return df.repartition(3).withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMNS}
    )


def add_passthrough_columns(rows: list[dict]) -> list[dict]:
    return [{**row, **dict(zip(COLLIDING_COLUMNS, COLLIDING_COLUMNS))} for row in rows]


def find_connected_components(n_nodes: int, edges) -> list[int]:
    """Label each of ``n_nodes`` nodes with the smallest node index in its connected component."""
    parent = list(range(n_nodes))

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]


def get_group_min_ids(ids: list[int | None], groups: list[int]) -> list[int | None]:
    min_ids = {
        group: id_
        for id_, group in sorted(
            (pair for pair in zip(ids, groups) if pair[0] is not None)
        )[::-1]
    }
    return [min_ids.get(group) for group in groups]
