"""Small synthetic corpora and shared helpers for the tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ka lo mi ren tu sa vel do ni por e fi".split()
# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row document doc data fingerprint component_id copies size origin offset length start score spans entities term "
    "notices lang_pred words toxic count node root vector block"
).split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def edge_case_documents() -> list[dict]:
    """Return documents covering nulls in every column, empty and very long texts, duplicate rows and ids, and extreme ids."""
    return [
        make_document(9001, None),
        make_document(9002, ""),
        make_document(9003, " \t\r\n\v\f "),
        make_document(
            9004, "Ünï ÇODE İ ΣΑΣ 漢字 😀 \x00 no\xa0break \ufeffmark", None, None
        ),
        make_document(9005, generate_text(1, 60)),
        make_document(9005, generate_text(1, 60)),
        make_document(9006, generate_text(2, 50)),
        make_document(9006, generate_text(3, 40) + " " + generate_text(2, 50)),
        make_document(None, generate_text(4, 30)),
        make_document(None, generate_text(1, 60)),
        dict.fromkeys(DOCUMENT_SCHEMA.names),
        make_document(-(1 << 63), "one"),
        make_document((1 << 63) - 1, "Two words"),
        make_document(9007, generate_text(5, 40_000)),
        make_document(9008, "z" * 30_000),
    ]


def make_documents_df(spark, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def read_records(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def find_component_roots(num_nodes: int, edges) -> list[int]:
    """Return the connected component root of each node from 0 to ``num_nodes`` - 1, using plain union-find."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def min_component_ids(ids: list[int | None], roots: list[int]) -> list[int | None]:
    ids_by_root = {}
    for record_id, root in zip(ids, roots):
        ids_by_root.setdefault(root, []).extend(
            [] if record_id is None else [record_id]
        )
    return [min(ids_by_root[root], default=None) for root in roots]
