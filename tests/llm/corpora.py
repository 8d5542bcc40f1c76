"""Small test corpora. All texts are synthetic, including the corrupted and adversarial ones."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMNS = (
    "row id_rank text_rank node root _salt weight buckets runs staying shortened removed kept score rejected n_words "
    "ids length piece shard position first_position fingerprint content terms key0 vector space links planes cluster "
    "distance high low salt lines numbers part filter n_lines dropped leaf group tree size proof sequences _number"
).split()


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghiklmnoprstuvé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def make_edge_case_documents(long_words: int = 30_000) -> list[Document]:
    """Return documents covering null, extreme and duplicate IDs; null, empty and long texts; and duplicate rows."""
    rng = random.Random(7)
    duplicate_text = random_text(rng, 80)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, "1234 ... !!!"),
        (9005, "x"),
        (9006, "\x00 ǅ İ ß 漢字 😀 é    <|endoftext|> it's  they'll\r\n"),
        (9007, random_text(rng, long_words)),
        (9008, "ha " * 400),
        (9009, "z" * 700),
        (9010, duplicate_text),
        (9010, duplicate_text),
        (9011, random_text(rng, 60)),
        (9011, random_text(rng, 60)),
        (None, random_text(rng, 70)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), random_text(rng, 20)),
    ]


def make_documents_df(
    spark: SparkSession, documents: Sequence[Document], **extra_columns: pa.Array
) -> DataFrame:
    """Build a multi-partition documents DataFrame that includes every column in ``COLLIDING_COLUMNS``."""
    ids, texts = zip(*documents) if documents else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **extra_columns,
    }
    return make_df_with_colliding_columns(spark, columns)


def make_df_with_colliding_columns(
    spark: SparkSession, columns: dict[str, pa.Array]
) -> DataFrame:
    num_rows = len(next(iter(columns.values())))
    colliding_columns = {
        name: pa.array([name] * num_rows, pa.string()) for name in COLLIDING_COLUMNS
    }
    return spark.createDataFrame(pa.table(colliding_columns | columns)).repartition(3)


def collect_ranked_documents(docs_df: DataFrame) -> list[Document]:
    """Collect distinct documents ordered by ID (nulls last), breaking ties by text hash."""
    rows = (
        docs_df.selectExpr("doc_id", "text", "xxhash64(coalesce(text, '')) AS tie")
        .distinct()
        .collect()
    )
    return [
        (row.doc_id, row.text)
        for row in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row.tie))
    ]


def ordered(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def find_connected_components[Node](
    nodes: Iterable[Node], edges: Iterable[tuple[Node, Node]]
) -> dict[Node, Node]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
