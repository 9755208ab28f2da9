"""Small synthetic test corpora and pure-Python helpers for brute-force reference results."""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00 \x00\x00",
    "É é x y 😀 ▁",
    "x" * 3000,
]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    **columns,
) -> DataFrame:
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns})
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own, plus one with a dot in its name."""
    return df.withColumns({name: lit("mine") for name in (*names, "a.b")})


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[Row]:
    return sorted(
        df.collect(), key=lambda row: (row[id_column] is None, row[id_column] or 0)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, count: int, vocab_size: int = 10**9) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_prose(rng: random.Random, n_sentences: int = 8) -> str:
    """Generate sentences that mix synthetic words with English stop words."""

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to", "in", "is"])
        return "".join(
            rng.choices(
                ["ba", "ke", "li", "mo", "nu", "ra", "st", "ve"], k=rng.randint(2, 4)
            )
        )

    return " ".join(
        " ".join(generate_word() for _ in range(rng.randint(6, 14))).capitalize() + "."
        for _ in range(n_sentences)
    )


def brute_force_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int]]:
    """Return each node's degree and connected component id (its smallest reachable node) by checking all pairs."""
    degrees, component_ids = [0] * n_nodes, list(range(n_nodes))
    for src, dst in combinations(range(n_nodes), 2):
        if has_edge(src, dst):
            degrees[src] += 1
            degrees[dst] += 1
            low, high = sorted((component_ids[src], component_ids[dst]))
            component_ids = (
                [low if label == high else label for label in component_ids]
                if low != high
                else component_ids
            )
    return list(zip(degrees, component_ids))
