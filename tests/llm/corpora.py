"""Small synthetic test corpora, including deliberate edge cases."""

import base64
import random
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cambist.llm.byte_bpe import SPLIT_PATTERN
from cambist.llm.queries import RANK_FILE
from cambist.llm.vocabularies import get_tokenizer_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "12 34 !!",
    "it's  2024,\r\n\r\n  They'VE   left. ",
    "ÀÉÎ İstanbul ΟΔΟΣ J̌ é ß x y\x1cz\x00",
    "日本語のテキスト、そして🙂絵文字。",
    "<|endoftext|> and <|ENDOFTEXT|>.",
]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: list[str | None],
    ids: list[int | None] | None = None,
    **extra_columns
) -> DataFrame:
    """Build a multi-partition DataFrame of documents; ``extra_columns`` adds string columns."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    columns |= {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def make_embeddings_df(
    spark: SparkSession,
    vectors: list,
    ids: list[int | None] | None = None,
    kind=pa.float64(),
) -> DataFrame:
    vec_ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"vec_id": vec_ids, "embedding": pa.array(vectors, pa.list_(kind))})
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own columns."""
    return df.withColumns({name: lit("extra") for name in names})


def reference_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_plain_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(get_tokenizer_path(RANK_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
