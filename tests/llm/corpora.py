"""Small test corpora and helpers. All texts are synthetic."""

import random
import struct
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from carestrata.llm.queries import TOKENIZER
from carestrata.llm.tokens import get_vocabulary_path
from carestrata.session import create_small_dataframe

Rows = list[tuple[int | None, str | None]]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row digest key range size shard slot score clauses spans kept keep_id group group_size node "
    "label ids start length matches found n_words n_hit suspect bytes hash rank n a.b"
).split()


def generate_text(num_words: int, seed: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    to_letters = str.maketrans("0123456789", "aenrtisolu")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(to_letters) for _ in range(num_words)
    )


EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, generate_text(60_000, 1)),
    (6, "x" * 30_000),
    (7, "Zoë said: «naïve»  😀 漢字 <|endoftext|> it's\r\n\x00done "),
    (8, generate_text(40, 2)),
    (8, generate_text(40, 2)),
    (8, generate_text(40, 3)),
    (None, generate_text(40, 2)),
    (None, generate_text(40, 4)),
    (None, None),
    (-(2**63), generate_text(30, 5)),
    (2**63 - 1, generate_text(30, 5)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, plus each conflicting column set to its own name."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id bigint, label int")


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path(name))


def token_ids(text: str | None, end_id: int, name: str = TOKENIZER) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def unpack_token_ids(ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))
