"""Small synthetic corpora and reference helpers for loading and tokenizing text."""

import random
import re
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fieldtally.llm.tokenizer import tokenizer_path
from tests.frames import make_df

_SYLLABLES = [
    "ba",
    "den",
    "fi",
    "gor",
    "hu",
    "ka",
    "lem",
    "mo",
    "nis",
    "pa",
    "ré",
    "sto",
    "tu",
]
_FUNCTION_WORDS = ["a", "and", "in", "of", "the", "to"]
# Names that the operators use for their intermediate and output columns.
_CONFLICTING_COLUMNS = (
    "row count key size digest content first family member lines removed words windows length "
    "shard copy label point weight rate target draw number outline id_hash _slice _key_hash a.b"
).split()


def prose(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        letters = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return letters + rng.choice(["", "", "", "", "", "", ",", "."])

    return " ".join(generate_word() for _ in range(n_words))


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if i in positions else old for i, old in enumerate(text.split(" "))
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  two\r\nlines ,\n\n  they'll say. \n",
    "nul\x00 no\u00a0break\u00a0 wide\u3000 \u3000next\x85 line\x1c sep \u2028",
    "ΟΔΟΣ İstanbul e\u0301 \u0301é 漢字かな 😀👍🏽 ǅ ß",
    "a  <|endoftext|>b <|startoftext|> <|ENDOFTEXT|> | # |#",
    "aaaaaaa " + "z" * 3001 + " 1234567 " + "!" * 257,
    prose(0, 30_000),
]
# Includes duplicate IDs, null IDs and one row that appears three times.
EDGE_CASE_ROWS = [
    *(
        (10 * n, text, [None, "", "web"][n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(-5, prose(1), "web")] * 3,
    (200, prose(2), "web"),
    (200, prose(3), "books"),
    (None, prose(1), None),
    (None, None, None),
    (2**63 - 1, prose(1), "web"),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create documents from (id, text[, source]) rows, adding columns to test name collisions."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    docs = make_df(
        spark, "doc_id BIGINT, text STRING, source STRING", padded_rows
    ).coalesce(3)
    return docs.select(
        "*", *(lit("extra").alias(name) for name in _CONFLICTING_COLUMNS)
    )


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
