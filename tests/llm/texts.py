"""Synthetic test documents and pure-Python text processing helpers."""

import re
from random import Random

import pyarrow.parquet as pq

# Covers null, empty and blank text, null IDs, a duplicate row, a duplicate ID with different
# text, and non-ASCII text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (None, "a row without an id"),
    (None, None),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9005, "one id"),
    (9005, "for two different texts"),
    (-1, "Üben 日本語 😀\x00 İx"),
]


def generate_words(rng: Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def read_rows(source_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{source_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
