"""What every text operator here shares: the meaning of a word and readers of the tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a longest run of characters other than the space and the ASCII controls
# from tab to carriage return. Other Unicode spaces belong to words.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER_TABLE = str.maketrans(ASCII_UPPER, ASCII_UPPER.lower())


def lower_ascii(text: str) -> str:
    """Lower-case A-Z and nothing else, as :func:`lower_ascii_column` does in Spark."""
    return text.translate(_LOWER_TABLE) if not text.isascii() else text.lower()


def lower_ascii_column(text: Column) -> Column:
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def words_of(text: str | None) -> list[str]:
    """The words of a text; none for null."""
    if not text:
        return []
    if text.isascii() and not any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return text.split()  # the same words, found faster
    return WORD.findall(text)


def word_count(text: Column) -> Column:
    """Number of words of a text as bigint; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def text_groups(
    batches: Iterable[pa.RecordBatch], most_chars: int, column: str = "text"
) -> Iterator[pa.Table]:
    """Join Arrow batches into tables of at most about ``most_chars`` bytes of text.

    A single longer text makes a table of its own, so memory follows the limit or
    the longest text, whichever is larger.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        start = 0
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_pylist()
        for i, n in enumerate(lengths):
            if size and size + n > most_chars:
                held.append(batch.slice(start, i - start))
                yield pa.Table.from_batches(held)
                held, size, start = [], 0, i
            size += n
        held.append(batch.slice(start))
    if held and any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)
