"""Shared text rules: what a word is, and reading a corpus table."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than these: space, tab, line feed,
#: vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, by any path that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def utf8_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; none for null. ``bytes.split`` cuts at
    exactly the six characters that part words."""
    return text.encode("utf-8").split() if text else []


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


_SIGNS, _CAPITALS, _DIGITS = b"#*$%&<>", bytes(range(65, 91)), b"0123456789"

#: What ``shape`` measures, in order.
SHAPE = ("signs", "capitals", "digits", "exclamations", "bars", "different_words", "words", "word_length", "sentence_end")


def shape(data: bytes) -> list[float]:
    """How a passage looks, whatever its language: shares of its characters
    and words, each between 0 and 1 and steep where prose ends."""
    words, size = data.split(), len(data) or 1

    def share(signs: bytes) -> float:
        return (len(data) - len(data.translate(None, signs))) / size

    return [min(1.0, 30 * share(_SIGNS)), min(1.0, 2 * share(_CAPITALS)), min(1.0, 5 * share(_DIGITS)),
            min(1.0, 20 * share(b"!")), min(1.0, 30 * share(b"|")), len(set(words)) / (len(words) or 1),
            min(1.0, math.log1p(len(words)) / 10), min(1.0, size / (len(words) or 1) / 20),
            float(data.rstrip()[-1:] in (b".", b"!", b"?", b":", b";"))]
