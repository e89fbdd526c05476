"""Word expressions over whole texts, built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once a row, however often it is used.

    Inside a higher-order function, a plain expression would be computed again
    for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column, separators: str = WHITE) -> Column:
    """The words of a text between runs of ``separators``; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def lower_latin(text: Column) -> Column:
    """Lower case that makes no Latin letter A to Z out of any other character.

    Two characters (the dotted capital I and the Kelvin sign) have a plain
    letter in their lower case; texts with one of them take the slower way.
    """
    odd = text.contains("İ") | text.contains("K")
    return F.when(odd, F.translate(text, CAPITALS, CAPITALS.lower())).otherwise(F.lower(text))


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a text are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))
