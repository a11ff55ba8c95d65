"""Tone marks that writers left out ('tot' for 'tốt'), restored from how others spell the word.

A word's plain form is what is left without its marks. The spelling most often seen
for a plain form, marked or not, replaces words that were written plainly.
"""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.functions.text import NOT_WS, WS, tokens
from reviewlens.operators.word_tables import replace_words

_LETTERS = re.compile("[a-z]+")
_ENDS = r"\A[.,?!]+|[.,?!]+\z"
# White space, a token without inner marks and letters that lower-case to a-z (U+212A is the kelvin sign).
_PLAIN_WORD = rf"(?U)\A{WS}*[.,?!]*([A-Za-z\x{{212A}}]+)[.,?!]*\z"
_PIECE = rf"(?U){WS}*{NOT_WS}+|{WS}+"


def plain_form(word: str) -> str:
    """The word without combining marks, đ as d."""
    return "".join(c for c in unicodedata.normalize("NFD", word) if not unicodedata.category(c).startswith("M")).replace("đ", "d")


@F.arrow_udf(StructType().add("spelling", "string").add("plain", "string"))
def _forms(words: pa.Array) -> pa.Array:
    spellings = [unicodedata.normalize("NFC", w) for w in words.to_pylist()]
    plain = [p if _LETTERS.fullmatch(p) else None for p in map(plain_form, spellings)]
    return pa.StructArray.from_arrays([pa.array(spellings, pa.string()), pa.array(plain, pa.string())], names=["spelling", "plain"])


def learn_spellings(texts: DataFrame, text_col: str) -> DataFrame:
    """(plain, spelling, uses) for every plain form of letters a to z: its commonest spelling, of equals the first in code-point order.

    Words are counted before their forms are found, so Python sees each distinct word once.
    """
    words = F.transform(tokens(F.col(text_col)), lambda t: F.lower(F.regexp_replace(t, _ENDS, "")))
    counts = texts.select(F.explode(words).alias("word")).where("word != ''").groupBy("word").agg(F.count("*").alias("n"))
    forms = counts.select(_forms("word").alias("f"), "n").where("f.plain is not null").groupBy("f.plain", "f.spelling").agg(F.sum("n").alias("n"))
    return forms.groupBy("plain").agg(F.min_by(F.struct("spelling", F.col("n").alias("uses")), F.struct(-F.col("n"), F.col("spelling"))).alias("best")).select("plain", "best.*")


def restore_marks(texts: DataFrame, text_col: str, spellings: DataFrame) -> DataFrame:
    """``texts`` with the plainly written words of ``text_col`` in their usual spelling, and ``restored``, how many were replaced.

    All other characters stay, white space and case included. Null text stays null, with a null count.
    """
    pieces = "__pieces"
    word = lambda piece: F.when(piece.rlike(_PLAIN_WORD), F.lower(F.regexp_extract(piece, _PLAIN_WORD, 1)))
    put = lambda piece, spelling: F.regexp_replace(piece, F.lit(r"[A-Za-z\x{212A}]+"), spelling)
    table = spellings.where("plain != spelling").select(F.col("plain").alias("word"), F.col("spelling").alias("value"))
    cut = texts.withColumn(pieces, F.regexp_extract_all(text_col, F.lit(_PIECE), 0))
    done = replace_words(cut, pieces, table, word, put)
    return done.withColumn("restored", F.when(F.col(text_col).isNotNull(), F.col("replaced"))).withColumn(text_col, F.array_join(pieces, "")).drop(pieces, "replaced")
