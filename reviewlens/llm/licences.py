"""Known licence texts in documents, found by the digest of a canonical form.

Case, punctuation, copyright lines and spellings that mean the same are
normalised; then whole texts and whole lines are joined by hash to the digests
of known licences. Everything here is DataFrame operations.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import Scratch

MAX_KNOWN = 100_000
# Licence names and notices by which works state them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
]
# Headings that may stand above the text of short licences.
_HEADINGS = {
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License"],
    "ISC": ["ISC License", "The ISC License"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
}
_TERMS_END = "END OF TERMS AND CONDITIONS"
# What follows the word copyright within a sentence; elsewhere a line that begins with it names an owner.
_IN_SENTENCE = r"also|and|are|disclaimer|doctrines|holders?|if|including|interest|laws?|licen[cs]e|like|line|more|notices?|of|on|or|owners?|ownership|patent|permission|resulting|statement|the\s+software|then|those|treaty"
_OWNER_LINE = rf"(?m)^[^\p{{L}}\p{{N}}]*(copyright\b(?!\W+({_IN_SENTENCE})\b)|©|\(c\)\s*\d{{4}}|all rights reserved\W*$).*$"
# Spellings that licence texts use for the same word.
_SPELLINGS = {"licence": "license", "licenced": "licensed", "sub-license": "sublicense", "organisation": "organization", "merchantibility": "merchantability", "acknowledgement": "acknowledgment", "&": " and ", "https": "http"}


def known_licences() -> list[tuple[str, str]]:
    """Names and texts: whole licences, with and without headings and the advice after their terms, and notices."""
    known = list(NOTICES)
    for file in files("reviewlens.llm").joinpath("licence_texts").iterdir():
        name, text = file.name.removesuffix(".txt").split("_")[0], file.read_text(encoding="utf-8")
        known += [(name, text), *((name, f"{heading}\n\n{text}") for heading in _HEADINGS.get(name, []))]
        if _TERMS_END in text:
            terms = text[: text.index(_TERMS_END)]
            known += [(name, terms), (name, terms + _TERMS_END)]
    return known


def canonical(text: Column) -> Column:
    """The text in the form that is compared; what is left has words and single spaces only."""
    text = F.regexp_replace(F.lower(text), _OWNER_LINE, " ")
    for spelling, usual in _SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return F.btrim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, licence and notices.

    ``known`` has the columns name and text. ``licence`` is the known licence that
    the whole text is (the first name, if several have the same canonical text),
    else null; ``notices`` are the sorted names of those that are a line of it.
    Null and empty texts have neither; repeated rows are judged each. Known texts
    without words match nothing.
    """
    digests = known.select("name", canonical(F.col("text")).alias("form")).where("form != ''").select("name", F.sha2("form", 256).alias("digest"))
    digests = Scratch(docs.sparkSession).store(digests.groupBy("digest").agg(F.min("name").alias("name")), "licence-digests")
    if (n := digests.count()) > MAX_KNOWN:
        raise ValueError(f"{n} known licences; at most {MAX_KNOWN} are broadcast")
    row = F.xxhash64(id_col, text_col).alias("row")
    lines = F.transform(F.split(text_col, "\n"), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("part")))
    parts = docs.select(row, F.explode(F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col(text_col).alias("part"))), lines)).alias("p"))
    parts = parts.select("row", "p.whole", F.sha2(canonical(F.col("p.part")), 256).alias("digest"))
    hits = parts.join(F.broadcast(digests), "digest").groupBy("row").agg(F.min(F.when(F.col("whole"), F.col("name"))).alias("licence"), F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("name")))).alias("notices"))
    hits = Scratch(docs.sparkSession).store(hits, "licence-hits")
    return docs.select(F.col(id_col).alias("id"), row).join(hits, "row", "left").select("id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
