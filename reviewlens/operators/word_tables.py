"""Words of texts looked up in tables of any size.

Dictionaries of a few thousand entries compile into expressions (see
:mod:`reviewlens.functions.rewrite`). Larger ones stay tables: the words of all texts are
joined with them, and what was found is put back at its place. A table whose
measured size is small is broadcast. Otherwise only its commonest words are, a bounded
number, and the rest is joined by a shuffle in which no word has many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import normalize_ws, once, squeeze_spaces, tokens
from reviewlens.operators.cleaning import materialize

# A table of up to this many bytes of text and rows is broadcast whole.
BROADCAST_BYTES = 16 << 20
BROADCAST_ROWS = 200_000
# Of a larger table, up to this many words, each of a bounded length.
COMMON_WORDS = 10_000
COMMON_BYTES = 500


def running_totals(numbers: Column, most: int) -> Column:
    """Array whose i-th element is the sum of the first i numbers, for arrays of up to ``most``.

    In each step every element takes in the one 1, 2, 4, ... places before, so the work is n log n.
    """

    def adding(reach: int):
        def add(sums: Column) -> Column:
            before = F.concat(F.array_repeat(F.lit(0), reach), F.slice(sums, 1, F.greatest(F.size(sums) - reach, F.lit(0))))
            return F.when(F.size(sums) > reach, F.zip_with(sums, before, lambda a, b: a + b)).otherwise(sums)

        return add

    reach = 1
    while reach < most:
        numbers = once(numbers, adding(reach))
        reach *= 2
    return numbers


def _text_bytes(table: DataFrame) -> Column:
    return sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in table.columns), F.lit(0))


def look_up(words: DataFrame, table: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Rows of ``words`` whose ``word`` is in ``table``, with its other columns.

    ``table`` has each word once. Null words are never found.
    """
    size = table.agg(F.count("*").alias("rows"), F.sum(_text_bytes(table)).alias("bytes")).first()
    if size["rows"] <= broadcast_rows and (size["bytes"] or 0) <= BROADCAST_BYTES:
        return words.join(F.broadcast(table), "word")
    # The table may have a column of any name, so the counts get one of their own.
    uses = "__uses"
    counts = words.groupBy("word").agg(F.count("*").alias(uses))
    known = table.where(_text_bytes(table) <= COMMON_BYTES).join(counts, "word")
    common = materialize(known.orderBy(F.desc(uses), "word").limit(COMMON_WORDS).drop(uses))
    rest = words.join(F.broadcast(common.select("word")), "word", "left_anti")
    return words.join(F.broadcast(common), "word").unionByName(rest.join(table, "word"))


def resolve_rules(rules: DataFrame) -> DataFrame:
    """(word, value) for every key of ordered token rules (priority, key, value), chains followed to their end.

    A word visits every rule once, by ascending priority, and becomes the value of each rule whose
    key it equals at that time. Each rule points to the next one that its value meets;
    pointers double in length with every round, so long chains take few rounds.
    """
    usable = rules.where("key != ''").select("priority", "key", F.coalesce("value", F.lit("")).alias("value"))
    # A rule's value meets the next rule of that key; both stand in one list by word and priority.
    marks = usable.select(F.col("value").alias("word"), "priority", F.lit(None).cast(usable.schema["priority"].dataType).alias("key_at")).union(
        usable.select("key", "priority", "priority")
    )
    later = Window.partitionBy("word").orderBy("priority").rangeBetween(1, Window.unboundedFollowing)
    met = marks.withColumn("next", F.min("key_at").over(later)).where("key_at is null").select("priority", "next")
    links = materialize(usable.join(met, "priority"))
    while links.where("next is not null").limit(1).count():
        onward = links.select(F.col("priority").alias("next"), F.col("value").alias("onward"), F.col("next").alias("after"))
        links = materialize(links.join(onward, "next", "left").select("priority", "key", F.coalesce("onward", "value").alias("value"), F.col("after").alias("next")))
    first = links.groupBy("key").agg(F.min_by("value", "priority").alias("value"))
    return first.where("key != value").select(F.col("key").alias("word"), "value")


def _put_back(pieces: Column, hits: Column, put) -> Column:
    """``pieces`` with runs replaced: ``hits``, in order and apart, say where (place), how many (n) and what was found (value).

    What lies between two hits is copied as one slice, so every piece is touched once.
    """

    def rebuild(pair: Column) -> Column:
        pieces, found = pair["pieces"], pair["hits"]
        after = F.concat(F.array(F.lit(0)), F.transform(found, lambda hit: hit["place"] + hit["n"]))
        parts = F.zip_with(found, F.slice(after, 1, F.size(found)), lambda hit, last: F.concat(
            F.slice(pieces, last + 1, hit["place"] - last), F.array(put(F.get(pieces, hit["place"]), hit["value"]))
        ))
        end = F.element_at(after, -1)
        return F.concat(F.flatten(parts), F.slice(pieces, end + 1, F.greatest(F.size(pieces) - end, F.lit(0))))

    return F.when(hits.isNull(), pieces).otherwise(once(F.struct(pieces.alias("pieces"), hits.alias("hits")), rebuild))


def replace_words(texts: DataFrame, pieces_col: str, table: DataFrame, word=lambda piece: piece, put=lambda piece, value: value, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``texts`` with ``pieces_col`` (array of strings) changed where ``table`` (word, value) has a piece.

    ``word`` gives the word that a piece is looked up by, null for none, and ``put`` the new piece from the old one
    and the value found. Adds ``replaced``, how many pieces were looked up with success.
    """
    row, hits = "__row", "__hits"
    numbered = materialize(texts.withColumn(row, F.monotonically_increasing_id()))
    looked_up = numbered.select(row, F.posexplode(F.transform(pieces_col, word)).alias("place", "word")).where("word is not null")
    found = look_up(looked_up, table, broadcast_rows).groupBy(row).agg(F.sort_array(F.collect_list(F.struct("place", F.lit(1).alias("n"), "value"))).alias(hits))
    changed = numbered.join(found, row, "left").withColumn(pieces_col, _put_back(F.col(pieces_col), F.col(hits), put))
    return changed.withColumn("replaced", F.coalesce(F.size(hits), F.lit(0))).drop(row, hits)


def segment_words(texts: DataFrame, input_col: str, output_col: str, lexicon: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """:func:`reviewlens.functions.rewrite.segment_words` for lexicon tables (column ``entry``) of any size.

    Runs of syllables, of the lengths that entries have, are looked up; from the left, the
    longest entry at a place wins and the search goes on behind it.
    """
    row, pieces, hits = "__row", "__pieces", "__hits"
    entries = lexicon.select(normalize_ws(F.col("entry")).alias("word")).where("instr(word, ' ') > 0").distinct()
    lengths = sorted(r[0] for r in entries.select(F.size(F.split("word", " "))).distinct().collect())
    numbered = materialize(texts.withColumn(pieces, tokens(F.col(input_col))).withColumn(row, F.monotonically_increasing_id()))
    none = F.array().cast("array<struct<place:int,n:int,word:string>>")

    def of_length(n: int) -> Column:
        firsts = F.when(F.size(pieces) >= n, F.sequence(F.lit(0), F.size(pieces) - n))
        runs = F.transform(firsts, lambda i: F.struct(i.alias("place"), F.lit(n).alias("n"), F.array_join(F.slice(pieces, i + 1, n), " ").alias("word")))
        return F.coalesce(runs, none)

    runs = numbered.select(row, F.explode(F.concat(none, *map(of_length, lengths))).alias("run")).select(row, "run.*")
    longest = look_up(runs, entries, broadcast_rows).groupBy(row, "place").agg(F.max(F.struct("n", F.replace("word", F.lit(" "), F.lit("_")).alias("value"))).alias("m"))
    found = longest.groupBy(row).agg(F.sort_array(F.collect_list(F.struct("place", "m.n", "m.value"))).alias(hits))

    def take(state: Column, hit: Column) -> Column:
        taken = F.struct((hit["place"] + hit["n"]).alias("free"), F.concat(state["hits"], F.array(hit)).alias("hits"))
        return F.when(hit["place"] >= state["free"], taken).otherwise(state)

    start = F.struct(F.lit(0).alias("free"), F.array().cast("array<struct<place:int,n:int,value:string>>").alias("hits"))
    apart = found.withColumn(hits, F.aggregate(hits, start, take, lambda state: state["hits"]))
    joined = numbered.join(apart, row, "left")
    return joined.withColumn(output_col, F.array_join(_put_back(F.col(pieces), F.col(hits), lambda _, value: value), " ")).drop(row, pieces, hits)


def expand_abbreviations(texts: DataFrame, input_col: str, output_col: str, rules: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """:func:`reviewlens.functions.rewrite.expand_abbreviations` for rule tables (priority, key, value) of any size.

    Streams call it on each micro-batch, inside ``foreachBatch``.
    """
    pieces = "__pieces"
    split = texts.withColumn(pieces, tokens(F.col(input_col)))
    done = replace_words(split, pieces, resolve_rules(rules), broadcast_rows=broadcast_rows)
    return done.withColumn(output_col, F.when(F.col(input_col).isNotNull(), squeeze_spaces(F.array_join(pieces, " ")))).drop(pieces, "replaced")


def locate_terms(texts: DataFrame, text_col: str, terms: DataFrame, width: int) -> DataFrame:
    """Where ``terms`` (column ``abb``) stand in the first ``width`` characters of each text, between spaces or text ends.

    Other columns of ``texts`` stay; abb, start_index and end_index (exclusive, in characters) are
    added. Occurrences may overlap. A text is cut at single spaces; terms of k + 1 such words
    are looked up among its runs of k + 1 words, so the cost grows with the lengths that
    terms have, not with their number. Null or empty terms and repeats of a term count for nothing.
    """
    terms = terms.where("abb != ''").where(F.length("abb") <= width).select(F.col("abb").alias("word")).distinct()
    # At most ``width`` different lengths fit in a text.
    lengths = sorted(r[0] for r in terms.select(F.size(F.split("word", " ", -1))).distinct().collect())
    keep = [c for c in texts.columns if c != text_col]

    def runs(words: Column, ends: Column) -> Column:
        def of_length(n: int) -> Column:
            firsts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - (n - 1)))
            word = (lambda i: F.element_at(words, i)) if n == 1 else (lambda i: F.array_join(F.slice(words, i, n), " "))
            start = lambda i: F.element_at(ends, i) - F.length(F.element_at(words, i)) - 1
            return F.coalesce(F.transform(firsts, lambda i: F.struct(start(i).alias("start_index"), word(i).alias("word"))), F.array())

        return F.concat(*map(of_length, lengths)) if lengths else F.array().cast("array<struct<start_index:int,word:string>>")

    words = texts.select(*keep, F.split(F.substring(text_col, 1, width), " ", -1).alias("__words"))
    ends = running_totals(F.transform("__words", lambda w: F.length(w) + 1), width + 1)
    found = words.withColumn("__ends", ends).select(*keep, F.explode(runs(F.col("__words"), F.col("__ends"))).alias("__run")).select(*keep, "__run.*")
    return look_up(found, terms).select(*keep, F.col("word").alias("abb"), F.col("start_index").cast("int"), (F.col("start_index") + F.length("word")).cast("int").alias("end_index"))
