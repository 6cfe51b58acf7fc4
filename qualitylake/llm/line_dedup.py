"""Removing repeated lines, also those changed by one word.

Two lines within one word's edit (a word replaced, added or left out) are equal
once the right word is left out.  So each line gives a hashed key for every way
of leaving out one word, and for every gap where the other line may have one
more; lines that share a key are compared word by word, and the earliest stays.
Only lines that share their first or last half with another one, as all lines
within one edit do, need those keys.  All of it is DataFrame code.

"Earliest" is by document id, then place in the text.  Words are parted by
white space; in scripts written without spaces, such as Chinese or Thai, each
character counts as a word.  Lines of fewer than five words go only if an
earlier line has the same words; blank lines always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitylake.llm.storage import stored
from qualitylake.llm.url_filter import block_of, mask_of, may_hold, bloom_filter

LEAST_WORDS = 5
SPACES = r"[\x20\x09-\x0D]+"
#: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han characters.
UNSPACED = (r"[\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF"
            r"\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]")


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(id, place, raw): the lines of every text."""
    return docs.select(F.col(doc_id).alias("id"), F.posexplode(F.split(F.col(text), "\n")).alias("place", "raw"))


def _evenly_spaced(line: str) -> Column:
    """The line with one space between words and none around them; few lines
    need the regular expressions."""
    odd = F.startswith(F.col(line), F.lit(" ")) | F.endswith(F.col(line), F.lit(" "))
    for space in ("  ", "\t", "\r", "\x0b", "\x0c"):
        odd |= F.contains(F.col(line), F.lit(space))
    # An unspaced character has three bytes at least.
    unspaced = (F.octet_length(line) - F.char_length(line) >= 2) & F.rlike(F.col(line), F.lit(UNSPACED))
    parted = F.regexp_replace(F.regexp_replace(line, UNSPACED, " $0 "), SPACES, " ")
    return (F.when(unspaced, F.btrim(parted)).when(odd, F.btrim(F.regexp_replace(line, SPACES, " ")))
            .otherwise(F.col(line)))


def _halves(line: str, words: str) -> Column:
    """Keys of the first and last half of an evenly spaced line, by its number
    of words and by one word less."""
    keys = []
    for less in (0, 1):
        half = F.floor((F.col(words) - less) / 2).cast("int")
        for side, count in (("first", half), ("last", -half)):
            keys.append(F.xxhash64(F.call_function("substring_index", F.col(line), F.lit(" "), count), F.lit(side)))
    return F.array_distinct(F.array(*keys))


def _running(hashes: str) -> Column:
    """What the hashes up to each place make together, by spans that double."""
    bits = F.sequence(F.lit(0), F.ceil(F.log2(F.size(hashes))).cast("int"))
    return F.aggregate(bits, F.col(hashes), lambda sums, bit: F.transform(sums, lambda x, i: x.bitwiseXOR(
        F.coalesce(F.get(sums, i - F.call_function("shiftleft", F.lit(1), bit)), F.lit(0).cast("long")))))


def _with_sums(lines: DataFrame) -> DataFrame:
    """`total` is what all words of a line make together, each with its place;
    `without` is that for the line without each of its words, where those after
    it move up by one."""
    moves = F.transform("words", lambda w, i: F.xxhash64(w, i).bitwiseXOR(F.xxhash64(w, i - 1)))
    total = F.aggregate("placed", F.lit(0).cast("long"), lambda a, w: a.bitwiseXOR(w))
    all_moved = F.col("total").bitwiseXOR(F.element_at("moved", -1))
    without = F.zip_with("placed", "moved", lambda w, m: F.col("all_moved").bitwiseXOR(w).bitwiseXOR(m))
    return (lines.withColumns({"placed": F.transform("words", lambda w, i: F.xxhash64(w, i)), "moves": moves})
            .withColumns({"total": total, "moved": _running("moves")}).withColumn("all_moved", all_moved)
            .withColumn("without", without).drop("placed", "moves", "moved", "all_moved"))


def _neighbourhood() -> Column:
    """Keys of the line without each of its words, and of each of its gaps.
    All lines of a key have the same words in the same order around that place,
    so any two of them are within one edit."""
    n = F.size("without")
    without = F.transform("without", lambda x, i: F.xxhash64(x, i, n - 1))
    return F.concat(without, F.transform(F.sequence(F.lit(0), n), lambda i: F.xxhash64("total", i, n)))


def _within_one_edit(a: str, b: str) -> Column:
    """Whether equal words at the start and the end leave one word at most."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))

    def equal_start(x: Column, y: Column) -> Column:
        same = F.zip_with(F.slice(x, F.lit(1), shorter), F.slice(y, F.lit(1), shorter), lambda p, q: p == q)
        differs = F.array_position(same, F.lit(False))
        return F.when(differs == 0, shorter).otherwise(differs - 1)

    same = equal_start(F.col(a), F.col(b)) + equal_start(F.reverse(a), F.reverse(b))
    return (longer - shorter <= 1) & (same >= longer - 1)


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, place) of every line that an earlier one repeats, up to one word;
    places count from 0.  Null texts have no lines."""
    # A line stands as 128 bits of its words, and with the keys of its halves.
    line = F.struct(F.xxhash64("even").alias("a"), F.xxhash64("even", F.lit("b")).alias("b"))
    n_words = F.octet_length("even") - F.octet_length(F.replace("even", F.lit(" "), F.lit(""))) + 1
    lines = (_lines(docs, doc_id, text).withColumn("even", _evenly_spaced("raw")).withColumn("n_words", n_words)
             .select("id", "place", F.when(F.col("even") != "", line).alias("line"),
                     F.when(F.col("n_words") >= LEAST_WORDS, _halves("even", "n_words")).alias("halves")))
    # blank lines go once stored: a filter before would be worked out on its own, from the text
    lines = stored(lines, "lines").where("line is not null")
    distinct = stored(lines.groupBy("line").agg(F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("copies"),
                                                F.first("halves").alias("halves")), "distinct-lines")
    halves = distinct.select("line", F.explode("halves").alias("half"))
    common = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    near = stored(halves.join(common, "half", "left_semi").select("line").distinct()
                  .join(distinct.select("line", "first"), "line")
                  .select("line", "first", F.xxhash64("first.id", "first.place").alias("key")), "half-equal")

    # Only those lines' words are needed: a small filter spares most others the join.
    own = (_lines(docs, doc_id, text).withColumn("key", F.xxhash64("id", "place"))
           .withColumns({"at": block_of("key"), "mask": mask_of("key")})
           .join(F.broadcast(bloom_filter(near, "key")), F.col("at") == F.col("block")).where(may_hold()))
    hashes = F.transform(F.split(_evenly_spaced("raw"), " "), lambda w: F.xxhash64(w)).alias("words")
    found = (own.select("id", "place", "key", "raw").join(near, "key")
             .where((F.col("id") == F.col("first.id")) & (F.col("place") == F.col("first.place")))
             .select("line", "first", hashes).dropDuplicates(["line"]))
    words = stored(_with_sums(found), "line-words")
    keys = words.select("line", "first", F.explode(_neighbourhood()).alias("key"))
    earliest = (keys.groupBy("key").agg(F.min(F.struct("first", "line")).alias("e"), F.count("*").alias("n"))
                .where("n > 1").select("key", F.col("e.line").alias("earlier")))
    pairs = keys.join(earliest, "key").where("line != earlier").select("line", "earlier").distinct()
    before = words.select(F.col("line").alias("earlier"), F.col("words").alias("earlier_words"))
    edited = (pairs.join(words.select("line", "words"), "line").join(before, "earlier")
              .where(_within_one_edit("words", "earlier_words")).select("line").distinct())

    again = (distinct.where("copies > 1").select("line", "first", F.lit(False).alias("edited"))
             .unionByName(distinct.join(edited, "line", "left_semi").select("line", "first", F.lit(True).alias("edited"))))
    judged = stored(again.groupBy("line").agg(F.first("first").alias("first"), F.max("edited").alias("edited")), "judged")
    return (lines.select("id", "place", "line").join(judged, "line")
            .where(F.col("edited") | (F.col("id") != F.col("first.id")) | (F.col("place") != F.col("first.place")))
            .select("id", "place"))


def removed_places(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document that loses lines: id and the places of those lines."""
    return repeated_lines(docs, doc_id, text).groupBy("id").agg(F.array_sort(F.collect_set("place")).alias("removed"))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with each text reduced to the lines that stay; all columns and rows
    remain, and texts without repeated lines are as they were.  Rows with one id,
    or none, are documents of their own unless their texts are equal too."""
    own = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))
    removed = removed_places(docs.select(own.alias("__own"), text), "__own", text).select(
        F.col("id").alias("__id"), F.col("removed").alias("__removed"))
    left = F.filter(F.split(F.col(text), "\n"), lambda line, i: ~F.array_contains("__removed", i))
    joined = docs.join(removed, own == F.col("__id"), "left")
    cleaned = F.when(F.col("__removed").isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))
    return joined.withColumn(text, cleaned).select(*docs.columns)
