"""Removing lines that repeat an earlier line, exactly or within two edits.

Two edits are allowed between lines of 24 or more characters and one edit from 12 characters on; the shorter line counts.
Lines of fewer than 12 characters are only removed if equal: one edit can turn a short phrase into another.

Equal lines meet by their hash. For the others, a line that allows two edits is cut into three segments. Two edits cannot
touch all three: the first or the last segment stands unchanged at its end of the line, or the middle one is shifted by no
more than one character. A line that allows one edit has two segments. Segments are indexed by content, and each line looks
for them at these few places. Lines are cut alike if their lengths lie in the same band; one just above the edge of a band is
also cut as the lines below it are. Texts of lines that share no segment are not stored, and few are moved. Lines that meet
are compared by a small signature in the join, and what passes is verified with a banded edit distance.

A line only needs one earlier line to go. So each is first compared with the earliest line under each of its keys, which
settles most lines of a large group of near copies; only the others are compared with every line they meet.
Everything is joins and aggregates of Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import pair_bits
from ordermill.session import respread, stored

EDITS = 2
# Lines may differ by one edit for every so many characters of the shorter one, up to the given number of edits.
CHARS_PER_EDIT = 12
# Most rows of 64 bits in the filter before a join. It is sent to every executor, so its size is bounded.
FILTER_ROWS = 1 << 19


def allowed_edits(length: Column, edits: int = EDITS) -> Column:
    """How many edits may lie between a line of ``length`` characters and one that is as long or longer."""
    return F.least(F.lit(edits), F.floor(length / CHARS_PER_EDIT).cast("int"))


def _band(length: Column) -> Column:
    """The least length of the band that ``length`` is in. Wide bands have fewer edges, narrow ones waste less of a line."""
    return length - length % F.when(length < 96, 6).otherwise(24)


def _places(edits: int, probing: bool) -> list[Column]:
    """Where a line is cut if ``edits`` are allowed: (``below``, ``edits``, ``segment``, ``shift``) of each key.

    Segments are numbered from the nearer end of the line, from 0 at its start and down from -1 at its end. Some unchanged
    segment has no more edits before it, and none more after it, than there are segments on that side, so it is shifted by
    no more than that. ``below`` is set for keys in the next lower band.
    """
    places = []
    for i in range(edits + 1):
        most = min(i, edits - i) if probing else 0
        segment = i if i <= edits - i else i - edits - 1
        places += [F.struct(F.lit(below).alias("below"), F.lit(edits).alias("edits"), F.lit(segment).alias("segment"),
                            F.lit(shift).alias("shift")) for below in (False, True) for shift in range(-most, most + 1)]
    return places


def line_keys(lines: DataFrame, edits: int = EDITS, probing: bool = False) -> DataFrame:
    """``lines`` (with ``line, length``) once for each ``key`` under which a line stands in the index, or looks into it.

    ``edits`` may be 6 at most, the width of the narrowest band. A key is made by one small expression over exploded places;
    an array of all keys in one expression grows too large for the JVM to compile.
    """
    places = [place for allowed in range(1, edits + 1) for place in _places(allowed, probing)]
    band = _band(F.col("length") - F.when(F.col("below"), edits).otherwise(0))
    size = F.floor(band / (F.col("edits") + 1)).cast("int")
    start = F.when(F.col("segment") < 0, F.col("length")).otherwise(0) + F.col("segment") * size + F.col("shift")
    return (lines.select("*", F.inline(F.array(*places)))
            .where((F.col("edits") == allowed_edits(band, edits)) & (~F.col("below") | (band < _band(F.col("length")))))
            .withColumn("key", F.xxhash64(band, "segment", F.substring("line", start + 1, size)))
            .drop("edits", "segment", "shift"))


def _found_in(rows: DataFrame, column: str, hashes: DataFrame) -> DataFrame:
    """``rows`` whose ``column``, a hash, is in the same column of ``hashes``.

    A filter of one bit for each hash first leaves out most other rows, so the join need not move them.
    """
    place = F.pmod(column, F.lit(FILTER_ROWS))
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, 32) & 63 as int))")
    bits = hashes.groupBy(place.alias("place_")).agg(F.bit_or(bit).alias("bits_"))
    likely = rows.join(F.broadcast(bits), (place == F.col("place_")) & (F.col("bits_").bitwiseAND(bit) != 0), "left_semi")
    return likely.join(hashes, column, "left_semi")


def meeting_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """``id`` of every line that shares a key with a different one; ``lines`` has ``id, line, length``."""
    keys = line_keys(lines, edits, True).select("id", "key")
    ends = keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"))
    shared = stored(ends.where("least < most").select("key"), "shared_keys")
    return stored(_found_in(keys, "key", shared).select("id").distinct(), "meeting_lines")


def _probes(lines: DataFrame, edits: int) -> DataFrame:
    """``lines`` once for each ``key`` with the length of the lines they look for.

    Two lines of different bands meet in the lower one only.
    """
    length, band = F.col("length"), _band(F.col("length"))
    sizes = F.when(F.col("below"), F.sequence(length - edits, band - 1)).otherwise(
        F.sequence(F.greatest(length - edits, band), length + edits))
    return (line_keys(lines, edits, True)
            .select("key", F.explode(sizes).alias("size"), "id", "length", "bits", "first")
            .withColumn("key", F.xxhash64("key", "size")).drop("size"))


def _close(pairs: DataFrame, edits: int) -> DataFrame:
    """(id, other) of pairs whose ``other`` line stands earlier and may be within reach, by :func:`pair_bits`.

    One edit changes at most four pairs of characters, so no true match is lost.
    """
    allowed = allowed_edits(F.least("length", "other.length"), edits)
    return (pairs.where(F.bit_count(F.col("bits").bitwiseXOR(F.col("other.bits"))) <= 4 * allowed)
            .where((F.col("other.id") != F.col("id")) & (F.col("other.first") < F.col("first")))
            .select("id", F.col("other.id").alias("other")))


def _verified(pairs: DataFrame, near: DataFrame, edits: int) -> DataFrame:
    """Ids of the lines in ``pairs`` that are truly within reach of an earlier one."""
    pairs = stored(pairs.distinct(), "met")
    texts = near.select("id", "line")
    distance = F.levenshtein("line", "other_line", edits)
    return (pairs.join(texts, "id").join(texts.toDF("other", "other_line"), "other")
            .where(distance.between(0, allowed_edits(F.least(F.length("line"), F.length("other_line")), edits)))
            .select("id").distinct())


def lines_near_earlier_ones(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """``id`` of every line within ``edits`` edits of an earlier one, fewer if the shorter of the two allows fewer.

    ``lines`` has ``id, line, first``; ``first`` says where it stands. Of a line given several times, the least counts. See
    :func:`allowed_edits`.
    """
    sized = lines.select("id", "line", "first", F.length("line").alias("length")).where(F.col("length") >= CHARS_PER_EDIT)
    near = (_found_in(sized, "id", meeting_lines(sized, edits)).groupBy("id", "length")
            .agg(F.min("first").alias("first"), F.any_value("line").alias("line")))
    near = stored(near.withColumn("bits", pair_bits("line")), "near_lines")
    other = F.struct("first", "id", "length", "bits").alias("other")

    index = line_keys(near, edits).select(F.xxhash64("key", "length").alias("key"), other)
    earliest = respread(index.groupBy("key").agg(F.min("other").alias("other")))
    met = _close(_probes(near, edits).join(earliest, "key"), edits)
    settled = stored(_verified(met, near, edits), "settled_lines")
    open_ = stored(near.join(settled, "id", "left_anti"), "open_lines")
    return settled.union(_verified(_close(_probes(open_, edits).join(index, "key"), edits), near, edits))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``row_key`` and ``gone``: numbers (from 0) of its lines that repeat an earlier line.

    A line goes if an equal line, or one within the allowed edits, stands earlier in order of doc_id (NULL last) and line
    number. Lines are judged on the input: an earlier line counts whether or not it goes itself. Blank lines are never
    removed.
    """
    lines = (docs.select("doc_id", _row_key().alias("row_key"), F.posexplode(F.split("text", "\n")).alias("number", "line"))
             .where(F.trim("line") != "").withColumn("id", F.xxhash64("line")))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "number")
    near = stored(lines_near_earlier_ones(lines.select("id", "line", place.alias("first")), edits), "near_copies")
    places = stored(lines.select("id", place.alias("place")), "line_places")
    firsts = places.groupBy("id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    # Of these lines nothing stays; of others that stand more than once, the first.
    partly = firsts.where("n > 1").join(near, "id", "left_anti").select("id", "first")
    known = respread(partly.union(near.select("id", F.lit(None).cast(partly.schema["first"].dataType))))
    return (places.join(known, "id").where(F.col("first").isNull() | (F.col("place") != F.col("first"))).select("place.*")
            .groupBy("row_key").agg(F.collect_set("number").alias("gone")))


def without_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``doc_id, n_lines, n_removed`` and the ``text`` that is left, for every row of ``docs``.

    A NULL text stays NULL with no lines. Rows repeated with id and text share one result. Other columns are not read.
    """
    gone = stored(repeated_lines(docs, edits), "repeated_lines")
    rows = docs.select("doc_id", F.split("text", "\n").alias("lines"), _row_key().alias("row_key")).join(gone, "row_key", "left")
    left = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line, i: ~F.array_contains("gone", i)))
    return rows.select("doc_id", F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
                       F.coalesce(F.array_size("gone"), F.lit(0)).alias("n_removed"), F.array_join(left, "\n").alias("text"))
