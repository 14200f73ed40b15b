"""Find lines that repeat an earlier line of the corpus, exactly or but for one character.

Near copies are found by deletion neighbourhoods: two lines differ by one replaced
character if deleting the same place leaves them equal, and by one added character
if deleting a place of the longer leaves the shorter. Every line's variants become
hashed keys, equal keys meet, and the edit distance is verified.

A line has as many variants as characters, so only lines that can have a near copy
get any. One edit leaves either the beginning or the end of a line the same, so lines
are first compared by two keys, and few are left. Of these, one edit leaves all but one
quarter the same: lines without a quarter are compared next, and variants then only
cover the quarter that differs.

Within a key only the earliest line matters, and it comes from an aggregation that
combines before the shuffle: no pairs within groups of copies are ever listed. No
Python runs on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.sources.workspace import fresh_dir, written_alone

#: Shorter lines are often unrelated though one character apart (page numbers, single words): only exact repeats count.
MIN_CHARACTERS = 20
HAS_WORD = r"[^\s]"
#: Kinds of variants: without a replaced character, the longer line without its added one, the whole shorter line.
REPLACED, LONGER, SHORTER = 0, 1, 2
#: Parts into which a line is cut.
PARTS = 4
#: Beginnings and ends that are compared are a multiple of this long, so that most lines have one of each.
END_STEP = 4


def _end_keys(line: Column, size: Column) -> Column:
    """Keys of the line's beginning and end, each at most half of the shorter line of a pair."""
    def keys(shorter: Column) -> list[Column]:
        length = F.floor(shorter / (2 * END_STEP)).cast("int") * END_STEP
        return [F.xxhash64(F.lit("beginning"), length, F.left(line, length)), F.xxhash64(F.lit("end"), length, F.right(line, length))]

    return F.when(size % (2 * END_STEP) == 0, F.array(*keys(size), *keys(size - 1))).otherwise(F.array(*keys(size)))


def _cut(shorter: Column, part: int | Column) -> Column:
    """Where a part of a line begins, ``shorter`` being the length of the shorter line of a pair."""
    return F.floor(shorter * part / PARTS).cast("int")


def _rest_keys(line: Column, size: Column) -> Column:
    """Keys of the line without each of its parts: first as the shorter line of a pair, then as the longer."""
    return F.array(*(
        F.xxhash64(F.lit(part), shorter, F.left(line, _cut(shorter, part)), F.right(line, shorter - _cut(shorter, part + 1)))
        for shorter in (size, size - 1) for part in range(PARTS)
    ))


def _part(line: Column, at: Column) -> Column:
    """The part of the line that is missing from its rest key number ``at``."""
    size, longer, part = F.char_length(line), at >= PARTS, at % PARTS
    shorter = F.when(longer, size - 1).otherwise(size)
    start = _cut(shorter, part)
    return F.substring(line, start + 1, size - shorter + _cut(shorter, part + 1) - start)


def _variants(rest: str, part: str, length: str, longer: str) -> Column:
    """Keys of the deletion variants of a line's part, each with its kind.

    Takes names of stored columns: what a lambda refers to is worked out again for
    every place in the part.
    """
    without = lambda at: F.concat(F.left(F.col(part), at), F.substring(F.col(part), at + 2, F.col(length)))
    variant = lambda key, kind: F.struct(key.alias("key"), F.lit(kind).alias("kind"))
    places = F.filter(F.sequence(F.lit(0), F.col(length)), lambda at: at < F.col(length))
    replaced = F.transform(places, lambda at: variant(F.xxhash64(rest, at, without(at)), REPLACED))
    added = F.transform(places, lambda at: variant(F.xxhash64(F.col(rest), F.lit(-1), without(at)), LONGER))
    whole = F.array(variant(F.xxhash64(F.col(rest), F.lit(-1), F.col(part)), SHORTER))
    return F.when(F.col(longer), added).otherwise(F.concat(replaced, whole))


def _keys_of_several(keys: DataFrame) -> DataFrame:
    """The keys that different lines share."""
    return keys.groupBy("key").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a != b").select("key")


def find_repeated_lines(df: DataFrame, doc_id: str = "doc_id", text: str = "text", min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """List every line to remove, with the earlier line that it repeats.

    Lines are parts of a text between line feeds, numbered from 0; the earliest is the
    one with the smallest (doc_id, line number), a null id first. Exact repeats of every
    line with a word are listed, near copies if both lines have ``min_characters``
    characters or more. Returns (doc_id, line_no, first_doc_id, first_line_no, distance),
    distance being 0 or 1. Rows that share an id count as one document; null texts have
    no lines.
    """
    return written_alone(df.sparkSession, "repeated-lines", lambda: _repeated_lines(df, doc_id, text, min_characters))


def _repeated_lines(df: DataFrame, doc_id: str, text: str, min_characters: int) -> DataFrame:
    spark = df.sparkSession
    lines = (
        df.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.col(text), "\n")).alias("line_no", "line"))
        .where(F.col("line").rlike(HAS_WORD))
        .withColumns({"hash": F.xxhash64("line"), "size": F.char_length("line")})
    )
    place = F.struct("doc_id", "line_no")

    def written(frame: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    own_ends = F.when(F.col("size") >= min_characters, _end_keys(F.col("line"), F.col("size")))
    occurrences = written(lines.select("doc_id", "line_no", "hash", own_ends.alias("ends")), "lines")
    different = written(occurrences.groupBy("hash").agg(F.min(place).alias("place"), F.first("ends").alias("ends")), "different-lines")
    first = different.select("hash", "place")

    # Lines that begin or end like another line, and their text. These joins shuffle both
    # sides at any size. Texts are found by place, which spreads a line with many copies.
    ends = different.select("hash", "place", F.explode("ends").alias("key"))
    alike = written(ends.hint("merge").join(_keys_of_several(ends).hint("merge"), "key").select("hash", "place").distinct(), "alike-lines")
    at_place = alike.select(F.col("hash").alias("known"), "place").hint("shuffle_hash")
    same = (F.col("hash") == F.col("known")) & (F.col("line_no") == F.col("place.line_no")) & F.col("doc_id").eqNullSafe(F.col("place.doc_id"))
    texts = written(lines.join(at_place, same).select("hash", "place", "line", "size").dropDuplicates(["hash"]), "alike-texts")

    # Of these, lines that equal another line but for one part.
    rests = texts.select("hash", F.posexplode(_rest_keys(F.col("line"), F.col("size"))).alias("at", "rest"))
    wanted = rests.join(_keys_of_several(rests.withColumnRenamed("rest", "key")), F.col("rest") == F.col("key")).select("hash", "at", "rest")
    parts = written(
        texts.join(wanted, "hash").withColumn("part", _part(F.col("line"), F.col("at")))
        .select("hash", "place", "rest", "part", F.char_length("part").alias("length"), (F.col("at") >= PARTS).alias("longer")),
        "parts")

    # Variants that two different lines share; the earliest line on the other side is the one repeated.
    variants = parts.select("hash", "place", F.inline(_variants("rest", "part", "length", "longer")))
    line_at = F.struct("place", "hash")
    met = variants.groupBy("key").agg(
        F.min("hash").alias("a"), F.max("hash").alias("b"),
        *(F.min(F.when(F.col("kind") == kind, line_at)).alias(f"kind{kind}") for kind in (REPLACED, LONGER, SHORTER)),
    ).where("a != b").drop("a", "b")
    partner = F.when(F.col("kind") == REPLACED, F.col(f"kind{REPLACED}")).when(F.col("kind") == LONGER, F.col(f"kind{SHORTER}")).otherwise(F.col(f"kind{LONGER}"))
    earlier = (
        variants.join(met, "key").withColumn("partner", partner).where(F.col("partner.place") < F.col("place"))
        .groupBy("hash").agg(F.min("partner").alias("partner"))
    )
    other = texts.select(F.col("hash").alias("other"), F.col("line").alias("other_line"))
    verified = (
        earlier.join(texts.select("hash", "line"), "hash").join(other, F.col("partner.hash") == F.col("other"))
        .where(F.levenshtein("line", "other_line", 1) == 1)
        .select("hash", F.col("partner.place").alias("near"))
    )
    known = first.withColumnRenamed("place", "first").join(verified, "hash", "left")
    return (
        occurrences.select("doc_id", "line_no", "hash").join(known, "hash")
        .withColumn("repeats", F.coalesce("near", "first"))
        .where(F.col("near").isNotNull() | ~place.eqNullSafe(F.col("first")))
        .select(
            "doc_id", "line_no", F.col("repeats.doc_id").alias("first_doc_id"), F.col("repeats.line_no").alias("first_line_no"),
            F.col("near").isNotNull().cast("int").alias("distance"),
        )
    )


def remove_lines(df: DataFrame, repeated: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Take the listed lines out of the texts; other columns and texts without such lines stay as they are."""
    listed = repeated.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("line_no").alias("__lines"))
    rest = F.filter(F.split(F.col(text), "\n"), lambda line, at: ~F.array_contains("__lines", at))
    return (
        df.join(listed, F.col(doc_id).eqNullSafe(F.col("__id")), "left")
        .withColumn(text, F.when(F.col("__lines").isNull(), F.col(text)).otherwise(F.array_join(rest, "\n")))
        .drop("__id", "__lines")
    )
