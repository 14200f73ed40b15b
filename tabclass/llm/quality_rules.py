"""Judge texts by how far their characters and common words diverge from their language.

Each language has a reference: the shares of character classes and of common words
over all its labelled texts. A text is compared with every reference by the
Jensen-Shannon distance (0: equal, 1: nothing in common) and judged by the nearest.
Very short texts have histograms too noisy to judge and are guarded by a minimum
length.

Every text is measured once by expressions over its row; references and verdicts
come from the small table of measurements. No Python runs on executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 20
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.28
MAX_LANGUAGES = 256

WORD_BREAK = r"[\x20\x09-\x0D]+"
#: Words common in running text, by language code.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch",
    "en": "the of and to a in is that for it was on are as with be by this from at",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec",
}
#: Characters of the punctuation class and of the symbol class.
PUNCTUATION, SYMBOLS = r"[.,;:'\"()\-]+", r"[#*$%&|<>]+"


def measure_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that rules and histograms need, over the whole of each text.

    - ``n_words``, ``word_chars``: words between ASCII white space, and their characters
    - ``n_symbols``: characters among ``#*$%&|<>``
    - ``n_dup_lines``: lines with a word that equal an earlier line of the text
    - ``n_repeat_words``: words inside any run of three words found twice or more
    - ``characters``: counts of lower-case and other letters, upper-case letters,
      digits, punctuation, symbols, white space, anything else
    - ``common``: counts of words common in each of ``COMMON_WORDS``, then of others

    A null text counts as empty. Columns of these names are replaced, others stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words, runs, rare, lines = F.col("__words"), F.col("__runs"), F.col("__rare"), F.col("__lines")
    # Runs sorted by hash stand beside their copies, so one that equals a neighbour is repeated.
    # The last two have no three words; their own place makes them unlike any other.
    run_of = lambda word, at: F.struct(
        F.when(at < F.size(words) - 2, F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2))).alias("run"), at.alias("at"))
    repeated = F.filter(
        F.transform(runs, lambda run, at: F.when((F.get(runs, at - 1)["run"] == run["run"]) | (F.get(runs, at + 1)["run"] == run["run"]), run["at"])),
        lambda at: at.isNotNull(),
    )
    covered = F.aggregate(
        F.sort_array(repeated),
        F.struct(F.lit(0).alias("sum"), F.lit(-3).alias("last")),
        lambda seen, at: F.struct((seen["sum"] + F.least(F.lit(3), at - seen["last"])).alias("sum"), at.alias("last")),
        lambda seen: seen["sum"].cast("long"),
    )
    without = lambda pattern: F.length(rare) - F.length(F.regexp_replace(rare, pattern, ""))
    upper, digits, stops, symbols = (without(p) for p in (r"\p{Lu}+", r"\p{Nd}+", PUNCTUATION, SYMBOLS))
    lists = [words_.split() for words_ in COMMON_WORDS.values()]
    everyday = sorted({word for own in lists for word in own})
    return (
        df.withColumn("__words", F.array_remove(F.split(whole, WORD_BREAK), ""))
        .withColumn("__rare", F.regexp_replace(whole, r"[\p{Ll}\s]+", ""))
        .withColumn("__lines", F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("__runs", F.sort_array(F.transform(words, run_of)))
        .withColumn("__common", F.filter(words, is_among(everyday)))
        .withColumns({
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": symbols.cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_repeat_words": covered,
            "__counts": F.array(upper, digits, stops, symbols, F.length(rare), F.length(whole)),
            "common": F.concat(
                F.array(*(F.size(F.filter("__common", is_among(own))) for own in lists)),
                F.array(F.size(words) - F.size("__common"))).cast("array<double>"),
        })
        .withColumn("__spaces", F.col("__counts")[5] - F.col("word_chars"))
        .withColumn("characters", F.array(
            F.greatest(F.lit(0), F.col("word_chars") - F.col("__counts")[4]),
            *(F.col("__counts")[i] for i in range(4)),
            F.col("__spaces"),
            F.col("__counts")[4] - sum(F.col("__counts")[i] for i in range(4)),
        ).cast("array<double>"))
        .drop("__words", "__rare", "__lines", "__runs", "__common", "__counts", "__spaces")
    )


def is_among(listed: list[str]) -> Callable[[Column], Column]:
    """A condition for array elements: equal to one of the listed words."""
    return lambda word: word.isin(listed)


def _shares(counts: Column) -> Column:
    """Counts as shares of their sum; all zero where there is nothing."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(counts, lambda count: F.when(total > 0, count / total).otherwise(0.0))


def _distance(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, by base-2 logarithms."""
    part = lambda own, other: F.when(own > 0, own * F.log2(2 * own / (own + other))).otherwise(0.0)
    terms = F.zip_with(left, right, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def learn_references(measured: DataFrame, lang: str = "lang") -> Column:
    """Reference histograms of every language, as one array literal.

    Sums the measurements of all rows with a language; each language gives one row
    of a dozen numbers. At most 256 languages are supported.
    """
    sums = lambda name, size: F.array(*(F.sum(F.col(name)[i]) for i in range(size)))
    rows = (
        measured.where(F.col(lang).isNotNull() & (F.col("n_words") >= MIN_WORDS))
        .groupBy(lang).agg(sums("characters", 7).alias("characters"), sums("common", len(COMMON_WORDS) + 1).alias("common"))
        .orderBy(lang).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    literal = lambda values: F.array(*(F.lit(float(value) / (sum(values) or 1)) for value in values))
    return F.array(*(
        F.struct(literal(row["characters"]).alias("characters"), literal(row["common"]).alias("common")) for row in rows
    )).cast("array<struct<characters:array<double>,common:array<double>>>")


def judge_texts(measured: DataFrame, references: Column) -> DataFrame:
    """Add ``character_distance``, ``word_distance`` and ``fits_language``.

    Both distances are to the nearest reference. ``fits_language`` is false where
    either is above its limit. Texts of fewer than ``MIN_WORDS`` words and corpora
    without any labelled language are not judged: null distances, true.
    """
    nearest = F.array_min(F.transform(references, lambda reference: F.struct(
        (_distance(F.col("__characters"), reference["characters"]) + _distance(F.col("__common"), reference["common"])).alias("sum"),
        _distance(F.col("__characters"), reference["characters"]).alias("characters"),
        _distance(F.col("__common"), reference["common"]).alias("common"),
    )))
    return (
        measured.withColumns({"__characters": _shares(F.col("characters")), "__common": _shares(F.col("common"))})
        .withColumn("__nearest", F.when(F.col("n_words") >= MIN_WORDS, nearest))
        .withColumns({
            "character_distance": F.col("__nearest.characters"),
            "word_distance": F.col("__nearest.common"),
            "fits_language": F.coalesce(
                (F.col("__nearest.characters") <= MAX_CHARACTER_DISTANCE) & (F.col("__nearest.common") <= MAX_WORD_DISTANCE), F.lit(True)),
        })
        .drop("__characters", "__common", "__nearest")
    )
