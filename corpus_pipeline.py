"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, root), ``docs`` as read from a table or the stage before,
and returns the documents it keeps, with the columns of ``documents``; the last adds the
tokens. ``run`` writes every stage's result to the shared work folder and reads it back
for the next one, so a lost executor never sets the pipeline back by more than one stage.
A stage's own work tables go once its result is written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm import byte_bpe, decontamination, jaccard_join, language_id, line_dedup
from tabclass.sources.tables import read_table
from tabclass.sources.workspace import fresh_dir, passing_folders

HAS_WORD = r"[^\s]"
ROW_KEY = "row_key"


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a text or a letter in it. A missing label is filled in, unless no document has one to learn from."""
    languages, model = language_id.learn_languages(docs)
    predicted = language_id.identify_language(_apart(docs), languages, model).where(language_id.has_letter(F.col("text")))
    known = F.when(F.col("lang_pred") != language_id.UNDETERMINED, F.col("lang_pred"))
    return _together(predicted, docs, lang=F.coalesce("record.lang", known))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines out that repeat an earlier line of the corpus; documents left without words go."""
    rows = _with_row_key(spark, docs)
    repeated = line_dedup.find_repeated_lines(rows, ROW_KEY)
    return _with_words(line_dedup.remove_lines(rows, repeated, ROW_KEY), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id."""
    rows = _with_row_key(spark, docs)
    groups = jaccard_join.group_similar(rows, ROW_KEY)
    copies = groups.where(F.col(ROW_KEY) != F.col("component_id")).select(ROW_KEY)
    return _together(rows.join(copies, ROW_KEY, "left_anti"), docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; documents left without words go."""
    found = decontamination.find_contamination(_apart(docs), read_table(spark, root, "benchmark"))
    return _with_words(decontamination.cut_spans(found), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, replacing columns of these names; ``text`` becomes what the tokens decode to."""
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(byte_bpe.default_rank_file()))
    encoded = byte_bpe.recode_texts(_apart(docs), bpe).withColumn("text", F.col("decoded"))
    kept = docs.drop("token_ids", "n_tokens")
    return _together(encoded, kept, "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


def _apart(docs: DataFrame, *added: Column) -> DataFrame:
    """The texts, with all other columns in one named ``record``, out of the way of what operators add."""
    return docs.select("text", F.struct(*[name for name in docs.columns if name != "text"]).alias("record"), *added)


def _together(df: DataFrame, docs: DataFrame, *added: Column | str, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed, and any added ones."""
    columns = {name: F.col("record")[name] for name in docs.columns} | {"text": F.col("text")} | changed
    return df.select(*[columns[name].alias(name) for name in docs.columns], *added)


def _with_row_key(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Texts and records with a key that tells rows apart even if they share an id or have none.

    Keys sort by id, rows without one last. Rows are told apart by their place in the
    files they are read from; rows that come from no file are written to one first.
    """
    try:
        rows = _apart(docs, docs.metadataColumn("_metadata").alias("place"))
    except AnalysisException:
        path = fresh_dir(spark, "rows")
        docs.write.parquet(path)
        return _with_row_key(spark, spark.read.parquet(path))
    id, at = F.col("record.doc_id"), F.xxhash64("place.file_path", "place.row_index")
    key = F.struct(id.isNull().alias("no_id"), id.alias("doc_id"), at.alias("at"))
    return rows.withColumn(ROW_KEY, key).drop("place")


def _with_words(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents that still have a word, with their length brought up to date."""
    return _together(df.where(F.col("text").rlike(HAS_WORD)), docs, n_chars=F.char_length("text").cast("long"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near copies", keep_one_of_similar),
    ("benchmark decontamination", cut_benchmark_passages),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the documents of a data folder through all stages."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        with passing_folders(spark):
            stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
