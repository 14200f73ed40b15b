"""The corpus operators applied to whole tables of a data folder.

Each query takes (spark, root), where ``root`` holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet``, ``labels.parquet`` and ``embeddings.parquet``,
and returns one row per document or page, or one for each component of an embedding. Two
jobs take the rows themselves: the manifest check and the conversations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.llm import (
    byte_bpe, chat_format, decontamination, embedding_whitening, html_extraction, jaccard_join, language_id,
    license_scan, line_dedup, lm_scoring, merkle_manifest, quality_rules, token_counts,
)
from tabclass.sources.tables import read_table
from tabclass.sources.workspace import fresh_dir


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = language_id.held_out(F.col("doc_id"))
    languages, model = language_id.learn_languages(documents.where(~held_out))
    predicted = language_id.identify_language(documents.select("doc_id", "text"), languages, model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document: where plain phrases stand, and the labels of all notices."""
    scanned = license_scan.scan_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    short = F.filter("license_matches", lambda match: match["short"])
    place = F.transform("__short", lambda match: match["first"])
    return scanned.withColumn("__short", short).select(
        "doc_id",
        "n_words",
        F.size("__short").cast("long").alias("n_base"),
        F.array_min(place).alias("first_word"),
        F.array_max(place).alias("last_word"),
        license_scan.joined_labels(F.col("__short")).alias("base_labels"),
        license_scan.joined_labels(F.col("license_matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("license_matches", lambda match: match["share"])), F.lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts and quality verdict of every document.

    The measurements of each document are written to the shared work folder, so the
    texts are read once for both the language references and the verdicts.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    path = fresh_dir(spark, "text-measurements")
    quality_rules.measure_texts(documents).drop("text").write.parquet(path)
    measured = spark.read.parquet(path)
    judged = quality_rules.judge_texts(measured, quality_rules.learn_references(measured))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("fits_language")).alias("kept"), "character_distance", "word_distance",
    )


def token_digests(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of every document: their number, and digests of the ids and of the decoded text."""
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(rank_file or byte_bpe.default_rank_file()))
    encoded = byte_bpe.encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), bpe).drop("text")
    decoded = byte_bpe.decode_tokens(encoded, bpe)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document inside passages of benchmark items, and which items those are."""
    found = decontamination.find_contamination(
        read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def unigram_token_counts(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Number of unigram tokens of every document."""
    scores = token_counts.scores_from_ranks(byte_bpe.read_ranks(rank_file or byte_bpe.default_rank_file()))
    return token_counts.count_tokens(read_table(spark, root, "documents").select("doc_id", "text"), scores).select("doc_id", "n_tokens")


def domain_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much every document reads like the documents labelled as good, against the whole corpus.

    Good documents are found by a join of ids; ids labelled more than once count as
    good if any of their labels says so.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    good = read_table(spark, root, "labels").where("quality = 1").select("doc_id").distinct().withColumn("good", F.lit(True))
    return lm_scoring.score_texts(documents.join(good, "doc_id", "left"), F.col("good"), ["doc_id"])


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, without menus, notices, adverts, forms and comments."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return html_extraction.extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of a document that repeats an earlier line of the corpus, up to one edited character."""
    return line_dedup.find_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.group_similar(read_table(spark, root, "documents").select("doc_id", "text"))


def manifest_check(documents: DataFrame) -> DataFrame:
    """Check received texts against a manifest of the documents.

    ``documents`` has, beside its own columns, ``received_text``: each text as it came
    from somewhere else. A row is ``verified`` if the root recomputed from what was
    received, with the proof of the original, is the manifest's root.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    digests = documents.select(
        "doc_id", "lang",
        merkle_manifest.record_digest([F.col(name) for name in [*fields, "text"]]).alias("leaf"),
        merkle_manifest.record_digest([F.col(name) for name in [*fields, "received_text"]]).alias("received"))
    proven = merkle_manifest.attach_proofs(digests, "leaf", "lang", ["doc_id"])
    folded = proven.withColumn("folded_root", merkle_manifest.fold(F.col("received"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, each turn a reply to the turn before, and digest what is read back from the output.

    Rows of one conversation with the same turn all stay; a row without a turn comes first.
    """
    turn = F.coalesce("turn", F.lit(-(2**63)))
    messages = conversations.select("conv_id", turn.alias("turn"), "role", "text")
    before = F.lag("turn").over(Window.partitionBy("conv_id").orderBy("turn"))
    links = messages.select("conv_id", "turn").distinct().withColumn("reply_to", before)
    paths = chat_format.best_paths(links, "conv_id", "turn", "reply_to", F.lit(0.0))
    formatted = chat_format.format_paths(messages, paths, "conv_id", "turn")
    read = chat_format.read_conversations(formatted)
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("conversation").cast("long").alias("formatted_chars"))


#: Embeddings are whitened as whole numbers of 64ths, shifted to be positive.
EMBEDDING_GRID = embedding_whitening.Grid(64.0, 1_000_000)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    embeddings = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    whitening = embedding_whitening.fit_whitening(embeddings, grid=EMBEDDING_GRID)
    if whitening is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    error = embedding_whitening.identity_error(embeddings, whitening)
    # Only an outer explode leaves the vectors to be projected once: a filter on the result is not moved below it.
    components = F.posexplode_outer("whitened").alias("at", "whitened")
    scores = embedding_whitening.whiten(embeddings, whitening).select("vec_id", "deviation", components).where("at IS NOT NULL")
    share = F.array(*[F.lit(value) for value in whitening.explained])
    return scores.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(whitening.n).cast("bigint").alias("n"), "deviation", "whitened",
        share[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
