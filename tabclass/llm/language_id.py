"""Predict the language of texts by how short each language's model can code them.

Every language has a variable-order byte context model (``byte_contexts``) with
statistics frozen after training. A text belongs to the language whose model
gives it the shortest code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.llm.byte_contexts import MAX_CLASSES, ContextModel, count_contexts
from tabclass.llm.text_batches import release_memory, text_chunks

UNDETERMINED = "und"


def learn_languages(df: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], ContextModel]:
    """Learn one context model per language from all labelled rows.

    Rows with a null text or language are not used. The driver receives only the
    summed counts of runs of four of 64 symbols, whose number does not grow with
    the corpus. At most 256 languages can be told apart.
    """
    labelled = df.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    found = labelled.select("lang").distinct().orderBy("lang").limit(MAX_CLASSES + 1).collect()
    languages = [row["lang"] for row in found]
    if len(languages) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} languages")
    index = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1 if languages else F.lit(None)
    counts = count_contexts(labelled, F.col("text"), index).toArrow()
    return languages, ContextModel(counts["code"].to_numpy(), counts["count"].to_numpy(), len(languages))


def identify_language(df: DataFrame, languages: list[str], model: ContextModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``; columns of these names are replaced.

    ``lang_pred`` is ``und`` with score 0 for a null text, a text without a letter,
    or if no language was learned. ``score`` is the share of the best language if
    each language's evidence is its probability per byte raised to 32, so that
    long texts do not all score 1. Equal code lengths go to the first language in
    alphabetical order.
    """
    shared = df.sparkSession.sparkContext.broadcast((languages, model))
    result = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, contexts = shared.value
        for texts in batches:
            best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
            for data, offsets in text_chunks(texts):
                bits = contexts.bits(data, offsets)
                length = np.maximum(np.diff(offsets), 1)[:, None]
                odds = np.exp2((bits.min(axis=1, keepdims=True) - bits) * np.minimum(1, 32 / length))
                best.append(bits.argmin(axis=1))
                scores.append(1 / odds.sum(axis=1))
            picked = pa.array(np.asarray(names, dtype=object)[np.concatenate(best)], pa.string())
            yield pa.StructArray.from_arrays([picked, pa.array(np.concatenate(scores))], fields=list(result))
        texts = None
        release_memory()

    if not languages:
        return df.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    lettered = has_letter(F.col(text))
    guess = df.withColumn("__guess", predict(F.col(text)))
    return guess.withColumns({
        "lang_pred": F.when(lettered, F.col("__guess.lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(lettered, F.col("__guess.score")).otherwise(0.0),
    }).drop("__guess")


def has_letter(text: Column) -> Column:
    """True where a text holds a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fold of rows kept out of training, by a checksum of the id; a null id is kept out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True))
