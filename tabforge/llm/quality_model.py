"""Learned quality classifier for documents: an additive model over measures of a text's form.

The model learns from a bounded sample of labelled documents, sees only the text, and scores
every document in one pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import measures as m
from tabforge.llm.additive_model import AdditiveModel, fit_additive
from tabforge.llm.tables import read_table, text_of
from tabforge.llm.words import Texts, read_texts

SAMPLE_ROWS = 20_000
MIN_SCORE = 0.3
FOLDS = 5


def describe_texts(texts: Texts) -> np.ndarray:
    """One row of features per text; all are zero for a text without words."""
    words, hashes = m.word_count(texts), texts.word_hashes()
    chars = m.word_chars(texts)
    again, lines = m.duplicate_lines(texts)
    per_word = np.maximum(words, 1)
    per_char = np.maximum(chars, 1)
    return np.column_stack([
        np.log1p(words), chars / per_word,
        *(m.count_bytes(texts, table) / per_char
          for table in (m.SYMBOLS, m.CAPITALS, m.DIGITS, m.MARKS, m.STOPS)),
        again / np.maximum(lines, 1), words / np.maximum(lines, 1),
        m.distinct_words(texts, hashes) / per_word, m.stuttered_words(texts, hashes) / per_word,
        m.repeated_words(texts, hashes) / per_word])


def _features(texts: pa.Array) -> pa.Array:
    rows = [row for some in read_texts(texts) for row in describe_texts(some)]
    return pa.array(rows, pa.list_(pa.float64()))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is in the fifth that is never learned from, by its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % FOLDS == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "quality",
                  sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit the model on up to ``sample_rows`` labelled documents, picked by a hash of their id.

    Held-out documents and null labels are left out. The sample, at most ``sample_rows`` ids and
    labels, is sent to every task, so no text is shuffled.
    """
    sample = (labels.select(F.col(id_column).alias("of"), F.col(label_column).alias("label"))
              .filter(F.col("label").isNotNull() & F.col("of").isNotNull() & ~held_out("of"))
              .dropDuplicates(["of"]).orderBy(F.xxhash64("of"), "of").limit(sample_rows))
    texts = docs.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("text"))
    rows = (texts.join(F.broadcast(sample), F.col("doc_id") == F.col("of"))
            .select("doc_id", "label", F.arrow_udf(_features, "array<double>")("text")
                    .alias("features"))
            .orderBy("doc_id", "features").limit(sample_rows).toPandas())
    width = len(describe_texts(next(read_texts(pa.array([""]))))[0])
    return fit_additive(np.array(rows["features"].tolist(), float).reshape(-1, width),
                        rows["label"].to_numpy(float))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Score from 0 to 1 of a text, higher when label 1 is likelier; defined for any text."""
    def score(texts: pa.Array) -> pa.Array:
        found = [model.score(describe_texts(some)) for some in read_texts(texts)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())
    return F.arrow_udf(score, "double")(text)


def score_quality(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE,
                  id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    Every row of ``docs`` gets a row. Null counts as the empty text. Without usable labels, all
    scores are one half.
    """
    model = learn_quality(docs, labels, id_column, text_column, **options)
    return docs.select(
        F.col(id_column).alias("doc_id"), held_out(id_column).alias("held_out"),
        quality_score(model, text_of(text_column)).alias("score")).withColumn(
        "predicted", (F.col("score") >= min_score).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE,
              id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, unchanged."""
    model = learn_quality(docs, labels, id_column, text_column, **options)
    return docs.filter(quality_score(model, text_of(text_column)) >= min_score)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality from the labels of a folder of tables and score its documents."""
    return score_quality(read_table(spark, data_dir, "documents"),
                         read_table(spark, data_dir, "labels"))
