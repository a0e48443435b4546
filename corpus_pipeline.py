"""Turns the table of documents into packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. ``run`` writes every
stage's result to the shared folder and reads it back, so a lost executor costs
no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import jobs, language, mixing, secrets, similar
from transitlake.llm.frames import read_table, staged, word_count
from transitlake.session import use_utc

#: Documents this far from every language are noise.
LEAST_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language, and set ``lang`` to the one found.

    Null and empty texts go, and so does everything if no document has a language to learn from.
    """
    use_utc(spark)
    found = language.identify(docs, language.learn(docs))
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return kept.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80% of their runs of five words, keep the one with the smallest id.

    That also finds copies with a header or footer of their own. Texts without words all stay.
    """
    use_utc(spark)
    linked = similar.link_similar(docs.select("doc_id", "text"), percent=80, width=5)
    return docs.join(linked.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    use_utc(spark)
    text = secrets.masked(F.col("text"), F.col("secrets"))
    return secrets.scan(docs).withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of all words; weights are 1, 2, 3 in turn.

    Documents stay whole, so a source can miss its share by half a document. Texts without words go.
    """
    use_utc(spark)
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs, [1.0, 2.0, 3.0]), word_count("text"))
    return mixing.repeat_documents(mixing.whole_documents(mixed)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    use_utc(spark)
    return jobs.pack_texts(docs)


STAGES = [
    ("identify language", keep_known_languages),
    ("link similar documents", keep_one_of_similar),
    ("mask secrets", mask_secrets),
    ("mix sources", mix_by_weight),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
