"""Jobs that apply the corpus operators to whole stored tables.

Each takes ``(spark, tables_dir)`` and returns one row per document, page,
piece or match, identified by its id, without the texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import alignment, extraction, language, mixing, neighbours, packing, quality, reputation, scoring, secrets, sharding, similar, tokens
from transitlake.llm.frames import read_table, staged, word_count

URL_RULES = [
    reputation.Rule("allow", "com"),
    reputation.Rule("block", "example.com", "/en/"),
    reputation.Rule("allow", "www.example.com", "/en/"),
    reputation.Rule("block", "net", "/es/"),
    reputation.Rule("block", "net", "/fr/"),
]


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the sources, weighted 1, 2, 3 in turn, takes from each document.

    The mix is as large as the corpus and repeats no source more than 3 times.
    """
    docs = read_table(spark, tables_dir, "documents")
    sizes = staged(docs.select("doc_id", "source", word_count("text").alias("words")), "sizes")
    mixed = mixing.mix_sources(sizes, mixing.cycled_weights(sizes, [1.0, 2.0, 3.0]), F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "passes", "part")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by its url: fixed rules first, then the host's reputation.

    The last number in a url's path is the document that the page shows. Pages
    whose document is labelled toxic or of low quality count as bad.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    shown = F.try_to_number(F.regexp_extract(reputation.url_path(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1), F.lit("9" * 18)).cast("long")
    labels = read_table(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("shown")).agg(
        F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    judged = reputation.judge_urls(pages.withColumn("shown", shown).join(labels, "shown", "left"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_rate", "lower_bound")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 40 shards of nearly equal size in bytes; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    rows = staged(read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), F.spark_partition_id().alias("part")), "sizes")
    placed = sharding.shard_rows(rows, F.col("text_hash"), F.col("size"), 40, ["doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def screen_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts and compression bands of each document, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.screen(docs).drop("text")


def find_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind and all places, as kind:start:end."""
    found = secrets.scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    of_kinds = lambda kinds: F.filter("secrets", lambda s: s["kind"].isin(kinds))
    counts = {f"n_{kind}": F.size(of_kinds([kind])).cast("long") for kind in secrets.KINDS}
    base = F.array_join(F.transform(of_kinds(secrets.BASE_KINDS), place), ",")
    return found.withColumns(counts | {
        "base_sha256": F.sha2(base, 256), "spans": F.array_join(F.transform("secrets", place), ",")}).drop("text", "secrets")


def pack_texts(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096) -> DataFrame:
    """Tokenise documents (doc_id, text) and say where each piece goes in sequences of at most ``capacity`` tokens.

    ``tokenizer_path`` defaults to word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokens.tokenize(docs, Path(path).read_text(encoding="utf-8"), end_id=1, longest=capacity)
    stored = staged(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), F.spark_partition_id().alias("part")), "pieces")
    return packing.pack(stored, capacity, ["doc_id", "piece"]).drop("part")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of packed sequences of at most 4096 tokens."""
    return pack_texts(read_table(spark, tables_dir, "documents"))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of those with a known one."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(docs.select("doc_id", "text"), language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one, by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.search(vectors, F.col("vec_id") % 20 == 0, 20)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document under a model learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = scoring.score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose word triples overlap by at least 90%, directly or through others."""
    return similar.link_similar(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def align_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece tokenizer line up in each document.

    ``tokenizer_dir`` has byte_bpe_50k.json and piece_bpe_32k.model; it defaults to the folder TOKENIZER_DIR.
    """
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    docs = read_table(spark, tables_dir, "documents")
    return alignment.align_texts(docs, (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes())


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each stored page."""
    return extraction.extract_text(read_table(spark, tables_dir, "pages"))
