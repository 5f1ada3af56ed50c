"""Each operator as a job: (session, folder of tables) to a DataFrame with one row per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm import decontaminate, html_extract, language_id, language_model, mixing, ngram_join, packing, quality_rules, secret_scan, suffix_dedup, window_dedup


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def host_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept, with limits set by its host's record."""
    return quality_rules.judge(_table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word n-grams agree by 85 percent or more."""
    return ngram_join.link_documents(_table(spark, source_dir, "documents"), size=4, percent=85)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie in a ten-word passage of a benchmark item, and the items found."""
    found = decontaminate.find_benchmark(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known shapes, a digest of their places, and all spans."""
    found = secret_scan.scan(_table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document, by source weight."""
    return mixing.mix(_table(spark, source_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def language_of_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.identify(docs, *language_id.learn(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return html_extract.extract(_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probabilities of every document under a model trained on four fifths of them; the rest is held out."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = language_model.score(docs, docs.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_word_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 13-word passages that earlier documents have."""
    return window_dedup.drop_repeats(_table(spark, source_dir, "documents")).drop("kept_text")


def repeated_byte_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte passages that earlier documents have."""
    return suffix_dedup.drop_repeats(_table(spark, source_dir, "documents")).drop("kept")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every tokenised document stands in training sequences of 2,048 tokens, with a checksum of its ids."""
    pieces = packing.cut(_table(spark, source_dir, "documents"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
