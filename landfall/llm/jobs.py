"""The operators applied to the tables of a folder, each with its production settings.

Every function takes a session and a folder of Parquet tables and returns one
row per document (or query, or conversation) with digests that make two runs
easy to compare. The operators' own results are richer.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (benchmark_passages, byte_pairs, chat_trees, hard_negatives, mixing, neighbours, personal_data, quality_rules,
                          shards, simhash, subword_classifier, toxicity, vector_codes)
from landfall.llm.text import row_key, words
from landfall.operators.joins import bounded_broadcast
from landfall.session import cut_lineage

SHARDS = 24
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0
# Labelled documents that the quality classifier learns from, at most.
TRAINING_ROWS = 2500
TRAINING_BYTES = 65_536
SHINGLE_WORDS = 4
MAX_BITS = 4


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def labelled_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with ``trusted``: true for documents that people marked as good."""
    good = (table(spark, folder, "labels").where("quality = 1").select(F.col("doc_id").alias("_good_id")).distinct())
    return (docs.join(bounded_broadcast(good), F.col("doc_id") == F.col("_good_id"), "left")
            .withColumn("trusted", F.col("_good_id").isNotNull()).drop("_good_id"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Surface statistics and the n-gram verdict of every document."""
    docs = table(spark, folder, "documents")
    judged = quality_rules.judged(docs, F.col("trusted"), reference=labelled_good(spark, docs, folder))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "log_ratio")


def mixing_hash() -> Column:
    return F.xxhash64("doc_id", row_key(F.col("text")), F.lit(17))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into the weighted mix."""
    docs = table(spark, folder, "documents")
    mix = mixing.mixed(docs, F.size(words(F.col("text"))), mixing_hash(), SOURCE_WEIGHTS, MIX_SHARE, MAX_EPOCHS)
    return mix.select("doc_id", "source", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in the order of ids."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shards.contiguous_shards(rows, "size", ["doc_id", "text_crc32", "size"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def training_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """(``label_id``, ``label``) of the labelled documents that are not held out for testing."""
    return (table(spark, folder, "labels").where(~held_out() & F.col(label).isNotNull())
            .groupBy(F.col("doc_id").alias("label_id")).agg(F.max(label).alias("label")))


def held_out() -> Column:
    """A quarter of all documents, chosen by id, is never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that people would mark a document as good.

    Learned from up to ``TRAINING_ROWS`` labelled documents of at most ``TRAINING_BYTES`` each.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    chosen = training_labels(spark, folder, "quality").orderBy(F.xxhash64("label_id")).limit(TRAINING_ROWS)
    rows = (docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= TRAINING_BYTES)
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id"))
            .orderBy("doc_id", "text").limit(TRAINING_ROWS).select(F.coalesce("text", F.lit("")).alias("text"), "label").collect())
    model = subword_classifier.train([r.text for r in rows], [r.label for r in rows])
    return (docs.select("doc_id", held_out().alias("held_out"), subword_classifier.scored(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the number of its significant passages."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = bounded_broadcast(training_labels(spark, folder, "toxic"))
    learned = docs.join(labels, F.col("doc_id") == F.col("label_id"), "left").withColumnRenamed("label", "toxic")
    judged = toxicity.judged(docs, toxicity.trained(learned))
    return judged.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def default_ranks() -> bytes:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digest of every document's token ids, and of the bytes they decode to."""
    ranks = default_ranks()
    tokens = table(spark, folder, "documents").select("doc_id", byte_pairs.encoded(F.col("text"), ranks).alias("ids"))
    return tokens.withColumn("decoded", byte_pairs.decoded(F.col("ids"), ranks)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    def listed(spans: str) -> Column:
        names = F.array(*map(F.lit, personal_data.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    found = personal_data.personal_data(table(spark, folder, "documents"))

    def count(number: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long")

    counts = [count(number).alias(f"n_{kind}") for number, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Packs conversation rows as prefix trees and describes every conversation as read back from the packs."""
    ranks = default_ranks()
    whole = chat_trees.whole_conversations(conversations)
    read = chat_trees.unpacked(chat_trees.packed(whole, ranks), ranks)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss", "")
    digests = read.select("path", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                          F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                          F.length("formatted").cast("long").alias("formatted_chars"))
    return whole.select("conv_id", "path").join(digests, "path").drop("path")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of every embedding, its error, and the error of all embeddings with its label."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    found, books = vector_codes.compressed(vectors)
    coded = cut_lineage(spark, found)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"),
                    "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = benchmark_passages.passages_found(F.col("text"), table(spark, folder, "benchmark"))
    hit = F.aggregate("found.passages", F.lit(0), lambda total, p: total + p["end"] - p["start"]).cast("long")
    return (table(spark, folder, "documents").select("doc_id", found.alias("found"))
            .select("doc_id", F.col("found.n_words").cast("long").alias("n_words"), hit.alias("n_hit"),
                    F.size("found.items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
                    F.col("found.longest").alias("longest_match")))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh has a wrong label, as noise to mine under."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(table(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)
