"""From raw documents to token ids: five stages over a whole corpus.

Quality rules reject documents, near duplicates are reduced to one of each group,
personal data is replaced by placeholders, sources are mixed to their target
weights, and the result is encoded. Each stage reads all that the one before it
kept, from a table in the shared folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import byte_pairs, jobs, mixing, personal_data, quality_rules, simhash
from landfall.llm.text import row_key, words
from landfall.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality_rules.judged(docs, F.col("trusted"), reference=jobs.labelled_good(spark, docs, sf_dir))
    return judged.where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, null last; of repeated rows, one."""
    found = simhash.near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)
    first = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
    kept = first.select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"))
    keyed = docs.withColumn("_row", row_key(F.col("text")))
    chosen = keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_row") == F.col("_key")), "left_semi")
    return chosen.dropDuplicates(["doc_id", "_row"]).select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with placeholders for personal data."""
    return personal_data.redacted(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    mix = mixing.mixed(docs, F.size(words(F.col("text"))), jobs.mixing_hash(), jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE,
                       jobs.MAX_EPOCHS)
    return mix.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    tokens = docs.select("doc_id", "source", byte_pairs.encoded(F.col("text"), jobs.default_ranks()).alias("input_ids"))
    return tokens.withColumn("n_tokens", F.size("input_ids").cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("PII", redact),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs, folder = jobs.table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
