"""Ready-made corpus jobs: each reads its tables from a folder and returns a table.

Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm import (chat, decontamination, fingerprints, language, neardup, negatives, packing, passages,
                            planes, prefixes, quality, secrets, sharding)
from changeloom.session import materialize, new_work_dir


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), capacity=1024)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language.identify_documents(documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 16 shards of near-equal size."""
    return sharding.shard_documents(documents(spark, data_dir), shards=16)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of all documents, written to a new folder as compressed planes and read back."""
    path = new_work_dir(spark, "token-ids")
    planes.write_ids(documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"))
    return planes.read_documents(spark, path, with_ids=False)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their group of near-duplicates."""
    return neardup.group_documents(documents(spark, data_dir), similarity=85)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """All conversations written as training examples and read back from them."""
    return chat.read_conversations(materialize(chat.format_conversations(conversations), "examples"))


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All sequences of turns that conversations begin with, their members, and what sharing them would save."""
    nodes = prefixes.digest_ends(prefixes.prefix_tree(turns, conversations))
    return nodes.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                        "n_leaves", F.col("saved_chars").alias("saved_tokens"), "ends_sha256")


def compared_fingerprints(docs: DataFrame) -> DataFrame:
    """The fingerprints of each document's text and edited_text, and how like the first is to the second and to next_text's."""
    found = fingerprints.add_sketches(docs, {"text": "own", "edited_text": "edited", "next_text": "next"})
    return found.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        *[F.array_join(F.col(c).cast("array<string>"), " ").alias(name)
          for c, name in (("own", "fingerprint"), ("edited", "edited_fingerprint"))],
        fingerprints.resemblance("own", "edited").alias("near_edited"),
        fingerprints.resemblance("own", "next").alias("near_next"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Up to ten hard negatives for each of the five nearest positives of every hundredth vector."""
    return negatives.mine_negatives(vectors, F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passages that an earlier document, or place, has already."""
    return passages.repeated_passages(documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    return quality.judge_documents(documents(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets found in every document."""
    return secrets.scan_documents(documents(spark, data_dir))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark passages found in every document."""
    return decontamination.match_documents(documents(spark, data_dir),
                                           spark.read.parquet(f"{data_dir}/benchmark.parquet"))
