"""The operators applied to the tables of a folder, with production parameters.

Each function takes ``(spark, root)``, reads ``<root>/documents.parquet`` whole and returns one
result row per document or piece. Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm.alignment import TokenizerPair, align_tokens, with_pair_counts
from mercato.llm.block_names import exact_duplicates
from mercato.llm.decontaminate import benchmark_passages
from mercato.llm.hidden_markov import score_texts
from mercato.llm.language_id import identify_languages, learn_languages
from mercato.llm.line_spread import remove_spread_lines
from mercato.llm.packing import pack_sequences
from mercato.llm.phrases import collocations
from mercato.llm.quality import quality_rules
from mercato.llm.repeats import remove_repeats
from mercato.llm.simhash import near_duplicates
from mercato.llm.staging import new_folder, written
from mercato.llm.token_counts import byte_pieces, token_counts
from mercato.llm.token_files import WordEncoder, id_bits, read_token_blocks, token_ids, write_token_blocks

TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_json(name: str = TOKENIZER) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenizer_pair() -> TokenizerPair:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return TokenizerPair(tokenizer_json("byte_bpe_50k.json"), file.read())


def word_encoder() -> WordEncoder:
    return WordEncoder(Tokenizer.from_str(tokenizer_json()))


def fold(n: int) -> Column:
    """The part from 0 to n - 1 that a document falls in, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, root, "documents"), shingle_words=3, max_bits=2)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as bit-packed token ids; report each as read back from the files."""
    encoder = word_encoder()
    path = new_folder(spark, "token_blocks")
    write_token_blocks(table(spark, root, "documents"), encoder, path, END_ID)
    return read_token_blocks(spark.read.parquet(path), id_bits(encoder.tokenizer, END_ID), lambda ids: crc32(ids), "ids_crc32")


def piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    return token_counts(table(spark, root, "documents"), byte_pieces(tokenizer_json()))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from training."""
    docs = table(spark, root, "documents")
    model = learn_languages(docs.where(fold(3) != 1))
    held_out = F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out")
    return identify_languages(docs, model).select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without the lines that appear on ten sites or more."""
    return remove_spread_lines(table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 512 to 8,192 tokens, its end id included."""
    encoded = token_ids(table(spark, root, "documents"), word_encoder(), END_ID)
    return pack_sequences(written(encoded.select("doc_id", F.size("ids").alias("n_tokens")), "sizes"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return quality_rules(table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document an earlier one has too, and a digest of what is left."""
    left = remove_repeats(table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out from training."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    scores = score_texts(docs, training=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrase_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep most to each other."""
    return collocations(table(spark, root, "documents"))


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual its matches are."""
    pair = spark.sparkContext.broadcast(tokenizer_pair())
    aligned = align_tokens(table(spark, root, "documents"), pair)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_pair_counts(aligned.withColumn("groups_sha256", digest).drop("groups"), pair)


def equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    return exact_duplicates(table(spark, root, "documents"))
