"""The text jobs: each reads its tables from a data folder and returns one result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadimpact.llm import (decontamination, hidden_markov, language, line_dedup, near_duplicates, packing, piece_bpe,
                            token_counts, url_filter, vector_codes, whitening)
from roadimpact.llm.text import table, tokenizer_file

#: Written rules of the address filter: host and start of path, and the verdict.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def id_remainder(divisor: int) -> F.Column:
    """Remainder of the checksum of the document's id as text, which deals documents out to folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out of the training."""
    docs = table(spark, data_dir, "documents", "doc_id", "text", "lang").withColumn("held_out", id_remainder(4) == 2)
    model = language.fit(docs.where(~F.col("held_out")))
    return (language.with_language(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "language.*"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    return token_counts.with_token_counts(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "n_tokens")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in training sequences of 2048 tokens."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once lines of 40 characters found in 5 documents stay in one."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return (line_dedup.drop_shared_lines(docs, min_chars=40, min_docs=5)
            .select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed; pages labelled as toxic or of low quality teach the mined rules."""
    pages = table(spark, data_dir, "pages", "page_id", "url")
    labels = table(spark, data_dir, "labels", "doc_id", "quality", "toxic")
    labelled = (url_filter.with_host_and_path(pages).join(labels, F.col("page_id") == F.col("doc_id"))
                .withColumn("blocked", (F.col("toxic") == 1) | (F.col("quality") == 0)))
    return (url_filter.judge(pages, URL_RULES, url_filter.mine_rules(labelled))
            .select("page_id", "host", "path", "rule", "verdict", "confidence"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    return near_duplicates.near_duplicates(docs, shingle_words=2, threshold=0.8)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with the items."""
    return decontamination.find_leaks(table(spark, data_dir, "documents", "doc_id", "text"),
                                      table(spark, data_dir, "benchmark", "item_id", "text"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is to a language model; a seventh of the documents is held out of its training."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    return hidden_markov.score(docs.select("doc_id", (id_remainder(7) == 2).alias("held_out"), "text"), "not held_out")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four main directions of their spread, at unit variance."""
    return whitening.whiten(table(spark, data_dir, "embeddings", "vec_id", "embedding"), components=4)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding compressed to eight bytes, with what that costs for it and for its label."""
    codes = vector_codes.compress(table(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))
    return vector_codes.with_label_errors(codes).select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the sentencepiece vocabulary and decoded again."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    return piece_bpe.with_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
