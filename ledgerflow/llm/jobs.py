"""Corpus jobs over the tables of a folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import (
    bit_sliced_search,
    filter_audit,
    folds,
    jaccard_join,
    language_id,
    licence_scan,
    page_wrappers,
    personal_data,
    quality_divergence,
    quality_neighbours,
    sequence_packing,
    source_mix,
    token_files,
)

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names, also on the executors."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out fold."""
    docs = _documents(spark, tables_dir)
    return language_id.identify_languages(docs, language_id.learn_profiles(folds.training_rows(docs)))


def encode_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files, and each document's ids as read back from them."""
    return token_files.read_token_files(token_files.token_files(_documents(spark, tables_dir), tokenizer_file()))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    pieces = sequence_packing.token_pieces(_documents(spark, tables_dir), tokenizer_file())
    return sequence_packing.pack_sequences(pieces)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from ``labels`` outside the held-out fold."""
    docs = _documents(spark, tables_dir)
    labels = folds.training_rows(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_neighbours.score_quality(docs, quality_neighbours.fit_neighbours(docs, labels))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document, plain and disguised."""
    return personal_data.find_personal_data(_documents(spark, tables_dir))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much a mix to the default weights takes of every document."""
    return source_mix.mix_amounts(_documents(spark, tables_dir))


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, among all embeddings, of every fiftieth one."""
    return bit_sliced_search.nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents look like text of their language."""
    return quality_divergence.judge_quality(_documents(spark, tables_dir))


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return licence_scan.scan_licences(_documents(spark, tables_dir))


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among its near copies."""
    return jaccard_join.join_similar(_documents(spark, tables_dir))


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes in every order, per language."""
    return filter_audit.audit_filters(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_wrappers.extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
