"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import (bpe, exact, language, licenses, minhash, packing, pseudonyms, quality,
                          shards, simhash, urls)


def _documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/documents.parquet")


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Token pieces of all documents packed into training sequences."""
    return packing.packed_documents(_documents(spark, location))


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Groups of equal texts and the document of each that stays."""
    return exact.exact_groups(_documents(spark, location))


def token_digests(spark: SparkSession, location: str) -> DataFrame:
    """Checksums of every document's token ids and of what they decode to."""
    return bpe.token_digests(_documents(spark, location))


def license_report(spark: SparkSession, location: str) -> DataFrame:
    """License notices in every document."""
    return licenses.license_report(_documents(spark, location))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of all documents and the groups that near copies form."""
    return simhash.near_copies(_documents(spark, location))


def languages(spark: SparkSession, location: str) -> DataFrame:
    """The predicted language of every document."""
    return language.held_out_predictions(_documents(spark, location))


def shard_plan(spark: SparkSession, location: str) -> DataFrame:
    """Shard and place of every document after a full shuffle."""
    return shards.shard_plan(_documents(spark, location))


def private_documents(spark: SparkSession, location: str) -> DataFrame:
    """All texts with personal data replaced by pseudonyms."""
    return pseudonyms.private_documents(_documents(spark, location))


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Allow or block for every page address."""
    return urls.url_verdicts(spark.read.parquet(f"{location}/pages.parquet"))


def quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Quality measures and verdicts for every document."""
    return quality.quality_report(_documents(spark, location))


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 percent or more."""
    return minhash.near_duplicates(_documents(spark, location), width=3, percent=85)
