"""The corpus operators applied to a folder of tables.

Each function takes a session and the folder that holds ``documents`` and its
companion tables as Parquet, and returns the operator's whole result.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialcast.llm.decontamination import find_contaminated
from dialcast.llm.exact_dedup import DigestIndex
from dialcast.llm.license_scan import scan_licenses
from dialcast.llm.ngram_join import join_similar
from dialcast.llm.packing import pack_documents
from dialcast.llm.pseudonyms import pseudonymise
from dialcast.llm.quality import score_quality
from dialcast.llm.ranked_search import search_index, write_index
from dialcast.llm.repetition import collapse_repeats
from dialcast.llm.token_cache import default_tokenizer
from dialcast.llm.token_counts import count_tokens
from dialcast.llm.toxicity import score_toxicity
from dialcast.llm.url_filter import judge_pages
from dialcast.llm.warc import archive_pages, archived_pages
from dialcast.session import scratch_dir

#: Which parts of the web are allowed or blocked outright.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def score_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels"))


def score_document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels"))


def count_document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(corpus_table(spark, base_dir, "documents"), default_tokenizer())


def pack_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 4096, with a checksum of each piece."""
    return packed_pieces(corpus_table(spark, base_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    pieces = pack_documents(docs, default_tokenizer(), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def mark_exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    with closing(new_digest_index(spark)) as index:
        return index.add(corpus_table(spark, base_dir, "documents"))


def new_digest_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the shared scratch folder."""
    path = scratch_dir(spark, "digest-index")
    return DigestIndex(spark, path.rsplit("/", 1)[1].replace("-", "_"), path)


def scan_document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(corpus_table(spark, base_dir, "documents"))


def pseudonymise_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal numbers replaced, under a key of this run."""
    return pseudonymise(corpus_table(spark, base_dir, "documents"))


def judge_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which crawled pages may be used, by url rules and link graph."""
    return judge_pages(corpus_table(spark, base_dir, "pages"), URL_RULES)


def archive_crawled_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every crawled page as a web archive holds it, written and read back."""
    path = scratch_dir(spark, "archive")
    archive_pages(corpus_table(spark, base_dir, "pages"), path)
    return archived_pages(spark, path)


def rank_documents_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    path = scratch_dir(spark, "search-index")
    write_index(corpus_table(spark, base_dir, "documents"), path)
    return search_index(spark, path, corpus_table(spark, base_dir, "benchmark"))


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return find_contaminated(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))


def group_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word 5-grams."""
    return join_similar(corpus_table(spark, base_dir, "documents"))


def summarise_repeats(docs: DataFrame) -> DataFrame:
    """The longest run of repeated phrases in each document, with checksums of all runs and of what is left without them."""
    found = collapse_repeats(docs)
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    by_length = F.transform(
        "runs",
        lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("shorter")),
    )
    return found.select("*", F.array_max(by_length).alias("longest")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
