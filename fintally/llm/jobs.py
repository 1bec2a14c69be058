"""The operators of this package applied to the corpus tables, each with its production settings.

Every job takes the session and the folder that holds the tables as
``<data_dir>/<table>.parquet``, reads its whole table and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm.exact_dedup import exact_duplicates
from fintally.llm.html_extraction import extract_articles
from fintally.llm.language_id import identify_languages, train
from fintally.llm.periodic_runs import collapse_runs
from fintally.llm.simhash_dedup import near_duplicates
from fintally.llm.source_mixing import plan_mix
from fintally.llm.substring_dedup import remove_repeated_passages
from fintally.llm.subword_tokens import decoded, encode_texts, load_codec
from fintally.llm.target_resampling import draw_documents
from fintally.llm.token_counts import count_tokens, load_counter
from fintally.llm.url_filter import judge_urls
from fintally.llm.vector_search import nearest_neighbours
from fintally.llm.warc_archive import plan_records, read_archive, write_archive
from fintally.operators.ordering import sequence_number
from fintally.sources.tables import read_table, run_folder

TOKEN_MODEL = "piece_bpe_32k.model"
COUNT_VOCABULARY = "byte_bpe_50k.json"
#: Texts with more tokens than this do not fit a model's context.
TOKEN_LIMIT = 1024
#: Listed addresses: a domain or one folder of it, and what to do with its pages.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, longest rule and verdict of every page's url."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return (judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules)
            .select("page_id", "host", "path", "rule", "verdict"))


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, 3, ... for the sources in code-point order, NULL last."""
    sources = sequence_number(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    return sources.select("source", (F.pmod(F.col("rn") - 1, F.lit(3)) + 1).alias("weight"))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return (plan_mix(docs, cyclic_weights(docs))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text, over all documents."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def page_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back and report each record."""
    folder = run_folder(spark, "page_archive")
    index = write_archive(plan_records(read_table(spark, data_dir, "pages")), folder)
    return (read_archive(index, folder, with_payload=False)
            .select(F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
                    "record_type", F.col("refers_to").cast("bigint").alias("refers_to")))


def vector_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def document_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    codec = load_codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_MODEL))
    tokens = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), codec)
    return tokens.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens",
                         decoded(F.col("tokens"), codec).eqNullSafe(F.col("text")).alias("restored"))


def page_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return (extract_articles(read_table(spark, data_dir, "pages"))
            .select("page_id", "url", "text", "n_chars"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for the model's context."""
    counter = load_counter(spark, os.path.join(os.environ["TOKENIZER_DIR"], COUNT_VOCABULARY))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (count_tokens(docs, counter)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens")
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def run_digests(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """For every document the number of its periodic runs, the longest one, and digests of all runs and of what is left.
    Of runs of one length, that with the smallest start, then period, counts as the longest."""
    found = collapse_runs(docs.select(id_col, "text"))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run.length.alias("length"), (-run.start).alias("start"), (-run.period).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return (found.withColumn("_run", longest)
            .select(id_col, F.size("runs").cast("bigint").alias("n_runs"), (-F.col("_run.start")).alias("start"), "_run.length",
                    (-F.col("_run.period")).alias("period"),
                    F.floor(F.lit(1000) * F.col("_run.length") / -F.col("_run.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed_text", 256).alias("collapsed_sha256")))


def target_draw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of the documents that is drawn for being most like the benchmark's texts."""
    return draw_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
