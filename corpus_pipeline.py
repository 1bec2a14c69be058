"""From raw documents to a training corpus, in stages that each store their result.

A stage is a function of the session, the documents that the stage before it kept
and the folder of the input tables. All but the last return the columns of
``documents``. Because every stage is written as Parquet and read again, a lost executor
or a failed stage never repeats the ones before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm.exact_dedup import exact_duplicates
from fintally.llm.jobs import TOKEN_MODEL, cyclic_weights
from fintally.llm.language_id import UNKNOWN, has_letter, identify_languages, train
from fintally.llm.simhash_dedup import near_duplicates
from fintally.llm.source_mixing import plan_mix, take_copies
from fintally.llm.subword_tokens import encode_texts, load_codec
from fintally.sources.tables import materialize, read_table


def _number_rows(docs: DataFrame) -> DataFrame:
    """Store the documents as ``doc``, each with ``row``, a number of its own; ids can repeat."""
    return materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered_documents")


def _keep_first(numbered: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one document of each group, that with the smallest id; a NULL id stays only if the group has no other.
    ``groups`` has ``row`` and ``group`` of every document."""
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    kept = numbered.select("row", F.col("doc.doc_id").alias("id")).join(groups, "row").groupBy("group").agg(first.alias("first"))
    return numbered.join(kept.select("first.row"), "row", "left_semi").select("doc.*")


def drop_unreadable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language can be told; NULL texts and texts without a letter go.
    If no document is labelled, no language can be learned, and all others stay."""
    model = train(docs)
    if not model.languages:
        return docs.where(has_letter(F.col("text")))
    return identify_languages(docs, model).where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text, that with the smallest id."""
    numbered = _number_rows(docs)
    groups = exact_duplicates(numbered.select("row", "doc.text"), "row")
    return _keep_first(numbered, groups.select("row", F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, that with the smallest id, of each group whose SimHash fingerprints differ in up to two bits."""
    numbered = _number_rows(docs)
    groups = near_duplicates(numbered.select("row", "doc.text"), "row", shingle_words=3, max_bits=2)
    return _keep_first(numbered, groups.select("row", F.col("component_id").alias("group")))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin each source's documents until the sources meet their weights, also where ids are missing or repeat.
    A document is known by a hash of its id and text, so nothing has to be stored to find it again."""
    own = F.md5(F.concat_ws("\n", F.col("doc_id").cast("string"), "text"))
    keyed = docs.select(F.struct("*").alias("doc"), own.alias("key"), "source", "text")
    plan = plan_mix(keyed, cyclic_weights(keyed), id_col="key")
    return take_copies(keyed.select("doc", "key", "source"), plan, id_col="key").select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each document's text."""
    return encode_texts(docs, load_codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_MODEL)))


STAGES = [("language", drop_unreadable), ("exact copies", drop_copies), ("near copies", drop_near_copies),
          ("source mix", mix_by_source), ("tokens", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
