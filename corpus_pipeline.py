"""Turns raw documents into training pieces, one written stage after another.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame. All but the last return the
columns of ``documents``. Null texts leave in the first stage; empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.byte_language import UNKNOWN, fit_language_network, identify_language, least_certainty
from trialframe.llm.mixing import mix_to_weights
from trialframe.llm.ngram_join import link_similar_texts
from trialframe.llm.pieces import encode_with_dropout, load_vocabulary
from trialframe.llm.queries import key_remainder
from trialframe.llm.site_lines import drop_site_boilerplate
from trialframe.session import run_folder
from trialframe.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents whose language can be told, and name it where ``lang`` is null.

    A byte network learns from two thirds of the labelled documents; the others show how certain
    it is of ordinary texts. Without any labels all documents with letters stay as they are.
    """
    held_out = F.coalesce(key_remainder("doc_id", 3) == 1, F.lit(False))
    net = fit_language_network(docs, ~held_out)
    if net is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    least = least_certainty(docs, net, held_out)
    named = identify_language(docs, net, language="_language", score="_certainty")
    return (named.filter((F.col("_language") != UNKNOWN) & (F.col("_certainty") >= least))
            .withColumn("lang", F.coalesce("lang", "_language")).select(*docs.columns))


def without_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the lines that a source repeats on over a tenth of its documents; ``n_chars`` follows the text."""
    return drop_site_boilerplate(docs, F.col("source"), counts=False).withColumn("n_chars", F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once."""
    copies = link_similar_texts(docs).filter("component_id != doc_id").select("doc_id")
    return (docs.join(copies, "doc_id", "left_anti").withColumn("_text_hash", F.xxhash64("text"))
            .dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or thin out documents so that small sources gain weight, in shuffled order."""
    return mix_to_weights(docs, copy=None)


def training_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Vocabulary pieces of each document, and whether they decode to its text.

    Copies of a document are told apart by their place in the input, so that each is cut into pieces in
    its own way and the shuffled order stays.
    """
    placed = docs.withColumn("_copy", F.monotonically_increasing_id())
    return (encode_with_dropout(placed, load_vocabulary(), lossless="lossless", copy="_copy")
            .select("doc_id", "lang", "source", "pieces", "lossless"))


STAGES = [
    ("language", known_language),
    ("boilerplate", without_boilerplate),
    ("near-duplicates", one_of_each_group),
    ("mixing", mixed_sources),
    ("pieces", training_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written to the shared folder and read again by the next."""
    docs, folder = read_table(spark, base_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
