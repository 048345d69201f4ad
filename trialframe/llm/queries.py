"""Each operator with production settings on its whole table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.byte_language import fit_language_network, identify_language
from trialframe.llm.lattice import link_near_duplicates
from trialframe.llm.mixing import mix_to_weights
from trialframe.llm.ngram_join import link_similar_texts
from trialframe.llm.piece_counts import count_pieces
from trialframe.llm.pieces import encode_with_dropout, load_vocabulary
from trialframe.llm.repeat_trees import remove_repeated_passages
from trialframe.llm.repeats import remove_repeats
from trialframe.llm.scan_search import nearest_by_inner_product
from trialframe.llm.site_lines import drop_site_boilerplate, host_of, visible_lines
from trialframe.llm.toxicity import fit_toxicity, score_toxicity
from trialframe.sources.tables import read_table


def pages_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible text of every web page without the lines that its site repeats on over a tenth of its pages."""
    pages = read_table(spark, base_dir, "pages")
    docs = pages.select("page_id", "url", visible_lines(F.col("html")).alias("text"))
    return drop_site_boilerplate(docs, host_of(F.col("url")), key="page_id")


def documents_mixed_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents repeated or thinned so that small sources gain weight, in shuffled order."""
    return mix_to_weights(read_table(spark, base_dir, "documents"))


def key_remainder(key: str, divisor: int):
    """CRC-32 of a key's decimal text modulo a divisor: a stable way to hold rows out."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document by a byte network that learned from two thirds of the keys."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(key_remainder("doc_id", 3) == 1, F.lit(False))
    net = fit_language_network(docs, ~held_out)
    return (identify_language(docs.select("doc_id", "text"), net)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Varied piece segmentation of every document, and whether decoding gives the text back."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return (encode_with_dropout(docs, load_vocabulary(), lossless="lossless")
            .select("doc_id", "pieces", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), "lossless"))


def document_piece_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of pieces and words of every document under a unigram model over a public vocabulary."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return count_pieces(docs, load_vocabulary()).select("doc_id", "n_pieces", "n_words")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document by a subword model that learned from three quarters of the keys."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.coalesce(key_remainder("doc_id", 4) == 2, F.lit(False))
    model = fit_toxicity(docs, labels.filter(~held_out))
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth embedding."""
    return nearest_by_inner_product(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and duplicate groups of all embeddings with a cosine of 0.95 or more."""
    return link_near_duplicates(read_table(spark, base_dir, "embeddings"))


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate groups of all documents whose 5-word shingles overlap by 75 % or more."""
    return link_similar_texts(read_table(spark, base_dir, "documents"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that appeared earlier in the corpus."""
    return remove_repeats(read_table(spark, base_dir, "documents"))


def documents_without_known_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and digest of what is left of every document without passages of 13 words that an earlier document has."""
    left = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
