"""The corpus operators applied to whole tables. Each job takes the session
and the folder that holds the Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.config import shared_dir
from boletim.llm import byte_pairs, html, language, merkle, mixing, neural, pieces, repeats, simhash, token_counts, topk, trie
from boletim.llm.arrow import WORD_PATTERN
from boletim.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """Path of a public tokenizer's file in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(column: str, divisor: int) -> F.Column:
    """A fold number from a row's id: CRC-32 of its text, modulo ``divisor``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of every document, learned from three quarters of them; the
    held-out quarter shows the accuracy."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)))
    model = language.learn(docs.where(~F.col("held_out")))
    return language.identify(docs, model, keep=("doc_id", "held_out"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length of every document in byte-level BPE tokens."""
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html.extract(read_table(spark, sf_dir, "pages"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as pieces of a public vocabulary, segmented with
    merge-dropout."""
    return pieces.encode(read_table(spark, sf_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Id, source (also as an array, with the name ``sources``) and number of
    words of each document, counted once and kept in the shared folder."""
    shared_dir(docs.sparkSession)
    words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", F.array("source").alias("sources"), words.alias("size")).checkpoint()


def source_mix(docs: DataFrame, seed: int = 0) -> tuple[mixing.Mix, DataFrame]:
    """The mix of documents with ``sources`` and ``size`` to the default
    weights, and the size and target of each source."""
    sizes = {r["source"]: r["size"] for r in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    wanted = mixing.quotas(sizes)
    table = docs.sparkSession.createDataFrame([(s, sizes[s], float(wanted[s])) for s in sizes], "source string, source_size long, target double")
    return mixing.plan(docs, wanted, seed=seed), table


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    docs = with_word_counts(read_table(spark, sf_dir, "documents"))
    mix, sources = source_mix(docs)
    taken = mix.copies(docs).withColumn("taken", F.col("copies") * F.col("size"))
    right = F.broadcast(sources.withColumnRenamed("source", "_source_"))  # a row for each source
    return taken.join(right, F.col("source").eqNullSafe(F.col("_source_")), "left").select("doc_id", "size", "source_size", "target", "taken", "source")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth
    embedding, in integer steps of 1/256."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", topk.quantized(F.col("embedding")).alias("vector"))
    return topk.top_products(vectors, F.col("vec_id") % 50 == 0)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document when strings that occur more than once
    are removed."""
    cut = repeats.cut_repeats(read_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them;
    the others show how well it holds for new texts."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder("doc_id", 7) == 2, F.lit(False))
    scored = neural.score(docs, neural.learn(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they give
    back."""
    path = tokenizer_path("byte_bpe_50k.json")
    encoded = byte_pairs.encode(read_table(spark, sf_dir, "documents"), path)
    n_tokens = (F.octet_length("ids") / byte_pairs.ID.itemsize).cast("long")
    counted = encoded.select("doc_id", "ids", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"))
    decoded = byte_pairs.decode(counted, path, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merkle proof of every document, in a tree for each language, checked
    against what a reader would see: every seventh document, by its id's
    CRC-32, comes with a changed length and must be found out."""
    tampered = F.when(remainder("doc_id", 7) == 0, 1).otherwise(0)
    sealed = ["doc_id", "source", "lang", "n_chars", "text"]
    seen = [F.col(c) + tampered if c == "n_chars" else F.col(c) for c in sealed]
    rows = read_table(spark, sf_dir, "documents").select("doc_id", "lang", merkle.record_digest(*map(F.col, sealed)).alias("leaf"), merkle.record_digest(*seen).alias("seen"))
    proven = merkle.manifest(rows, "leaf", group="lang", order=["doc_id"])
    folded = merkle.folded_root(F.col("row.seen"), F.col("siblings"), F.col("place"))
    out = proven.select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(merkle.proof_text(F.col("siblings")), 256).alias("proof_sha256"), folded.alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the trie of ``turns``, with a digest of the ids of the
    conversations that end at each."""
    nodes, ends = trie.prefix_trie(turns, conversations)
    digests = nodes.join(trie.end_digests(ends), "node", "left")
    none = F.sha2(F.lit(""), 256)
    return digests.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )
