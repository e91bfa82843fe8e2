"""From raw documents to training pieces in five stages.

Each stage takes the session, the documents that the stage before kept, and
the folder of the tables. Its result is written to the shared folder and read
again, so a lost executor never costs more than one stage. All stages but the
last return the columns that they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boletim.config import shared_dir
from boletim.llm import jobs, language, pieces, repeats, simhash
from boletim.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a language of the labelled ones explains. Those without
    text or letters go. Without any labelled document, all stay."""
    model = language.learn(docs)
    if not model.languages:
        return docs
    packed = docs.select(F.struct("*").alias("_row_"), "text")  # no name in it can clash with a new column
    return language.identify(packed, model, keep=("_row_",)).where("fits").select("_row_.*")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates;
    of repeated rows one stays."""
    found = simhash.near_duplicates(docs)
    first = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long strings that occur more than once. One with
    nothing left goes."""
    cut = repeats.cut_repeats(docs, characters=True).select("doc_id", "text")
    rest = docs.drop("text", "n_chars").join(cut.where("text <> ''"), "doc_id")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mix, _ = jobs.source_mix(jobs.with_word_counts(docs))
    own = docs.select(F.struct("*").alias("_row_"), "doc_id", F.array("source").alias("sources"))
    taken = mix.copies(own).where("copies > 0")
    return taken.select("_row_", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row_.*")


def training_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as pieces. Repetitions of a document are segmented in
    ways of their own, which do not depend on how the rows are stored."""
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))  # the mix repeats a document once at most
    rows = docs.withColumn("_number_", F.xxhash64("doc_id", copy))
    return pieces.encode(rows, jobs.tokenizer_path("piece_bpe_32k.model"), key="_number_", keep=("doc_id", "lang", "source"))


STAGES = [
    ("languages", known_languages),
    ("near duplicates", one_of_near_duplicates),
    ("repeated strings", without_repeats),
    ("source mix", mixed_sources),
    ("pieces", training_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
