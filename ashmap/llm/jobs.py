"""Corpus jobs over the stored tables: each takes (spark, data folder) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashmap.llm import (digests, language_id, licenses, mixing, nearest, packing, pieces, quality, simhash, toxicity,
                        url_reputation)
from ashmap.session import materialize
from ashmap.tables import read_table

TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
URL_RULES = [url_reputation.Rule("allow", "com"), url_reputation.Rule("block", "example.com", "/en/"),
             url_reputation.Rule("allow", "www.example.com", "/en/"), url_reputation.Rule("block", "net", "/es/"),
             url_reputation.Rule("block", "net", "/fr/")]
#: A page's own text: what its article holds below the heading.
ARTICLE = r"(?s)<article[^>]*>\s*(?:<h1[^>]*>.*?</h1>)?(.*?)(?:</article>|\z)"
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#x27;": "'", "&#39;": "'", "&amp;": "&"}


def fold(parts: int, column: str = "doc_id") -> Column:
    """A part from 0 to ``parts`` - 1 that depends on the id alone."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def shared_text(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file, read once and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = language_id.fit(documents.where(fold(4) != 2))
    return language_id.predict(documents, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "entropy")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest.search(vectors, vectors.where("id % 100 = 0"), k=10)


def neighbour_recall(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each vector's ten nearest the approximate search finds."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest.recall(vectors).withColumnRenamed("id", "vec_id")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, with the places of the base phrases."""
    return licenses.scan(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.col("phrase_labels").alias("base_labels"), "labels", "score")


def digest_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited form and to the next document."""
    return digests.against_next(spark, read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the texts alone."""
    documents = read_table(spark, folder, "documents")
    return quality.score(documents, quality.fit(documents))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three words are at most two bits apart."""
    return simhash.near_duplicates(spark, read_table(spark, folder, "documents"), shingle=3, limit=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into sequences of 1,024 tokens, related documents together."""
    return packing.pack(read_table(spark, folder, "documents"), shared_text(TOKENIZER))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text again."""
    model = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return pieces.encode(read_table(spark, folder, "documents"), model, check=True)


def text_key(text: Column) -> Column:
    """Equal for texts that differ in white space only; null if there is nothing else."""
    return F.md5(F.nullif(F.regexp_replace(text, r"\s+", ""), F.lit("")))


def page_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """host, bad (0 to 1) and number of the pages that show a labelled document.

    A page shows the document whose whole text its article holds. A document is bad if labelled
    toxic or of low quality; copies of one text with different labels count by their mean.
    """
    shown = F.regexp_replace(F.regexp_extract("html", ARTICLE, 1), "<[^>]*>", "")
    for entity, sign in ENTITIES.items():
        shown = F.replace(shown, F.lit(entity), F.lit(sign))
    bad = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).when((F.col("toxic") == 0) | (F.col("quality") == 1), 0)
    known = (documents.select("doc_id", text_key(F.col("text")).alias("shown"))
             .join(labels.select("doc_id", bad.alias("bad")).where("bad is not null"), "doc_id")
             .where("shown is not null").groupBy("shown").agg(F.avg("bad").alias("bad")))
    # Pages are counted before the join: a text that very many share is one row per host there.
    counted = (pages.select(text_key(shown).alias("shown"), url_reputation.url_parts(F.col("url"))["host"].alias("host"))
               .where("shown is not null").groupBy("shown", "host").agg(F.count("*").alias("pages")))
    return counted.join(known, "shown").select("host", "bad", "pages")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's reputation."""
    pages, documents, labels = (read_table(spark, folder, t) for t in ("pages", "documents", "labels"))
    return url_reputation.judge(pages, URL_RULES, page_outcomes(pages, documents, labels))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = toxicity.fit(documents, labels.where(fold(5) != 0))
    return toxicity.score(documents, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix half as large again takes of every document, its source being repeated at most twice."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    sized = materialize(spark, documents)
    planned = mixing.plan(sized, mixing.weights_in_turn(sized, (3, 1, 2)), share=1.5, most=2)
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
