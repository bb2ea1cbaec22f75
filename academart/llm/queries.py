"""The corpus operators applied to whole tables: ``query(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from academart.llm import archive, bpe, contamination, language, main_text, near_duplicates, nearest, repeated_windows, repeats, toxicity, vector_codes
from academart.llm.common import table
from academart.session import shared_root

#: Most labelled rows that a classifier is trained on; they are picked by a hash of their id.
TRAINING_ROWS = 8_000
#: Most labelled texts that the language network reads, each one whole.
LANGUAGE_ROWS = 2_000
TOXIC_FROM = 0.3


def _fold(key: str, folds: int) -> Column:
    """A fold number from a key's decimal digits."""
    return F.crc32(F.col(key).cast("string")) % folds


def _training_keys(rows: DataFrame, key: str, most: int = TRAINING_ROWS) -> DataFrame:
    """At most ``most`` rows, the same ones for the same table."""
    return F.broadcast(rows.orderBy(F.xxhash64(key), key).limit(most))


def byte_bpe_ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return lines.read()


def toxicity_model(spark: SparkSession, source_dir: str) -> toxicity.FactorizationMachine:
    """A model trained on labelled documents outside the held-out fold."""
    labels = table(spark, source_dir, "labels").filter(F.col("toxic").isin(0, 1) & (_fold("doc_id", 4) != 2))
    keys = _training_keys(labels.select("doc_id", F.col("toxic").alias("label")), "doc_id")
    documents = table(spark, source_dir, "documents").select("doc_id", "text")
    return toxicity.fit(documents.join(keys, "doc_id"))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.3)."""
    scored = toxicity.score(table(spark, source_dir, "documents"), toxicity_model(spark, source_dir))
    return scored.select(
        "doc_id",
        (_fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def encode_and_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks = byte_bpe_ranks()
    decoded = bpe.decode_documents(bpe.encode_documents(table(spark, source_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, what stays once every 100-byte string seen earlier in the corpus is gone."""
    cleaned = repeats.remove_repeats(table(spark, source_dir, "documents"), length=100)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 or more on five-word shingles."""
    return near_duplicates.similar_groups(table(spark, source_dir, "documents"), width=5, share=(3, 4))


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (document, benchmark item) pair where the document holds the item, with its edits."""
    return contamination.find_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from documents outside the held-out fold."""
    documents = table(spark, source_dir, "documents")
    known = documents.filter(F.col("lang").isNotNull() & (_fold("doc_id", 3) != 1))
    examples = documents.select("doc_id", "text").join(_training_keys(known.select("doc_id", "lang"), "doc_id", LANGUAGE_ROWS), "doc_id")
    found = language.predict(documents, language.fit(examples))
    return found.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def archive_and_read_back(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to WARC archives, index them, and read every record back through the index."""
    pages = table(spark, source_dir, "pages")
    folder = f"{shared_root(spark)}/archives/{uuid.uuid4().hex}"
    index = archive.build_index(archive.write_archives(pages, folder), folder)
    return archive.look_up(pages, index, folder).select(F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest.nearest(table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def extract_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract(table(spark, source_dir, "pages"))


def remove_repeated_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the words that stay once every window of 20 words seen earlier in the corpus is gone."""
    left = repeated_windows.remove_repeated_windows(table(spark, source_dir, "documents"), width=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def compressed(vectors: DataFrame) -> DataFrame:
    """Hexadecimal codes of vectors, their errors, and the error of all vectors with the same label."""
    books = vector_codes.fit(vectors, parts=8, entries=16, rounds=6, scale=4096)
    coded = vector_codes.encode(vectors, books, keep="label")
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digits = ",".join(map(str, books.entries.ravel().tolist()))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(digits.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def compress_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight-part codes of every embedding."""
    return compressed(table(spark, source_dir, "embeddings"))
