"""Predefined queries on a text corpus, each a function of ``(spark, data_dir)``.

The queries read the vocabularies in ``TOKENIZER_DIR`` and these Parquet tables in the data directory:

``documents``
    ``doc_id``, ``text`` and, where known, ``lang``.
``labels``
    ``doc_id`` and ``toxic`` (0 or 1) for a subset of the documents.
``pages``
    ``page_id``, ``url`` and the raw ``html``.
``embeddings``
    ``vec_id`` and ``embedding``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.llm.byte_bpe import ByteBpe
from flowwarden.llm.examples import is_held_out
from flowwarden.llm.language import LanguageModel
from flowwarden.llm.licenses import scan_licenses
from flowwarden.llm.minhash import MinHasher
from flowwarden.llm.near_duplicates import find_near_duplicates
from flowwarden.llm.neighbours import NeighbourSearch
from flowwarden.llm.packing import pack_documents
from flowwarden.llm.site_templates import extract_main_text
from flowwarden.llm.token_files import write_token_files
from flowwarden.llm.tokenizing import resolve_vocabulary_path
from flowwarden.llm.toxicity import THRESHOLD, ToxicityLearner
from flowwarden.session import scratch_folder, spread
from flowwarden.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main content as plain text, with its length in code points."""
    pages = extract_main_text(
        spread(read_table(spark, data_dir, "pages")).select("page_id", "url", "html")
    )
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Arrow token files and return each document's offset, token count and checksum."""
    documents = read_table(spark, data_dir, "documents")
    files = write_token_files(
        documents,
        scratch_folder(spark, "tokens"),
        resolve_vocabulary_path(TOKENIZER_FILE),
        end_id=2,
    )
    return files.documents().selectExpr(
        "doc_id", "start", "bigint(size(ids)) AS n_tokens", "ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% similarity and whether deduplication keeps it."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), MinHasher(min_percent=85)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    bpe = ByteBpe(spark, resolve_vocabulary_path(RANKS_FILE))
    round_tripped = _read_documents(spark, data_dir).select(
        "doc_id", bpe.round_trip("text").alias("coded")
    )
    return round_tripped.select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. Training excludes the 20% holdout set."""
    model = LanguageModel.fit(
        read_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    identified = _read_documents(spark, data_dir).select(
        "doc_id", model.identify("text").alias("result")
    )
    predictions = identified.select(
        "doc_id", is_held_out().alias("held_out"), "result.*"
    )
    return predictions.withColumnRenamed("lang", "lang_pred")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the full table for the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return NeighbourSearch(k=5).search(
        embeddings.filter(F.col("vec_id") % 50 == 0), embeddings
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Training excludes the labels of the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    model = ToxicityLearner().fit_by_id(
        read_table(spark, data_dir, "documents"), labels
    )
    scored = _read_documents(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, full-text licence match and embedded licence notices."""
    return scan_licenses(_read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return the sequence and offset of each document piece."""
    documents = read_table(spark, data_dir, "documents")
    sequences = pack_documents(
        documents, resolve_vocabulary_path(TOKENIZER_FILE), end_id=0
    )
    pieces = sequences.select("sequence_id", F.inline("pieces"))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))
