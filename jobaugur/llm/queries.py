"""Jobs that run the corpus operators on a directory of tables. Each returns one row per document, with audit hashes.

The input tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``) and
``benchmark`` (``item_id``, ``text``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobaugur.llm.bpe import encode_documents
from jobaugur.llm.decontamination import find_contamination
from jobaugur.llm.fitting import is_held_out
from jobaugur.llm.language import fit_language_model, identify_language
from jobaugur.llm.minhash import SimilarityConfig
from jobaugur.llm.near_duplicates import near_duplicate_groups
from jobaugur.llm.pieces import tokenizer_path
from jobaugur.llm.pii import find_pii, fit_pii_tagger, generate_training_spans
from jobaugur.llm.pii_rules import KINDS
from jobaugur.llm.quality import THRESHOLD, fit_quality_model, score_quality
from jobaugur.llm.storage import new_scratch_path
from jobaugur.llm.token_files import read_token_files, write_token_files

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which is either a single file or a directory that is scanned recursively."""
    return spark.read.option("recursiveFileLookup", "true").parquet(
        f"{data_dir}/{name}.parquet"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files in ``folder``, read them back and return each document's offset and checksum."""
    folder = folder or new_scratch_path(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, folder, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), END_ID
    )
    stored_tokens = read_token_files(spark, folder, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark items, matching on 10-grams or on entire shorter items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = find_contamination(docs, benchmark).select(
        "doc_id", "contamination.*"
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter of the documents are ``held_out`` from training for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_held_out(F.col("doc_id"), folds=4, fold=2)
    scored = score_quality(docs, fit_quality_model(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document. The counts and the hash cover rule-based matches only."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tagged_docs = find_pii(docs, fit_pii_tagger(generate_training_spans(docs)))
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return _count(F.filter(rule_spans, lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    digest = F.sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return tagged_docs.select(
        "doc_id",
        *map(count_spans, KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the tokenization automaton, and hash both results."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_documents(
        docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=4)).drop("n_rows")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are ``held_out`` from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(F.col("doc_id"), folds=5, fold=0)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _count(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")
