"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, redact PII, and tokenize.

Each stage takes the session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns.

Every stage accepts nulls in any column, empty and very long texts, duplicate rows, an empty table and extra columns
with any name; see each stage's docstring for how they are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobaugur.llm.bpe import encode_documents
from jobaugur.llm.decontamination import decontaminate
from jobaugur.llm.near_duplicates import deduplicate
from jobaugur.llm.pieces import tokenizer_path
from jobaugur.llm.pii import fit_pii_tagger, generate_training_spans, redact_pii
from jobaugur.llm.quality import fit_quality_model, filter_by_quality
from jobaugur.llm.queries import WORD_TOKENIZER, read_corpus_table
from jobaugur.llm.storage import materialize
from jobaugur.session import get_or_create_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the compression classifier on the labelled documents and keep the documents it accepts.

    Null and empty texts give the classifier no evidence and are kept. If no document is labelled bad, all rows are
    kept. Duplicate rows are kept or dropped together.
    """
    return filter_by_quality(
        docs, fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the smallest id per group.

    Texts with no words and rows with a null id are kept. Rows that share an id are reduced to one.
    """
    return deduplicate(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists.

    No rows are dropped, and null texts remain null.
    """
    redacted_df = redact_pii(docs, fit_pii_tagger(generate_training_spans(docs)))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and the SHA-256 hash of the decoded text for each row.

    Null and empty texts produce no tokens. Duplicate rows are preserved.
    """
    encoded_df = encode_documents(
        docs, tokenizer_path(WORD_TOKENIZER), with_decoded=True
    )
    n_tokens = F.size("ids").cast("long")
    return encoded_df.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the result to Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(get_or_create_session("corpus pipeline"), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
