"""Queries that run each operator with production settings on the tables in a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import (
    byte_bpe,
    exact_dedup,
    language_model,
    mixing,
    paragraph_dedup,
    quality,
    secret_scan,
    simhash,
    vector_search,
)
from starsift.llm.corpus import Corpus

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 80% of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_documents(Corpus(spark, data_dir).documents, held_out)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace and mark the one to keep."""
    return exact_dedup.mark_duplicates(Corpus(spark, data_dir).documents)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for every 100th embedding."""
    vector = vector_search.to_fixed_point("embedding").alias("vector")
    vectors = Corpus(spark, data_dir).embeddings.select("vec_id", vector)
    queries = vectors.filter(F.col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return vector_search.search(
        vector_search.build_vector_index(vectors, k=10), queries
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of strong kinds.

    Spans of strong kinds cover the full match, so an assignment's span includes the key name.
    """
    strong_kinds = secret_scan.STRONG_KINDS

    def expand_span(span: Column) -> Column:
        start = F.when(span["kind"].isin(*strong_kinds), span["match_start"]).otherwise(
            span["start"]
        )
        precedence = F.array_position(F.lit(list(secret_scan.KINDS)), span["kind"])
        other_fields = [span[field].alias(field) for field in ("kind", "end", "linked")]
        return F.struct(
            start.alias("start"), precedence.alias("precedence"), *other_fields
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    findings = secret_scan.find_secrets(Corpus(spark, data_dir).documents)
    return findings.withColumn(
        "spans", F.sort_array(F.transform("spans", expand_span))
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda span: span["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality scores and whether it meets the threshold."""
    corpus = Corpus(spark, data_dir)
    scores = quality_by_source(corpus.documents, corpus.labels)
    score_columns = "quality", "text_quality", "host_quality", "path_quality"
    return scores.select(
        "doc_id", quality.meets_quality_threshold().alias("kept"), *score_columns
    )


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in an earlier document and return the cleaned text and removed spans."""
    cleaned = paragraph_dedup.remove_duplicate_passages(
        Corpus(spark, data_dir).documents
    )
    lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    spans = F.transform(
        "removed", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return cleaned.select(
        "doc_id",
        "shares_passage",
        F.size("removed").cast("long").alias("n_removed"),
        F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)
        .cast("long")
        .alias("removed_chars"),
        F.array_join(spans, ",").alias("removed_spans"),
        "text",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_documents(Corpus(spark, data_dir).documents).drop("packed_ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    plan = mixing.plan_mix(Corpus(spark, data_dir).documents, training_mixture())
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    marked = simhash.mark_near_duplicates(Corpus(spark, data_dir).documents)
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return marked.select("doc_id", hex_fingerprint, "component_id", "kept")


def quality_by_source(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents that have no URL, using ``source`` as the host and ``lang`` as the path."""
    return quality.score_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


def training_mixture() -> mixing.Mixture:
    """Return a 1.5x corpus mixture with round-robin weights 5, 2, 1 and up to 2 epochs per source."""
    return mixing.Mixture(
        mixing.round_robin_weights([5, 2, 1]), budget=1.5, max_epochs=2
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's packed token ids and their digests.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    encoded = byte_bpe.round_trip(
        docs.select("doc_id", "text"), byte_bpe.Vocabulary.read(path)
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )
