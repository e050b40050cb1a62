"""Corpus queries that take ``(spark, data_dir)`` and run each operator with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ledgerspark.llm import (
    decontamination,
    digests,
    language_id,
    language_model,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    token_counts,
)
from ledgerspark.llm.corpus import in_fold, read_table
from ledgerspark.llm.pii_patterns import PATTERN_KINDS
from ledgerspark.llm.vocabulary import encode_corpus

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SHARDS = 24


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model fit on 6/7 of the corpus."""
    held_out = in_fold(7, 2)
    corpus = encode_corpus(read_table(spark, data_dir, "documents"), training=~held_out)
    model = language_model.fit_model(corpus, answer=True)
    return language_model.score_corpus(corpus, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.word_counts.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = language_id.identify_languages(
        docs, language_id.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how much of it fits within the token limit."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, COUNTING_TOKENIZER, TOKEN_LIMIT)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.pack_documents(docs, PACKING_TOKENIZER, END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = "sequence_id", "offset", "tier", "step_id", "device"
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by byte size.

    Changing the shard count requires a full reassignment, so ``grown_shard`` is null.
    """
    manifest = sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    labels = read_table(spark, data_dir, "labels").withColumnRenamed("quality", "label")
    scores = quality.score_quality(
        docs, quality.fit_neighbours(docs, labels.filter(~held_out))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ``doc_id`` in its near-duplicate component."""
    components = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's similarity digest from features that are rare in this corpus."""
    docs = read_table(spark, data_dir, "documents")
    return digests.fingerprint_documents(docs, digests.fit_entropy_ranks(docs))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each document contains a benchmark item or a variant of one."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, with counts and a hash of the pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    matches = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return size(F.filter(matches, lambda span: span.kind == kind)).cast("bigint")

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return pii.find_personal_data(docs, pii.fit_tagger(docs)).select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
