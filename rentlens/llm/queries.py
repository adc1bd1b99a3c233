"""Predefined corpus queries over a data directory with `documents`, `labels` and `embeddings`.

Each query is a function of `(spark, data_dir)`. Vocabularies are loaded from the directory set by
the TOKENIZER_DIR environment variable, which is only required on the submitting machine.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import byte_bpe
from rentlens.llm.collocations import mine_collocations
from rentlens.llm.embedding_dedup import near_duplicate_vectors
from rentlens.llm.filter_audit import FILTERS, audit_filters, flag_documents
from rentlens.llm.line_dedup import mark_duplicate_lines
from rentlens.llm.packing import pack_sequences
from rentlens.llm.quality import QualityModel, fit_quality_model, score_quality
from rentlens.llm.secret_scan import PATTERN_RULES, find_secrets
from rentlens.llm.sharding import write_shards
from rentlens.llm.simhash import near_duplicate_groups, simhash, with_clusters
from rentlens.llm.suffix_dedup import mark_repeats
from rentlens.llm.token_counts import count_tokens, read_merges
from rentlens.sources.scratch import materialize, scratch_folder
from rentlens.sources.tables import table_path

COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SHARD_BYTES = 32 << 20
SEQUENCE_TOKENS = 2048
# Approximate minimum size in bytes of a 50-word prose passage.
PASSAGE_BYTES = 250


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a full table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_path(name: str) -> Path:
    """Return the path of the named vocabulary file."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split used for evaluation."""
    return F.expr("crc32(string(doc_id)) % 3 = 1")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model on the labels outside the holdout split.

    The recorded length is the only metadata feature, to avoid penalising an entire source or
    language.
    """
    return fit_quality_model(docs, labels.filter(~is_held_out()), metadata=["n_chars"])


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents by token count, separating members of a SimHash cluster (distance <= 3)."""
    counted = count_tokens(docs, read_merges(vocabulary_path(COUNTING_VOCABULARY)))
    fingerprinted = counted.select(
        "doc_id", "source", "n_tokens", simhash("text").alias("value")
    )
    return pack_sequences(with_clusters(materialize(fingerprinted)), SEQUENCE_TOKENS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and near-duplicate group (distance <= 3)."""
    return near_duplicate_groups(read(spark, data_dir), shingle_words=3, max_distance=3)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over 512 tokens."""
    merges = read_merges(vocabulary_path(COUNTING_VOCABULARY))
    counted = count_tokens(read(spark, data_dir), merges, limit=512)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes removed per document as duplicate substrings of 400+ bytes, and hash the rest.

    Duplicate passages of 50 to 60 words fall below that threshold and are kept. `n_passage_bytes`
    includes them: it counts the bytes covered by duplicate substrings of at least `PASSAGE_BYTES`.
    """
    span_bytes_sql = "aggregate({}, 0L, (n, span) -> n + span.end - span.start) AS {}"
    marked = mark_repeats(
        read(spark, data_dir), min_bytes=400, also={"passages": PASSAGE_BYTES}
    )
    return marked.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        span_bytes_sql.format("repeated_spans", "n_removed"),
        "bigint(size(repeated_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        span_bytes_sql.format("passages", "n_passage_bytes"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 32 MiB of text, and return the shard assignments."""
    output_dir = scratch_folder(spark, "shards")
    sharded_docs, manifest = write_shards(
        read(spark, data_dir), output_dir, SHARD_BYTES
    )
    shard_stats = manifest.selectExpr(
        "shard", "depth", "n_docs AS shard_docs", "n_bytes AS shard_bytes", "oversized"
    )
    doc_stats = sharded_docs.selectExpr(
        "doc_id", "bigint(coalesce(octet_length(text), 0)) AS n_bytes", "shard"
    )
    return doc_stats.join(shard_stats, "shard").select(
        *doc_stats.columns, *shard_stats.columns[1:]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on non-holdout labels."""
    docs = read(spark, data_dir)
    scored = score_quality(
        docs, train_quality_model(docs, read(spark, data_dir, "labels"))
    )
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line blocks seen in an earlier document, and return the text and removal statistics."""
    return mark_duplicate_lines(read(spark, data_dir), name="edit").selectExpr(
        "doc_id",
        "edit.text",
        "bigint(size(edit.blocks)) AS n_blocks",
        "aggregate(edit.blocks, 0L, (total, block) -> total + block.n_lines) AS n_lines_removed",
        "bigint(coalesce(length(text) - length(edit.text), 0)) AS n_chars_removed",
        "array_min(edit.blocks.source_id) AS first_source_id",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document chunk in packed sequences of 2,048 tokens."""
    return pack_documents(read(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    tokenizer = byte_bpe.load_tiktoken_tokenizer(vocabulary_path(ENCODING_VOCABULARY))
    return byte_bpe.round_trip(read(spark, data_dir), tokenizer).selectExpr(
        "doc_id",
        "length(round_trip.packed_ids) DIV 4 AS n_tokens",
        "sha2(round_trip.packed_ids, 256) AS ids_sha256",
        "sha2(round_trip.decoded_bytes, 256) AS decoded_sha256",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label neighbour count (cosine similarity >= 0.93) and component."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"), threshold=0.93)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-only matches."""
    pattern_kinds = [rule.kind for rule in PATTERN_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return find_secrets(read(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of 2 to 4 words per language, with a minimum count of 30.

    `a` is the phrase count, `l` and `r` are the counts of the left and right parts of its
    lowest-scoring split, and `n` is the language's total word count.
    """
    return mine_collocations(
        read(spark, data_dir), F.coalesce("lang", F.lit("und"))
    ).selectExpr(
        "group AS lang",
        "bigint(rank) AS rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "group_words AS n",
        "score",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removed documents by language and label for every ordering of five filters.

    The filters are A (too short), B (repetitive), C (excessive uppercase), D (contains symbols)
    and E (exact duplicate).
    """
    label_aggs = F.expr("max(quality = 1) AS good"), F.expr("max(toxic = 1) AS toxic")
    labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    return audit_filters(
        flag_documents(read(spark, data_dir), ["lang"]).join(labels, "doc_id", "left"),
        dict(zip("ABCDE", map(F.col, FILTERS), strict=True)),
        part=F.coalesce("lang", F.lit("")),
        losses={"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
        separator="",
    ).drop("filter")
