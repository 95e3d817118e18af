"""Queries that run each operator on a full table with production settings, returning digests for large values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from tillhouse.llm import byte_bpe, packing, pii
from tillhouse.llm.learned_partitions import nearest_neighbours
from tillhouse.llm.line_dedup import drop_shared_lines
from tillhouse.llm.pii_rules import KINDS
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.sharding import assign_shards, document_size, text_group
from tillhouse.llm.simhash import cluster_near_duplicates
from tillhouse.llm.token_ids import ID_BYTES, resolve_tokenizer_file
from tillhouse.llm.top_k import highest_scores
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.7
IS_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the training split (two thirds of the labels). The rest is held out to evaluate the classifier."""
    return read_table(spark, tables_dir, "labels").filter(f"not ({IS_HELD_OUT})")


def build_packed_layout(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in 4096-token sequences, with a checksum in place of its token IDs."""
    tokenizer = packing.DocumentTokenizer(
        resolve_tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT, by_word=True
    )
    pieces = packing.tokenize_into_pieces(documents, tokenizer, SEQUENCE_TOKENS)
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def learned_partition_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every 20th embedding."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings, k=20)


def pattern_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``build_packed_layout`` on all documents."""
    return build_packed_layout(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class, and whether its label was held out from training."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored_df = score_toxicity(
        documents, fit_toxicity(documents, read_training_labels(spark, tables_dir))
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} as held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) as predicted",
    )


def pii_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the counts and digest of each document's rule-based spans, plus all spans including the tagger's."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    serialize_spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return pii.find_pii(
        documents, pii.fit_pii_tagger(pii.label_by_rules(documents))
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base_spans, span -> span.kind = '{kind}'))) as n_{kind}"
            for kind in KINDS
        ),
        f"sha2({serialize_spans_sql.format('base_spans')}, 256) as base_sha256",
        f"{serialize_spans_sql.format('spans')} as spans",
    )


def simhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its connected component at Hamming distance up to 4."""
    clustered_df = cluster_near_duplicates(
        read_table(spark, tables_dir, "documents"), shingle_words=4, max_distance=4
    )
    return clustered_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) as fingerprint",
        "component_id",
    )


def minimax_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign documents to 8 shards balanced by byte size, keeping identical texts in the same shard."""
    stats_df = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        document_size().alias("size"),
        expr("crc32(coalesce(text, '')) as text_crc32"),
        text_group().alias("text_group"),
    )
    sharded_df = assign_shards(
        stats_df, 8, col("size"), col("text_group"), col("doc_id")
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def exact_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th embedding, with components quantized to steps of 1/256."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return highest_scores(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5, scale=256
    )


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.round_trip(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks
    ).selectExpr(
        "doc_id",
        f"length(token_ids) div {ID_BYTES} as n_tokens",
        "sha2(token_ids, 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each document after dropping lines of 10 or more characters that appear in an earlier document."""
    deduped_df = drop_shared_lines(
        read_table(spark, tables_dir, "documents"), min_length=10, min_documents=2
    )
    return deduped_df.selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped_lines)) as n_dropped",
        "sha2(coalesce(text, ''), 256) as kept_sha256",
    )


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each document after removing all bytes covered by a repeated 400-byte substring."""
    deduped_df = remove_repeats(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), length=400
    )
    return deduped_df.selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) as n_bytes",
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) as n_removed",
        "bigint(size(removed)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )
