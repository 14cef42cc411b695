"""Queries that apply each corpus operator to a full table in a data directory, as functions of ``(spark, data_dir)``.

The results are reports for comparing runs, with counts and checksums in place of texts and token ids. Call the
operators directly to get the full output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm import quality, spans
from moodtide.llm.chat import format_conversations
from moodtide.llm.decontamination import Decontaminator
from moodtide.llm.encoding import resolve_tokenizer_path
from moodtide.llm.identifiers import PII_DETECTORS, find_identifiers
from moodtide.llm.neighbours import nearest_neighbours
from moodtide.llm.packing import tokenize_and_split_documents, pack_pieces
from moodtide.llm.rows import clean_utf8_text
from moodtide.llm.sanitisation import Sanitiser
from moodtide.llm.secret_samples import generate_labelled_samples
from moodtide.llm.secret_scan import (
    KNOWN_SECRET_PATTERNS,
    RandomnessModel,
    SecretScanner,
)
from moodtide.llm.sharding import assign_shards, shard_for_key
from moodtide.llm.simhash import SimHash
from moodtide.llm.tables import read_table
from moodtide.llm.token_counts import TokenCounter

TOKENIZER_FILENAME = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials and random-looking keys in each document."""
    docs = read_table(spark, data_dir, "documents")
    scanner = SecretScanner(RandomnessModel.fit(generate_labelled_samples(docs)))
    return _build_span_report(
        scanner.scan(docs), "secrets", list(KNOWN_SECRET_PATTERNS)
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each logged conversation that is not an earlier snapshot of another."""
    chats = format_conversations(read_table(spark, data_dir, "conversations"))
    return chats.withColumn(
        "trained_spans", _format_spans(F.col("trained_spans"), "start", "end")
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, every: int = 20, k: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % every == 0), vectors, k)


def shard_manifest(spark: SparkSession, data_dir: str, *, shards: int = 8) -> DataFrame:
    """Assign documents to equally weighted shards by id, and report each one's shard if one more were added."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned = assign_shards(records, F.col("doc_id"), [1] * shards)
    return assigned.withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), [1] * (shards + 1))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    components = SimHash().components(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, and flag the 25% whose labels were held out for evaluation."""
    features = quality.extract_features(read_table(spark, data_dir, "documents"))
    model = quality.QualityModel.fit_measured(
        features, read_positive_doc_ids(spark, data_dir)
    )
    scores = features.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        model.score_of(F.col("features")).alias("score"),
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII in each document, and the terms that could re-identify it."""
    sanitised = Sanitiser().sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return _build_span_report(
        sanitised, "findings", [detector.kind for detector in PII_DETECTORS]
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the benchmark items matched."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return (
        Decontaminator()
        .overlaps(docs, benchmark)
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("item_ids").cast("long").alias("n_items"),
            F.sha2(item_ids_csv, 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


def token_counts_after_masking(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, mask its PII, and update the count incrementally from those edits."""
    counter = TokenCounter(
        spark, resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    )
    masks = F.transform(
        F.reverse(spans.merge(find_identifiers(clean_utf8_text()))),
        lambda span: span.withField("replacement", spans.placeholder(span)),
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", masks.alias("masks")
    )
    return counter.edit(docs, F.col("masks")).select(
        "doc_id",
        "tokens_before",
        F.size("masks").alias("n_edits"),
        F.col("n_tokens").alias("tokens_after"),
        F.length(clean_utf8_text()).alias("chars_after"),
        "encoded_chars",
    )


def packing_plan(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its tokens."""
    pieces = build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    checksummed = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksummed, SEQUENCE_LENGTH)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into pieces that fit sequences of ``SEQUENCE_LENGTH`` tokens."""
    return tokenize_and_split_documents(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir),
        SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
    )


def read_positive_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document that has a positive quality label and is not held out."""
    return (
        read_table(spark, data_dir, "labels")
        .filter((F.col("quality") == 1) & ~_is_held_out())
        .select("doc_id")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _format_spans(span_array: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            span_array, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )


def _build_span_report(
    docs: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Serialise all spans, and add counts and a checksum for the base kinds (those matched by fixed patterns)."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    return docs.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(
            _format_spans(filter_by_kind(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col(spans_col), "kind", "start", "end").alias("spans"),
    )
