"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory, from which it reads
only the labels or the benchmark. Every stage except the last preserves the input columns.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.batches import configure_arrow_batch_size
from moodtide.llm.decontamination import Decontaminator
from moodtide.llm.encoding import resolve_tokenizer_path
from moodtide.llm.packing import tokenize_and_split_documents, pack_pieces
from moodtide.llm.quality import QualityModel
from moodtide.llm.queries import (
    EOS_TOKEN_ID,
    SEQUENCE_LENGTH,
    TOKENIZER_FILENAME,
    read_positive_doc_ids,
)
from moodtide.llm.rows import pack_row, unpack_row
from moodtide.llm.sanitisation import Sanitiser
from moodtide.llm.simhash import SimHash
from moodtide.llm.tables import read_table
from moodtide.sources.workspace import materialize, release

# By the last stage the executor heaps have grown to their maximum size, leaving little memory for Python workers.
ENCODER_MEMORY_BYTES = 16 * 2**20


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the positively labelled ones.

    Null texts and texts with no words are dropped, and duplicate rows are kept or dropped together. If there are no
    positive labels, all rows are kept.
    """
    configure_arrow_batch_size(spark)
    return QualityModel.fit(docs, read_positive_doc_ids(spark, sf_dir)).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each group of exact or near duplicates. Texts with no words form one group."""
    configure_arrow_batch_size(spark)
    return SimHash().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    configure_arrow_batch_size(spark)
    return Decontaminator().decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in the text and update ``n_chars``. No rows are dropped, and rows without PII are unchanged."""
    masked_df = Sanitiser().sanitise(pack_row(docs, text=F.col("text")))
    masked_row = F.col("row").withField("text", F.col("sanitised"))
    if "n_chars" in docs.columns:
        masked_row = masked_row.withField(
            "n_chars", F.length("sanitised").cast(docs.schema["n_chars"].dataType)
        )
    return unpack_row(
        masked_df.withColumn(
            "row", F.when(F.size("findings") > 0, masked_row).otherwise(F.col("row"))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and their position in a packed sequence.

    A null or empty text yields only the EOS token. ``packing.assemble_sequences`` concatenates and pads the pieces.
    """
    configure_arrow_batch_size(spark)
    pieces = tokenize_and_split_documents(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
        ENCODER_MEMORY_BYTES,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_LENGTH)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared directory.

    A stage's files are released once the next stage's output is written. An empty table produces no pieces.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.tables).write.parquet(
        arguments.output
    )
