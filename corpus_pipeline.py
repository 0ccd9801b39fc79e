"""Pipeline that converts raw documents into packed training sequences, persisting each stage.

Every stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. Null and empty texts pass all filters and
are packed as a single EOS token. Ids may be null, duplicate rows that contain words are reduced
to one, and empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.llm.chunks import make_tokenizer_loader
from ledgersift.llm.corpus import read_corpus_table
from ledgersift.llm.decontamination import drop_contaminated
from ledgersift.llm.near_duplicates import drop_near_duplicates
from ledgersift.llm.packing import pack_documents
from ledgersift.llm.queries import PACKING_TOKENIZER, TOXICITY_HELD_OUT
from ledgersift.llm.repeated_bytes import strip_repeated_bytes
from ledgersift.llm.toxicity import drop_toxic
from ledgersift.session import new_checkpoint_path
from ledgersift.sources.filesystem import (
    claim_directory,
    is_write_complete,
    list_directory,
)


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_toxic(docs, labels.where(f"NOT {TOXICITY_HELD_OUT}"))


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def strip_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated 200-byte spans and drop documents that have no other content."""
    return strip_repeated_bytes(docs)


def filter_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their segments, packed into 1,024-token sequences."""
    segments = pack_documents(docs, make_tokenizer_loader(PACKING_TOKENIZER))
    return segments.selectExpr("*", "crc32(ids) AS ids_crc32")


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", filter_near_duplicates),
    ("repeated_bytes", strip_repeats),
    ("decontamination", filter_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed segments.

    Each stage writes Parquet to its own subdirectory of ``output_dir``, which the next stage reads.
    ``output_dir`` defaults to a new path under the shared checkpoint directory. To resume after
    the last completed stage, rerun with the same directory and unchanged input tables. Nothing is
    overwritten: partial output is left in place and the retry gets a numeric suffix.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "corpus")
    if not claim_directory(spark, output_dir, str(sf_dir)):
        raise ValueError(f"{output_dir} holds the stages of other tables")
    df = read_corpus_table(spark, sf_dir, "documents")
    is_reusable = True
    for name, stage in STAGES:
        *prior_dirs, path = _list_attempt_dirs(spark, output_dir, name)
        is_reusable = (
            is_reusable
            and bool(prior_dirs)
            and is_write_complete(spark, prior_dirs[-1])
        )
        if is_reusable:
            path = prior_dirs[-1]
        else:
            writer = stage(spark, df, sf_dir).write
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(path)
        df = spark.read.parquet(path)
    return df


def _list_attempt_dirs(spark: SparkSession, output_dir: str, stage: str) -> list[str]:
    """Return a stage's existing attempt directories, followed by the path for the next attempt."""
    existing = list_directory(spark, output_dir)
    names = [stage]
    while names[-1] in existing:
        names.append(f"{stage}-{len(names) + 1}")
    return [f"{output_dir}/{name}" for name in names]
