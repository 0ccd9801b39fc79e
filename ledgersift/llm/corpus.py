"""Read the corpus tables and define a document key that handles duplicate and null ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.operators.joins import broadcast_if_small
from ledgersift.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Composite document key of two non-null bigints. Rows share a key only if id and text both match.
KEY_COLUMNS = ["id_key", "text_key"]
KEY_SCHEMA = "id_key bigint, text_key bigint"
ID_KEY = f"coalesce(bigint(doc_id), {2**63 - 1})"
TEXT_KEY = "xxhash64(text, text IS NULL, doc_id IS NULL)"
KEY_EXPRS = [f"{ID_KEY} AS id_key", f"{TEXT_KEY} AS text_key"]

# Text expressions for operators: nulls become empty, and the result is bytes or valid UTF-8.
TEXT_BYTES = "binary(coalesce(text, ''))"
VALID_TEXT = "make_valid_utf8(coalesce(text, ''))"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def in_fold(n_folds: int, fold: int) -> str:
    """Return a SQL predicate for whether ``doc_id`` hashes to ``fold``; null ids are in no fold."""
    return f"(crc32(binary(string(doc_id))) % {n_folds} <=> {fold})"


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, used to size downstream tasks."""
    return docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in ``keys``, preserving all columns."""
    return _filter_by_key(docs, keys, "left_semi")


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in ``keys``, preserving all columns."""
    return _filter_by_key(docs, keys, "left_anti")


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str
) -> tuple[DataFrame, Column]:
    """Join annotations to documents on ``KEY_COLUMNS``, as one struct with a collision-free name.

    Returns the joined DataFrame and the struct column. Adaptive query execution can split a
    skewed key.
    """
    alias = "_" * max(map(len, docs.columns)) + "note"
    condition = F.expr(
        f"{ID_KEY} <=> {alias}.id_key AND {TEXT_KEY} <=> {alias}.text_key"
    )
    return docs.join(
        annotations.select(F.struct("*").alias(alias)), condition, how
    ), F.col(alias)


def _filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = keys.select(*KEY_COLUMNS)
    return join_annotations(docs, broadcast_if_small(keys, keys.count()), how)[0]
