"""Retrieves the regulatory rulebook passages most relevant to each alert using BM25.

Relevant guidance depends on an alert's text, not on customer-specific numbers, so alerts are
deduplicated into one query per ``wording``: the set of words in rule, detail and evidence,
excluding any that contain a digit. Long words are tokenized into character 4-grams, which matches
"structuring" with "structured" without language-specific stemming. Short words such as "PEP" are
matched exactly.

Terms are counted in the task that reads the passage, so the index is built without a shuffle. The
query-passage cross product is never materialized or shuffled. Instead, queries are broadcast in
batches to the index partitions, and each task returns only its top passages.
"""

import math

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs, quote_literal
from ledgersift.learning.shards import TERM_LENGTH, count_terms, top_passages_per_shard
from ledgersift.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    skew_join,
    union_all,
)
from ledgersift.operators.lineage import keep_and_measure, materialize
from ledgersift.operators.ranking import top_n_per_group

PASSAGE_WORDS = 100
# Words in at least this fraction of queries are common (``stock``). This only affects performance.
STOCK_SHARE = 0.01
# Approximate number of terms per query batch. The index is scanned once per batch.
BLOCK_TERMS = 500_000

PASSAGE_KEYS = ["doc_id", "passage_no"]
_PASSAGE_PATTERN = quote_literal(rf"(?:\S++\s*+){{1,{PASSAGE_WORDS}}}+")
_WORD_PATTERN = quote_literal(r"(?<![\p{L}\p{N}])\p{L}++(?!\p{N})")
_N_TERMS = f"greatest(length(word) - {TERM_LENGTH - 1}, 1)"
_INDEX_ENTRY_SCHEMA = "struct<term: string, count: int, length: int>"


def attach_rulebook_context(
    alerts: DataFrame, documents: DataFrame, n_passages: int = 3
) -> DataFrame:
    """Join each alert to its top ``n_passages`` passages, with their rank in ``place``.

    An alert that shares no term with any passage appears once, with null passage columns.
    """
    words = _extract_words("concat_ws(' ', rule, detail, evidence)")
    tokenized = alerts.select(
        "*",
        *named_exprs(words=f"array_distinct({words})", wording=_hash_words("words")),
    )
    queries = tokenized.selectExpr("array_sort(words) AS words").distinct()
    query_words = queries.select(
        "*", *named_exprs(wording=_hash_words("words"))
    ).selectExpr("wording", "explode(words) AS word")
    top_passages = retrieve_top_passages(
        materialize(query_words), documents, n_passages
    )
    return skew_join(tokenized.drop("words"), top_passages, ["wording"], "left").drop(
        "wording"
    )


def retrieve_top_passages(
    query_words: DataFrame, documents: DataFrame, n_passages: int
) -> DataFrame:
    """Return the top passages for each query, given one row per ``wording`` and ``word``.

    Most queries consist of a common phrase (``stock``) and a few rare words (``own``), such as a
    name. Each common phrase is scored once. A passage can only rank in a query's top k if it
    matches one of the rare words or is in the common phrase's top k, so the result is identical to
    scoring every query-passage pair.
    """
    min_common_count = max(
        2, STOCK_SHARE * query_words.select("wording").distinct().count()
    )
    word_flags = query_words.groupBy("word").agg(
        *named_exprs(is_stock=f"count(*) >= {min_common_count}")
    )
    query_parts = materialize(
        skew_join(query_words, word_flags, ["word"])
        .groupBy("wording")
        .agg(
            *named_exprs(
                stock_words="array_sort(collect_list(IF(is_stock, word, NULL)))",
                own_words="array_sort(collect_list(IF(is_stock, NULL, word)))",
            )
        )
        .select(
            "*",
            *named_exprs(
                stock=_hash_words("stock_words"), own=_hash_words("own_words")
            ),
        )
    )
    phrases = query_parts.selectExpr(
        "stack(2, stock, stock_words, own, own_words) AS (phrase, words)"
    )
    query_terms = materialize(
        _terms(phrases.distinct().selectExpr("phrase", "explode(words) AS word"))
        .groupBy("phrase", "term")
        .agg(*named_exprs(weight=f"sum(1 / {_N_TERMS})"))
    )
    index, idf, mean_length = _build_index(
        documents, query_terms.select("term").distinct()
    )
    weights = skew_join(query_terms, idf, ["term"]).select(
        "phrase", "term", *named_exprs(weight="weight * rarity")
    )
    query_parts = materialize(_with_query_terms(query_parts, weights))
    candidates = _find_candidate_passages(index, mean_length, query_parts, n_passages)
    search_keys = query_parts.selectExpr(
        "wording", "explode(array(stock, search)) AS search"
    )
    scores = (
        skew_join(search_keys, candidates, ["search"])
        .groupBy("wording", *PASSAGE_KEYS)
        .agg(*named_exprs(points="max(points)"))
    )
    top_passages = materialize(_top_k_per_key(scores, "wording", n_passages))
    texts = _extract_passage_text(documents, top_passages)
    return skew_join(
        top_passages.withColumnRenamed("points", "relevance"), texts, PASSAGE_KEYS
    )


def _split_passages(documents: DataFrame) -> DataFrame:
    split_expr = f"posexplode(regexp_extract_all(text, {_PASSAGE_PATTERN}, 0)) AS (passage_no, passage)"
    return documents.selectExpr("doc_id", split_expr)


def _extract_passage_text(documents: DataFrame, top_passages: DataFrame) -> DataFrame:
    """Extract the text of ``top_passages`` only, so that no other text flows downstream."""
    passage_ids, n_passages = keep_and_measure(
        top_passages.select(*PASSAGE_KEYS).distinct()
    )
    doc_ids = broadcast_if_small(passage_ids.select("doc_id").distinct(), n_passages)
    passages = _split_passages(skew_join(documents, doc_ids, ["doc_id"], "left_semi"))
    return skew_join(
        passages, broadcast_if_small(passage_ids, n_passages), PASSAGE_KEYS, "left_semi"
    )


def _build_index(
    documents: DataFrame, terms: DataFrame
) -> tuple[DataFrame, DataFrame, float]:
    """Return per-passage term frequencies, per-term IDF (``rarity``) and the mean passage length.

    Only ``terms`` are indexed, unless there are too many to send to the executors, in which case
    every term is indexed.
    """
    collected_terms = [term for (term,) in terms.take(BROADCAST_ROWS + 1)]
    vocabulary = collected_terms if len(collected_terms) <= BROADCAST_ROWS else None
    passages = _split_passages(documents).select(
        *PASSAGE_KEYS,
        *named_exprs(length="length(passage)", words=_extract_words("passage")),
    )
    schema = (
        f"{passages.drop('words').schema.toDDL()}, terms array<{_INDEX_ENTRY_SCHEMA}>"
    )
    index, (n_passages, mean_length) = keep_and_measure(
        passages.mapInArrow(lambda batches: count_terms(batches, vocabulary), schema),
        "struct(count(*), coalesce(avg(length), 1))",
    )
    index = _merge_duplicate_ids(index.drop("length"))
    postings = index.selectExpr("explode(terms.term) AS term")
    idf_expr = f"ln(1 + ({n_passages} - count(*) + 0.5D) / (count(*) + 0.5D))"
    return (
        index,
        postings.groupBy("term").agg(*named_exprs(rarity=idf_expr)),
        mean_length,
    )


def _merge_duplicate_ids(index: DataFrame) -> DataFrame:
    """Merge the index entries of documents that share an ID, so no passage is ranked twice."""
    id_counts = index.where("passage_no = 0").groupBy("doc_id").count()
    duplicate_ids, n_duplicates = keep_and_measure(
        id_counts.where("count > 1").select("doc_id")
    )
    if not n_duplicates:
        return index
    duplicate_ids = broadcast_if_small(duplicate_ids, n_duplicates)
    merged = (
        skew_join(index, duplicate_ids, ["doc_id"], "left_semi")
        .selectExpr(*PASSAGE_KEYS, "inline(terms)")
        .groupBy(*PASSAGE_KEYS, "term", "length")
        .agg(*named_exprs(count="int(sum(count))"))
        .groupBy(*PASSAGE_KEYS)
        .agg(*named_exprs(terms="collect_list(struct(term, count, length))"))
    )
    return union_all(
        [skew_join(index, duplicate_ids, ["doc_id"], "left_anti"), materialize(merged)]
    )


def _with_query_terms(parts: DataFrame, weights: DataFrame) -> DataFrame:
    """Attach weighted terms to each query. Queries with the same terms share a ``search`` key."""
    term_lists = weights.groupBy("phrase").agg(
        *named_exprs(terms="sort_array(collect_list(struct(term, weight)))")
    )
    for part in ("stock", "own"):
        parts = skew_join(parts, term_lists.toDF(part, f"{part}_terms"), [part], "left")
    return parts.select(
        "wording",
        *named_exprs(
            search="md5(to_json(struct(stock, own_terms)))",
            stock="hex(stock)",
            stock_terms="coalesce(stock_terms, array())",
            own_terms="coalesce(own_terms, array())",
        ),
    )


def _find_candidate_passages(
    index: DataFrame, mean_length: float, parts: DataFrame, count: int
) -> DataFrame:
    """Return each common phrase's top passages, plus those that may outrank them for a query."""
    queries, n_terms = keep_and_measure(
        parts.drop("wording").dropDuplicates(["search"]),
        "coalesce(sum(size(stock_terms) + size(own_terms) + 1), 1)",
    )
    n_batches = math.ceil(n_terms / BLOCK_TERMS)
    if n_batches > 1:
        # Common phrases are deduplicated within a batch, so fewer batches may be enough.
        size_expr = f"max(size(stock_terms)) * least(count(*), {n_batches}) + sum(size(own_terms) + 1)"
        sizes = queries.groupBy("stock").agg(*named_exprs(n_terms=size_expr))
        n_batches = math.ceil(sizes.selectExpr("sum(n_terms)").first()[0] / BLOCK_TERMS)
    schema = (
        f"{index.select(*PASSAGE_KEYS).schema.toDDL()}, search string, points double"
    )

    def search_index(query_batch: DataFrame) -> DataFrame:
        phrases = query_batch.groupBy("stock").agg(
            *named_exprs(
                terms="first(stock_terms)",
                variants="collect_list(struct(search, own_terms))",
            )
        )
        phrases_bc = index.sparkSession.sparkContext.broadcast(phrases.collect())
        shard_hits = index.mapInArrow(
            lambda batches: top_passages_per_shard(
                batches, phrases_bc.value, count, mean_length
            ),
            schema,
        )
        top_hits = materialize(_top_k_per_key(shard_hits, "search", count))
        phrases_bc.destroy()
        return top_hits

    query_batches = (
        queries.where(f"pmod(hash(search), {n_batches}) = {i}")
        for i in range(n_batches)
    )
    return union_all(map(search_index, query_batches))


def _top_k_per_key(df: DataFrame, key: str, count: int) -> DataFrame:
    return top_n_per_group(df, [key], "points DESC, doc_id, passage_no", count)


def _hash_words(words: str) -> str:
    return f"unhex(md5(array_join(array_sort({words}), ' ')))"


def _extract_words(text: str) -> str:
    return f"regexp_extract_all(lower({text}), {_WORD_PATTERN}, 0)"


def _terms(words: DataFrame) -> DataFrame:
    ngram_starts = words.selectExpr("*", f"explode(sequence(1, {_N_TERMS})) AS at")
    return ngram_starts.selectExpr("*", f"substring(word, at, {TERM_LENGTH}) AS term")
