"""Exact token counting that skips BPE merges for pre-tokens known to be a single token."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgersift.llm.arrays import RaggedArray
from ledgersift.llm.chunks import ChunkCache
from ledgersift.llm.corpus import VALID_TEXT
from ledgersift.llm.tasks import MEGABYTE, map_blocks, share


def find_whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Tokenize each vocabulary string and return those that encode as a single token.

    Vocabulary membership is not enough: a string may only occur as a subword, or an earlier
    merge may split it differently.
    """
    model = tokenizer.model
    word_suffix = model.end_of_word_suffix or ""
    strings = {entry.removesuffix(word_suffix) for entry in tokenizer.get_vocab(False)}
    return frozenset(string for string in strings if len(model.tokenize(string)) == 1)


class TokenCounter:
    """Counts tokens as its tokenizer would, with a fast path based on ``find_whole_tokens``."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            t.normalized or t.lstrip or t.rstrip or t.single_word for t in added_tokens
        ):
            raise ValueError("added tokens must match exactly as they are written")
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._tokenizer = tokenizer
        self._whole = find_whole_tokens(tokenizer)

    def count(self, strings: list[str]) -> pa.Array:
        """Return the number of tokens in each string, counting each special token as one."""
        normalizer = self._tokenizer.normalizer
        whole_tokens = self._whole
        normalize = normalizer.normalize_str if normalizer else str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        counts = []
        for string in strings:
            segments = self._added.split(string)
            n_tokens = len(segments) - 1
            for segment in segments:
                for pre_token, _ in pre_tokenize(normalize(segment)):
                    n_tokens += (
                        1 if pre_token in whole_tokens else len(tokenize(pre_token))
                    )
            counts.append(n_tokens)
        return pa.array(counts, pa.int32())


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, the UTF-8 length ``n_bytes`` and ``n_tokens`` for each row.

    No BOS or EOS token is added and no text is truncated. Null text is treated as empty, ids may
    be null or duplicated, and empty input produces empty output.
    """
    cache_bc = share(docs.sparkSession, ChunkCache(TokenCounter(tokenizer).count))

    def count_block(block: pa.RecordBatch) -> dict:
        counts, offsets = cache_bc.value.apply(block["text"])
        return {
            "doc_id": block["doc_id"],
            "n_bytes": pc.binary_length(block["text"]),
            "n_tokens": RaggedArray(counts.to_numpy().astype(np.int64), offsets).sums(),
        }

    text_df = docs.selectExpr("bigint(doc_id) AS doc_id", f"{VALID_TEXT} AS text")
    return map_blocks(
        text_df, count_block, "doc_id long, n_bytes long, n_tokens long", 8 * MEGABYTE
    )
