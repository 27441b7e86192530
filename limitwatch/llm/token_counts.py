"""Count tokens with a byte-level BPE tokenizer, skipping merges where possible.

A vocabulary string does not always encode to one token, because the merge order may segment it
differently. Each vocabulary string is therefore tokenized once up front. Pre-tokens known to encode
to a single token count as one, and BPE merges run only on the rest.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from limitwatch.llm import tasks
from limitwatch.llm.arrays import segment_sums, to_bytes
from limitwatch.llm.tables import (
    select_id_and_text,
    read_corpus_table,
    resolve_tokenizer_path,
)
from limitwatch.llm.word_memo import (
    RaggedArray,
    WordCache,
    decode_words,
    load_word_tokenizer,
    split_words_with_whitespace,
)

TOKEN_LIMIT = 1024
_NEVER_MATCH_PATTERN = "(?!)"


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that BPE encodes as a single token."""
    tokenize = tokenizer.model.tokenize
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(string for string in vocabulary if len(tokenize(string)) == 1)


class TokenCounter:
    """Counts the tokens the tokenizer would produce. A special token in a text counts as one."""

    def __init__(self, path: str):
        self._tokenizer = load_word_tokenizer(path)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if self._tokenizer.normalizer or any(
            t.lstrip or t.single_word for t in added_tokens
        ):
            raise ValueError(
                f"{path} rewrites text before it merges, which is not supported"
            )
        special_tokens = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(
            "|".join(map(re.escape, special_tokens)) or _NEVER_MATCH_PATTERN
        )
        self._whole = find_single_token_strings(self._tokenizer)
        self._memo = WordCache(self._count_words)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words, word_offsets = split_words_with_whitespace(texts)
        return segment_sums(self._memo(words)[0], word_offsets)

    def _count_words(self, words: pa.Array) -> RaggedArray:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        counts = []
        for word in decode_words(words):
            non_special_parts = self._special.split(word)
            count = len(non_special_parts) - 1
            for part in non_special_parts:
                for pre_token, _ in pre_tokenize(part):
                    count += 1 if pre_token in self._whole else len(tokenize(pre_token))
            counts.append(count)
        return np.array(counts), np.arange(len(counts) + 1)


def count_tokens(
    documents: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `over_limit` (`n_tokens > limit`) per input row.

    Texts are counted without truncation or BOS/EOS tokens, and null text has zero tokens.
    Null and duplicate document ids pass through, other columns are ignored, and empty input
    produces empty output.
    """
    counter = documents.sparkSession.sparkContext.broadcast(
        TokenCounter(tokenizer_file)
    )

    def count_batch(batch: pa.RecordBatch) -> tasks.Columns:
        texts = batch["text"]
        return batch["doc_id"], np.diff(to_bytes(texts)[1]), counter.value.count(texts)

    texts = select_id_and_text(tasks.repartition_small_input(documents))
    counts = tasks.map_text_batches(
        texts, count_batch, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context length."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(documents, resolve_tokenizer_path(tokenizer), limit)
