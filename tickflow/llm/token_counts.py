"""Exact token counts of whole texts without encoding most of their words.

Byte-pair merges are run once over the vocabulary itself to prove which of its
strings encode alone as one token.  A pre-token found among them counts one; the
library merges only the others.

Null and empty texts have no tokens.  Rows are never dropped or combined.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickflow.llm.texts import flat_bytes, segment_sums, with_text_result
from tickflow.llm.tokens import BytePairs, Remembered, special_strings, split_pieces

COUNTS = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])


@lru_cache(maxsize=4)
def whole_tokens(path: str) -> frozenset[str]:
    """The vocabulary strings that the merges turn into a single token."""
    pairs = BytePairs(path)
    return frozenset(s for s in pairs.tokenizer.get_vocab(with_added_tokens=False) if len(pairs.merge(s)) == 1)


@lru_cache(maxsize=4)
def _piece_counts(path: str) -> Remembered:
    pairs, whole = BytePairs(path), whole_tokens(path)

    def count(piece: bytes) -> int:
        text = piece.decode()
        words = pairs.pre_tokens(text)
        if words is None:
            return len(pairs.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(1 if w in whole else len(pairs.merge(w)) for w in words)

    return Remembered(count)


def count_texts(texts: pa.Array, path: str) -> np.ndarray:
    """The number of tokens of each text."""
    coded, bounds = split_pieces(texts, special_strings(path))
    counts = _piece_counts(path).look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
    return segment_sums(np.array(counts, np.int64)[coded.indices.to_numpy()], bounds)


def with_token_counts(docs: DataFrame, path: str, into: str = "counts", text: str = "text") -> DataFrame:
    """Append a struct of each text's UTF-8 bytes and tokens under the tokenizer file ``path``."""
    return with_text_result(
        docs, lambda texts: [np.diff(flat_bytes(texts)[1]), count_texts(texts, path)], COUNTS, into, text)
