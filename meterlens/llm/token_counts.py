"""Count byte-pair encoding (BPE) tokens without materialising them.

A word starts as one symbol per byte. A heap selects the adjacent pair with the lowest merge rank, and
the pair is merged in a linked list, until no merge applies. The token count is the initial symbol count
minus the number of merges. Each task caches the counts of the distinct text chunks it has seen.
"""

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from meterlens.llm.arrays import map_slices, segment_sums, split_before_spaces
from meterlens.llm.frames import spread, text_or_empty

# Per-task caches are cleared when they exceed the size limit. Strings over the length limit are never cached.
_MAX_CACHE_SIZE = 600_000
_MAX_CACHED_LENGTH = 64


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of the full text under a byte-level BPE `tokenizer.json`.

    The file is read on the driver. No BOS or EOS token is added, and each special token in the text
    counts as one. Null and empty texts have 0 tokens. A word of n bytes takes O(n log n) time, even
    for very long words. Rows are counted independently, so null or duplicate ids have no effect and
    no shuffle is needed.
    """
    broadcast_config = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_config(tokenizer_path)
    )

    @arrow_udf("long")
    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(**broadcast_config.value)
        for texts in batches:
            yield map_slices(counter.count_texts, texts)

    return spread(docs).withColumn("n_tokens", count_batch_tokens(text_or_empty()))


def read_tokenizer_config(path: str) -> dict:
    """Read `TokenCounter` arguments from a tokenizer file, rejecting options that would silently change counts."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    unsupported += [
        name
        for name in ("single_word", "lstrip", "rstrip")
        if any(token[name] for token in added_tokens)
    ]
    if any(
        " " in token["content"] or token["normalized"] and spec["normalizer"]
        for token in added_tokens
    ):
        unsupported.append("added tokens that hold spaces or are normalised")
    if unsupported:
        raise ValueError(
            f"{path} uses what cannot be counted: {', '.join(unsupported)}"
        )
    pairs = (
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    )
    return {
        "ranks": {pair: rank for rank, pair in enumerate(pairs)},
        "word_end": model.get("end_of_word_suffix") or "",
        "specials": [token["content"] for token in added_tokens],
        "splitting": json.dumps(
            spec
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        ),
    }


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges that apply to a word, breaking rank ties from the left. Mutates `symbols`."""
    get_rank, size = ranks.get, len(symbols)
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
        if rank is not None
    ]
    heapify(heap)
    # The empty string is the sentinel for both ends of the list and the tombstone for merged symbols.
    symbols.append("")
    prev_idx = list(range(-1, size))
    next_idx = list(range(1, size + 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        symbols[left] = merged = symbols[left] + symbols[right]
        symbols[right] = ""
        next_idx[left] = successor = next_idx[right]
        prev_idx[successor] = left
        if (rank := get_rank((symbols[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts BPE tokens, using the tokenizer file's normaliser and pre-tokenizer to split text into words."""

    def __init__(
        self,
        ranks: dict[tuple[str, str], int],
        word_end: str,
        specials: list[str],
        splitting: str,
    ):
        tokenizer = Tokenizer.from_str(splitting)
        self._ranks, self._word_end = ranks, word_end
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._between_specials = re.compile(
            "|".join(map(re.escape, sorted(specials, key=len)[::-1])) or "(?!)"
        ).split
        self._by_chunk: dict[str, int] = {}
        self._by_word: dict[str, int] = {}

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        chunks, indices, offsets = split_before_spaces(texts)
        get_cached = self._by_chunk.get
        counts = [
            get_cached(chunk) or self._count_chunk(chunk)
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        for cache in (self._by_chunk, self._by_word):
            if len(cache) > _MAX_CACHE_SIZE:
                cache.clear()
        return pa.array(segment_sums(np.array(counts, np.int64)[indices], offsets))

    def _count_chunk(self, chunk: str) -> int:
        parts = self._between_specials(chunk)
        count = len(parts) - 1
        for part in parts:
            for word, _ in self._words(self._normalise(part)):
                count += self._by_word.get(word) or self._count_word(word)
        if len(chunk) <= _MAX_CACHED_LENGTH:
            self._by_chunk[chunk] = count
        return count

    def _count_word(self, word: str) -> int:
        count = len(word) - count_merges(
            [*word[:-1], word[-1] + self._word_end], self._ranks
        )
        if len(word) <= _MAX_CACHED_LENGTH:
            self._by_word[word] = count
        return count
