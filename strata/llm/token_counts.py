"""Token counts of whole texts under a SentencePiece BPE model.

Byte-pair encoding joins, again and again, the neighbouring pair of symbols
whose joined piece ranks best. No piece of such a vocabulary holds a word
marker after a letter, so a text falls into pre-tokens that merge on their own.
The distinct pre-tokens of a batch are held as one ragged array of symbols; each
pass applies the best-ranked pair of every pre-token at once, and a pre-token
without a pair left leaves the array with its count of surviving symbols.

Defined results: NULL and empty texts have 0 bytes and 0 tokens; repeated rows
are counted one by one; other columns pass through unless they are named like a
result, which replaces them.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "▁"  # how pieces spell a blank
MODEL_FILE = "piece_bpe_32k.model"
# Pre-tokens of more symbols are merged one at a time with a heap: a pass over
# the ragged array costs its length, which would be quadratic for one huge word.
LONG_PRETOKEN = 256
_NO_PAIR = np.iinfo(np.int64).max


class PieceMerger:
    """The merge table of a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        if processor.normalize(" A  ﬁ ") != f"{MARK}{MARK}A{MARK}{MARK}ﬁ{MARK}":
            raise ValueError("the model must keep texts as they are, with a leading blank added")
        special = (processor.is_control, processor.is_unknown, processor.is_byte)
        pieces = {processor.id_to_piece(i): processor.get_score(i)
                  for i in range(processor.get_piece_size()) if not any(f(i) for f in special)}
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("pieces must not span words")
        symbols = dict.fromkeys([*pieces, *(c for p in pieces for c in p)])
        self.ids = {s: i for i, s in enumerate(symbols)}
        self.unknown = len(self.ids)
        # Tokens that a surviving symbol stands for: itself, or its bytes.
        self.cost = np.array([1 if s in pieces else len(s.encode()) for s in symbols] + [0])
        order = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        joins = {}
        for piece, score in pieces.items():
            for cut in range(1, len(piece)):
                a, b = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if a is not None and b is not None:
                    joins[a * (self.unknown + 1) + b] = (order[score], self.ids[piece])
        self.joins = joins
        self.pairs = np.array(sorted(joins), np.int64)
        self.ranks = np.array([joins[k][0] for k in self.pairs.tolist()], np.int64)
        self.joined = np.array([joins[k][1] for k in self.pairs.tolist()], np.int32)
        # ASCII bytes that no longer piece holds stand alone wherever they are.
        inner = {c for p in pieces if len(p) > 1 for c in p}
        self.alone = np.array([i < 128 and i != 32 and chr(i) not in inner for i in range(256)])
        points = [ord(s) for s in self.ids if len(s) == 1]
        self.by_point = np.full(0x110000, self.unknown, np.int32)
        self.by_point[points] = [self.ids[chr(p)] for p in points]
        self.by_point[32] = self.ids[MARK]

    def _heap_count(self, symbols: list[int], loose: int) -> int:
        """Merge one long pre-token, best pair first and leftmost among equals."""
        width, after = self.unknown + 1, list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(symbols):
                a, b = symbols[i], symbols[after[i]]
                if found := self.joins.get(a * width + b):
                    heapq.heappush(heap, (found[0], i, a, b, found[1]))

        for i in range(len(symbols)):
            offer(i)
        while heap:
            _, i, a, b, whole = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= len(symbols) or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = whole, -1, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return loose + int(self.cost[[s for s in symbols if s >= 0]].sum())

    def counts(self, pretokens: pa.Array) -> np.ndarray:
        """Tokens of each distinct pre-token."""
        text = pretokens.cast(pa.large_string())
        sizes = pc.utf8_length(text).to_numpy().astype(np.int64)
        points = np.frombuffer("".join(text.to_pylist()).encode("utf-32-le"), np.uint32)
        symbols = self.by_point[points]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        # Characters outside the vocabulary become one token for each byte.
        width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        out = np.bincount(owner, np.where(symbols == self.unknown, width, 0), len(sizes)).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        for i in np.flatnonzero(sizes > LONG_PRETOKEN):
            out[i] = self._heap_count(symbols[starts[i]:starts[i] + sizes[i]].tolist(), out[i])
        short = (sizes <= LONG_PRETOKEN)[owner]
        symbols, owner = symbols[short], owner[short]
        while len(symbols):
            keys = symbols[:-1].astype(np.int64) * (self.unknown + 1) + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            fits = (self.pairs[at] == keys) & (owner[1:] == owner[:-1])
            place = np.arange(len(keys))
            best = np.full(len(symbols), _NO_PAIR)
            best[:-1][fits] = (self.ranks[at[fits]] << 32) | place[fits]
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lowest = np.minimum.reduceat(best, first)
            merge = lowest != _NO_PAIR
            left = lowest[merge] & 0xFFFFFFFF
            symbols[left] = self.joined[at[left]]
            lengths = np.diff(np.append(first, len(symbols)))
            stay = np.repeat(merge, lengths)
            np.add.at(out, owner[~stay], self.cost[symbols[~stay]])
            stay[left + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        return out

    def count_texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and tokens of each text."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        size = pc.binary_length(column).to_numpy().astype(np.int64)
        # The model puts a blank before every text that isn't empty, and reads
        # its own marker in a text as a blank.
        blank = pa.array(np.where(size > 0, " ", ""), pa.large_string())
        plain = pc.binary_join_element_wise(blank, pc.replace_substring(column, MARK, " "),
                                           pa.scalar("", pa.large_string()))
        _, offsets, data = plain.cast(pa.large_binary()).buffers()
        bounds = np.frombuffer(offsets, np.int64)[plain.offset:plain.offset + len(plain) + 1]
        if bounds[-1] == bounds[0]:
            return size, np.zeros(len(size), np.int64)
        flat = np.frombuffer(data, np.uint8)[:bounds[-1]]
        blanks, alone = flat == 32, self.alone[flat]
        cut = blanks | alone
        cut[1:] &= ~blanks[:-1] | alone[1:]
        cut[1:] |= alone[:-1]
        cut[bounds[:-1][size > 0]] = True
        starts = np.flatnonzero(cut)
        edges = np.append(starts, len(flat))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), data])
        coded = words.dictionary_encode()
        tokens = self.counts(coded.dictionary)[coded.indices.to_numpy()]
        total = np.concatenate([[0], np.cumsum(tokens)])
        at = np.searchsorted(starts, bounds)
        return size, total[at[1:]] - total[at[:-1]]


def count_tokens(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` to `docs`, dropping its text column.

    The model file is read once, on the driver, and travels with the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    kept = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens")]
    source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string").alias("__text"))
    schema = source.drop("__text").schema.add("n_bytes", "long").add("n_tokens", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = PieceMerger(model)
        for batch in batches:
            n_bytes, n_tokens = merger.count_texts(batch.column(len(kept)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(n_bytes), pa.array(n_tokens)],
                                             names=[*kept, "n_bytes", "n_tokens"])

    return source.mapInArrow(count, schema)


def token_counts(spark: SparkSession, sf_dir: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of `limit`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
