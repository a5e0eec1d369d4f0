"""Conversations as one training text each, with a loss mask over its tokens.

A conversation is rendered as a whole and tokenised once, with offsets. The
spans of assistant texts are then intersected with the token spans by binary
search, so that exactly their tokens count for the loss.

Template: every turn is `<|turn|>ROLE<|text|>TEXT<|end|>`. The three control
strings are tokens of their own, so no token reaches over their edges. Where a
role or text itself holds `<|`, with any number of backslashes between the two
characters, one more backslash goes in; reading takes it out again. No control
string can therefore come from a conversation's own words, and all other text
stays as it was.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType
from tokenizers import AddedToken, Tokenizer, processors

TURN, TEXT, END = CONTROL = ("<|turn|>", "<|text|>", "<|end|>")
ASSISTANT = "assistant"
TOKENIZER_FILE = "byte_bpe_50k.json"
# Characters tokenised at once; offsets take far more memory than their text.
CHUNK_CHARS = 1 << 20


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def load_tokenizer(definition: str) -> Tokenizer:
    """A byte-level tokenizer with the control strings added and offsets untrimmed."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([AddedToken(c, normalized=False) for c in CONTROL])
    return tokenizer


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text, and where the assistant's texts are in it."""
    parts, spans, length = [], [], 0
    for turn in turns:
        head, text = f"{TURN}{escape(turn['role'] or '')}{TEXT}", escape(turn["text"] or "")
        if turn["role"] == ASSISTANT and text:
            spans.append((length + len(head), length + len(head) + len(text)))
        parts += [head, text, END]
        length += len(head) + len(text) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    turns = [turn.removesuffix(END).split(TEXT, 1) for turn in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def loss_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """True for every token that overlaps one of the sorted, disjoint spans."""
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    mask = np.zeros(len(starts), bool)
    if spans:
        begin, end = np.array(spans).T
        for a, b in zip(np.searchsorted(ends, begin, "right"), np.searchsorted(starts, end, "left")):
            mask[a:b] = True
    return mask


def _chunks(rendered: list[tuple[str, list]]) -> Iterator[list[tuple[str, list]]]:
    chunk, size = [], 0
    for text, spans in rendered:
        chunk.append((text, spans))
        size += len(text)
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def format_conversations(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per conversation: `conv_id`, `formatted`, `token_ids` and `loss_mask`.

    `conversations` has (conv_id, turn, role, text), a row per turn in any order.
    Turns are put in order; equal turn numbers follow role and text, and repeated
    rows are turns of their own. A NULL role or text is empty; rows with a NULL
    conv_id form one conversation. A conversation is one row of the result, so it
    has to fit into a task's memory; its turns are gathered per task first.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = conversations.sparkSession.sparkContext.broadcast(file.read())
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")))).alias("turns"))
    schema = turns.select("conv_id").schema.add("formatted", "string").add(
        "token_ids", ArrayType(IntegerType())).add("loss_mask", ArrayType(BooleanType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor has one core for this task
        tokenizer = load_tokenizer(shared.value)
        for batch in batches:
            first = 0
            for chunk in _chunks([render(t) for t in batch.column(1).to_pylist()]):
                encoded = tokenizer.encode_batch([text for text, _ in chunk], add_special_tokens=False)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(chunk)), pa.array([text for text, _ in chunk], pa.string()),
                    pa.array([e.ids for e in encoded], pa.list_(pa.int32())),
                    pa.array([loss_mask(e.offsets, s) for e, (_, s) in zip(encoded, chunk)], pa.list_(pa.bool_()))],
                    names=["conv_id", "formatted", "token_ids", "loss_mask"])
                first += len(chunk)

    return turns.mapInArrow(encode, schema)


def masked_texts(tokenizer: Tokenizer, token_ids: list[int], mask: list[bool]) -> list[str]:
    """What the loss sees: the text of every run of masked tokens, unescaped."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.array(mask, np.int8), [0]])))
    return [unescape(tokenizer.decode(token_ids[a:b], skip_special_tokens=False)) for a, b in zip(edges[::2], edges[1::2])]


def conversation_digests(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Read formatted conversations back, for audits against their source.

    Per conversation: its number of turns, a hash over them (role, line feed,
    text, line feed), the number of characters that the loss mask covers, a hash
    over those, and the length of the formatted text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = formatted.sparkSession.sparkContext.broadcast(file.read())
    schema = formatted.select("conv_id").schema.add("n_turns", "long").add("turns", "string").add("loss", "string").add(
        "formatted_chars", "long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        for batch in batches:
            texts, ids, masks = (batch.column(i).to_pylist() for i in (1, 2, 3))
            turns = [parse(text) for text in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(map(len, turns), pa.int64()),
                pa.array(["".join(f"{role}\n{text}\n" for role, text in t) for t in turns], pa.string()),
                pa.array(["".join(masked_texts(tokenizer, i, m)) for i, m in zip(ids, masks)], pa.string()),
                pa.array(map(len, texts), pa.int64())], names=["conv_id", "n_turns", "turns", "loss", "formatted_chars"])

    texts = formatted.select("conv_id", "formatted", "token_ids", "loss_mask").mapInArrow(read, schema)
    return texts.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        "formatted_chars")
