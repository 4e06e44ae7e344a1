"""Pack tokenised documents into training sequences of a fixed length by best-two-fit.

Documents are tokenised where they lie.  Then only the lengths of their pieces are
dealt out anew, at random or in a given order, so every task packs long and short
pieces of the whole collection, however its files are sorted.  Each task packs its
pieces window by window; what leaves room in a sequence waits for the next window,
so only the last few sequences of a task can have room left.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.storage import read_collection, saved

SEQUENCE = 1024
END_OF_TEXT = 2
SPREAD = 20_000  # pieces that one task packs
WINDOW = 2_000  # pieces of a given order that are packed together
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}  # stays whole wherever a text holds it
# How the vocabulary splits text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE from a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def tokens_of(text: str | None, vocabulary: tiktoken.Encoding) -> np.ndarray:
    """The token ids of a whole text and the end of text."""
    return np.array([*vocabulary.encode(text or "", allowed_special="all"), END_OF_TEXT], dtype="<u4")


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: whole if it fits, else full pieces after a shorter first one."""
    first = length if length <= size else length % size or size
    return [(0, first)] + [(at, size) for at in range(first, length, size)]


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece.

    A sequence takes the longest pieces that fit.  If room is left, its shortest
    piece makes way for the two waiting pieces that fill the wider gap best, where
    they fill it better than it did.
    """
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    for i in range(len(lengths) - 1, -1, -1):
        waiting[lengths[i]].append(i)
    there = sum(1 << n for n, pieces in enumerate(waiting) if pieces)  # one bit for each length that waits
    longest = lambda limit, bits: (bits & ((2 << limit) - 1)).bit_length() - 1
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)

    def take(n: int) -> int:
        nonlocal there
        piece = waiting[n].pop()
        if not waiting[n]:
            there &= ~(1 << n)
        return piece

    number = 0
    while there:
        room, chosen = size, []
        while room and (n := longest(room, there)) > 0:
            chosen.append(take(n))
            room -= n
        if room and there:
            shortest = int(lengths[chosen[-1]])
            gap, best = room + shortest, (shortest, 0, 0)
            a = longest(gap - 1, there)
            while a > 0 and 2 * a > best[0] and best[0] < gap:
                rest = there if len(waiting[a]) > 1 else there & ~(1 << a)
                b = longest(min(gap - a, a), rest)
                if b > 0:
                    best = max(best, (a + b, a, b))
                a = longest(a - 1, there)
            if best[1]:
                back = chosen.pop()
                chosen += [take(best[1]), take(best[2])]
                waiting[shortest].append(back)
                there |= 1 << shortest
        at = 0
        for piece in chosen:
            sequence[piece], offset[piece] = number, at
            at += int(lengths[piece])
        number += 1
    return sequence, offset


def _tokenise(batches: Iterator[pa.RecordBatch], tokenizer: str, size: int, short: bool) -> Iterator[pa.RecordBatch]:
    vocabulary, key = load_tokenizer(tokenizer), TaskContext.get().partitionId() << 32
    kind = "<u2" if short and vocabulary.max_token_value < 1 << 16 else "<u4"
    for batch in batches:
        for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
            rows: list[tuple] = []
            for doc_id, at, text in zip(part.column("doc_id").to_pylist(), part.column("at").to_pylist(), part.column("text")):
                tokens = tokens_of(text.as_py(), vocabulary).astype(kind)
                for k, (start, n) in enumerate(cut(len(tokens), size)):
                    rows.append((key, at, doc_id, k, start, n, tokens[start : start + n].tobytes()))
                    key += 1
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=["key", "at", "doc_id", "piece", "start", "length", "ids"]
            )


def _widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give ids of 16 bits their full 32 bits back."""
    for batch in batches:
        ids, lengths = batch.column("ids"), batch.column("length").to_pylist()
        wide = [np.frombuffer(x, dtype=f"<u{len(x) // n}").astype("<u4").tobytes() for x, n in zip(ids.to_pylist(), lengths)]
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(wide, pa.binary()))


def pack_in_windows(lengths: np.ndarray, size: int, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces, their sequence numbers and their offsets, window by window.

    Pieces of sequences with room left wait for the next window, unless they are
    half a window: then nothing nearby fills them.  The sequences of a window are
    numbered by the mean place of their tokens.
    """
    waiting, number = np.empty(0, dtype=np.int64), 0
    for at in range(0, len(lengths), window):
        pieces = np.concatenate([waiting, np.arange(at, min(at + window, len(lengths)))])
        sequence, offset = best_two_fit(lengths[pieces], size)
        filled = np.bincount(sequence, lengths[pieces])
        ready = filled == size
        if at + window >= len(lengths) or 2 * np.count_nonzero(~ready[sequence]) > window:
            ready[:] = True
        order = np.argsort(np.where(ready, np.bincount(sequence, lengths[pieces] * pieces) / filled, np.inf), kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(number, number + len(order))
        done = ready[sequence]
        yield pieces[done], place[sequence[done]], offset[done]
        waiting, number = pieces[~done], number + np.count_nonzero(ready)


def _place(batches: Iterator[pa.RecordBatch], size: int, window: int | None) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()), ("length", pa.int64())]))
    keys, lengths = rows.column("key").to_numpy(), rows.column("length").to_numpy()
    first = TaskContext.get().partitionId() << 32
    for pieces, sequence, offset in pack_in_windows(lengths, size, window or max(len(lengths), 1)):
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[pieces], first + sequence, offset)], names=["key", "sequence_id", "offset"])


def _pieces(docs: DataFrame, tokenizer: str | None, size: int, order: str | None, short: bool = False) -> DataFrame:
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    at = F.col(order) if order else F.lit(None)
    return docs.select("doc_id", "text", at.cast("long").alias("at")).mapInArrow(
        partial(_tokenise, tokenizer=tokenizer, size=size, short=short),
        "key long, at long, doc_id long, piece int, start long, length long, ids binary",
    )


def _packed(pieces: DataFrame, size: int, ordered: bool) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and ``offset``."""
    pieces = saved(pieces, "token-pieces")
    tasks = -(-pieces.count() // SPREAD) or 1
    by = [F.col("at") if ordered else F.xxhash64("key"), F.col("key")]
    dealt = pieces.select("key", "length", "at").repartitionByRange(tasks, *by).sortWithinPartitions(*by).select("key", "length")
    places = dealt.mapInArrow(
        partial(_place, size=size, window=WINDOW if ordered else None), "key long, sequence_id long, offset long"
    )
    return pieces.join(places, "key")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE, order: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, sequence_id, offset, ids``.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers; the
    pieces of a sequence, by ``offset``, follow each other without gaps.  Every
    document ends with token 2, so an empty or NULL text is one token long.
    ``tokenizer`` is a rank file that all executors can read, by default the
    byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names.  With
    ``order``, a column of whole numbers, the sequences by ``sequence_id`` follow
    the documents in that order, window by window.
    """
    # Ids are written and shuffled in 16 bits where the vocabulary allows it.
    packed = _packed(_pieces(docs, tokenizer, size, order, short=True), size, order is not None)
    packed = packed.select("doc_id", "piece", "start", "length", "sequence_id", "offset", "ids")
    return packed.mapInArrow(_widen, packed.schema)


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = _pieces(read_collection(spark, data_dir, "documents"), None, SEQUENCE, None)
    # The checksum stands in for the ids before the pieces are written.
    packed = _packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE, False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
