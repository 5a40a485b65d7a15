"""Pack tokenised documents into as few training sequences of fixed length as possible.

Documents longer than a sequence are cut; everything else stays whole.  The
pieces are dealt to blocks of bounded size.  Each block starts from a best-fit
packing and improves it by local search between underfull sequences: a document
moves, or is exchanged for one or two others, whenever that raises the sum of
squared fills, until the emptiest sequences are empty.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kosha.session import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Pieces packed together; more pieces mean less waste and longer tasks.
BLOCK_PIECES = 20_000
#: Sequences in a row that may resist emptying before the search ends.
PATIENCE = 30
#: Characters of white space in a row.
LONG_GAP = 50_000
_PIECE = "array<struct<piece:int,start:long,length:int,ids_crc32:long>>"
#: How byte-level vocabularies split a text before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes that stand for themselves in the words of such a vocabulary; the others follow from code point 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers, equal to those of the ``tokenizers`` library.

    That library spends most of its time on offsets, which nobody asks for
    here.  Plain byte-level vocabularies are therefore merged by ``tiktoken``,
    which gives the same ids in a quarter of the time; texts that hold special
    tokens or very long runs of white space, which overflow its stack, and
    other kinds of tokenizer go through ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._merge = self._byte_level()

    def _byte_level(self) -> tiktoken.Encoding | None:
        kind = json.loads(self._tokenizer.to_str())
        split, model = kind["pre_tokenizer"] or {}, kind["model"]
        if (kind["normalizer"] or kind["post_processor"] or model["type"] != "BPE" or split.get("type") != "ByteLevel"
                or split["add_prefix_space"] or not split["use_regex"]):
            return None
        hidden = [b for b in range(256) if b not in _SHOWN]
        byte = {chr(b): b for b in _SHOWN} | {chr(256 + n): b for n, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in word): i for word, i in model["vocab"].items() if word not in self._special}
        return tiktoken.Encoding(name="byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> bytes:
        if self._merge is None or any(s in text for s in self._special) or (len(text) > LONG_GAP and re.search(rf"\s{{{LONG_GAP}}}", text)):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self._merge.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


@cache
def encoder(path: str) -> Encoder:
    return Encoder(path)


def cuts(n: int, size: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document of ``n`` tokens: only the first may be short."""
    first = n if n <= size else n % size or size
    return [(0, first), *((s, size) for s in range(first, n, size))]


def pack(lengths: list[int], size: int = SEQUENCE_TOKENS, patience: int = PATIENCE) -> list[list[int]]:
    """Numbers of the pieces in each sequence: best fit, then local search between underfull sequences."""
    bins: list[list[int]] = []
    room: dict[int, list[int]] = {}  # bins by free tokens
    free_sizes = 0  # bit f is set while some bin has f tokens free
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        n = lengths[i]
        fits = free_sizes >> n
        if fits:
            free = n + (fits & -fits).bit_length() - 1
            b = room[free].pop()
            if not room[free]:
                free_sizes &= ~(1 << free)
            bins[b].append(i)
        else:
            free, b = size, len(bins)
            bins.append([i])
        if free > n:
            room.setdefault(free - n, []).append(b)
            free_sizes |= 1 << free - n
    return _empty_some(bins, lengths, size, patience)


def _empty_some(bins: list[list[int]], lengths: list[int], size: int, patience: int) -> list[list[int]]:
    """Local search: shift tokens from the emptiest sequence to fuller ones until it is empty or nothing helps."""
    least = -(-sum(lengths) // size)
    fill = [sum(lengths[i] for i in b) for b in bins]
    under = sorted((b for b in range(len(bins)) if fill[b] < size), key=fill.__getitem__)
    left, stuck, at = len(bins), 0, 0
    while left > least and stuck < patience and at < len(under) - 1:
        giver, at = under[at], at + 1
        gained = True
        while bins[giver] and gained:
            gained = False
            for taker in reversed(under[at:]):
                if fill[taker] < size and bins[taker] and _shift(bins, fill, lengths, giver, taker, size):
                    gained = True
                    if not bins[giver]:
                        break
        left, stuck = (left - 1, 0) if not bins[giver] else (left, stuck + 1)
    return [b for b in bins if b]


def _shift(bins, fill, lengths, giver: int, taker: int, size: int) -> bool:
    """The exchange that fills ``taker`` most: a document moves, or one or two come for one of its own."""
    free = size - fill[taker]
    own = bins[giver]
    offers = [(lengths[i], (i,)) for i in own] + [
        (lengths[i] + lengths[j], (i, j)) for n, i in enumerate(own) for j in own[n + 1:]]
    back = [(0, ()), *((lengths[i], (i,)) for i in bins[taker])]
    best = max(((n - m, -len(given) - len(got), given, got) for n, given in offers for m, got in back
                if 0 < n - m <= free and (got or len(given) == 1)), default=None)
    # fuller sequences take from emptier ones, so every shift raises the sum of squared fills
    if not best or fill[taker] + best[0] <= fill[giver]:
        return False
    n, _, given, got = best
    bins[giver] = [i for i in own if i not in given] + list(got)
    bins[taker] = [i for i in bins[taker] if i not in got] + list(given)
    fill[giver] -= n
    fill[taker] += n
    return True


def pack_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT,
                   block: int = BLOCK_PIECES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where every piece of every document goes: one row per piece.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (place in the
    sequence, without gaps from 0).  ``end`` follows every document, so a NULL
    or empty text is one piece of one token.  Repeated rows are packed each.
    Other columns are ignored.  ``packed_sequences`` builds the sequences.
    """

    @F.pandas_udf(_PIECE)
    def pieces(texts: pd.Series) -> pd.Series:
        encode, stop, out = encoder(tokenizer), end.to_bytes(4, "little"), []
        for text in texts:
            ids = encode(text or "") + stop
            out.append([{"piece": k, "start": s, "length": n, "ids_crc32": zlib.crc32(memoryview(ids)[4 * s:4 * (s + n)])}
                        for k, (s, n) in enumerate(cuts(len(ids) // 4, size))])
        return pd.Series(out)

    cut = materialize(documents.select(F.col(id_column).alias("doc_id"), F.inline(pieces(F.col(text_column))))
                      .withColumn("row", F.monotonically_increasing_id()), "pieces")
    short = cut.where(F.col("length") < size)
    n_blocks = max(1, -(-short.count() // block))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)  # the same packing if the task runs again
        lengths, number, offset = rows["length"].tolist(), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for n, members in enumerate(pack(lengths, size)):
            at = 0
            for i in members:
                number[i], offset[i] = n, at
                at += lengths[i]
        return rows.assign(sequence_id=int(rows["block"].iloc[0]) << 32 | number, offset=offset).drop(columns=["block", "row"])

    schema = "doc_id long, piece int, start long, length int, ids_crc32 long, sequence_id long, offset long"
    packed = (short.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(n_blocks))).groupBy("block")
              .applyInPandas(place, schema))
    whole = cut.where(F.col("length") == size).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (-1 - F.col("row")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(whole)


def packed_sequences(documents: DataFrame, places: DataFrame, tokenizer: str, end: int = END_OF_DOCUMENT,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``sequence_id`` and ``ids`` of every packed sequence, for documents with unique ids."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        encode = encoder(tokenizer)
        return pd.Series([np.r_[np.frombuffer(encode(t or ""), "<u4").astype(np.int32), np.int32(end)] for t in texts])

    tokens = documents.select(F.col(id_column).alias("doc_id"), ids(F.col(text_column)).alias("ids"))
    cut = tokens.join(places, "doc_id").select(
        "sequence_id", "offset", F.slice("ids", F.col("start").cast("int") + 1, F.col("length").cast("int")).alias("ids"))
    joined = cut.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return joined.select("sequence_id", F.flatten("parts.ids").alias("ids"))


def packed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)
    return packed.withColumn("length", F.col("length").cast("long"))
