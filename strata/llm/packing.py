"""Packing tokenised documents into training sequences of a fixed length.

Texts become token ids, longer documents are cut, and every piece gets a place in a sequence by
the sum-of-squares rule: put it where the squared numbers of open sequences per remaining gap
become smallest. That keeps gaps of all sizes in stock, so that later pieces fill them exactly.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved
from strata.llm.words import Texts, Words, find_words, hash_words, texts

END_ID = 0
# White space that can begin a word, as words end at ASCII white space only.
UNICODE_SPACES = [c.encode() for c in "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"]
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary:
    """A byte-level BPE vocabulary, from a file with a token in base64 and its id on every line."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)
        self.width[list(ranks.values())] = [len(token) for token in ranks]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once per process."""
    return Vocabulary(path)


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of many ranges, one range after the other."""
    total = np.cumsum(length)
    return np.repeat(start - total + length, length) + np.arange(total[-1] if len(total) else 0)


def _begins_with(data: np.ndarray, start: np.ndarray, heads: list[bytes]) -> np.ndarray:
    """Whether one of ``heads`` stands at each place of ``start``."""
    found = np.zeros(len(start), bool)
    maybe = np.flatnonzero(np.isin(data[start], [head[0] for head in heads]))
    for head in heads:
        at = maybe
        for i, byte in enumerate(head):
            at = at[data[np.minimum(start[at] + i, len(data) - 1)] == byte]
        found[at] = True
    return found


def encode_block(block: Texts, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of a block of texts, joined, and the bounds of every text's ids.

    No token reaches across the last white space before a word, so a text is cut there and each
    different part is encoded once. Where a word begins with white space of its own, a token can
    take that together with the white space before it, so there is no cut. Parts that begin a text
    are encoded by themselves, as they would run into the part before.
    """
    found = find_words(block.data, block.bounds)
    begins = block.bounds[:-1][np.diff(block.bounds) > 0]
    cuts = found.start[~np.isin(found.start, begins, assume_unique=True)]
    start = np.union1d(begins, cuts[~_begins_with(block.data, cuts, UNICODE_SPACES)] - 1)
    end = np.append(start[1:], len(block.data))
    is_first = np.isin(start, begins, assume_unique=True)

    inner = np.flatnonzero(~is_first)
    codes = hash_words(block.data, Words(start[inner], end[inner], inner))
    _, one, which = np.unique(codes, return_index=True, return_inverse=True)
    one = inner[one]
    size = end[one] - start[one]
    ids = words.encoding.encode_to_numpy(block.data[_ranges(start[one], size)].tobytes().decode()).astype(np.uint32)
    cuts = np.searchsorted(np.cumsum(words.width[ids]), np.cumsum(size), "right")
    firsts = [words.encoding.encode_ordinary(block.data[a:b].tobytes().decode()) for a, b in zip(start[is_first], end[is_first], strict=True)]

    ids = np.concatenate([ids, *(np.array(f, np.uint32) for f in firsts)])
    low, count = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    count[inner] = np.diff(cuts, prepend=0)[which]
    low[inner] = (cuts - np.diff(cuts, prepend=0))[which]
    count[is_first] = list(map(len, firsts))
    low[is_first] = (cuts[-1] if len(cuts) else 0) + np.cumsum(count[is_first]) - count[is_first]
    bounds = np.append(0, np.cumsum(count))[np.searchsorted(start, block.bounds)]
    return ids[_ranges(low, count)], bounds


def token_pieces(documents: DataFrame, ranks_path: str, *, length: int = 2048) -> DataFrame:
    """Every document's token ids and a final ``END_ID``, cut into pieces of at most ``length`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit). Only documents that do not fit are cut, and only their
    first piece may be shorter. Null and empty texts have the final id alone. Strings that look like
    special tokens are ordinary text.
    """
    documents = documents.select("doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks_path)
        for batch in batches:
            for block in texts(batch.column("text")):
                ids, bounds = encode_block(block, words)
                ids = np.insert(ids, bounds[1:], END_ID).astype("<u4")
                begin = bounds[:-1] + np.arange(len(bounds) - 1)
                total = np.diff(bounds) + 1
                pieces = -(-total // length)
                row, piece = np.repeat(np.arange(len(total)), pieces), _ranges(np.zeros(len(total), np.int64), pieces)
                first = (total - (pieces - 1) * length)[row]
                start = np.where(piece > 0, first + (piece - 1) * length, 0)
                size = np.where(piece > 0, length, first)
                at = (begin[row] + start) * 4
                raw = ids.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(row + block.first)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(size),
                        pa.array([raw[a:b] for a, b in zip(at, at + size * 4, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def sum_of_squares(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every item, placed in the given order."""
    open_bins = np.zeros(capacity + 1, np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    placed, offsets, bins = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), 0
    for item, size in enumerate(sizes.tolist()):
        # A bin that goes from gap g to g - size changes the sum of squares by 2 (n[g - size] - n[g] + 1).
        change = 2 * (open_bins[: capacity - size + 1] - open_bins[size:]) + 2
        change[open_bins[size:] == 0] = np.iinfo(np.int64).max
        change[0] = 1 - 2 * open_bins[size] if open_bins[size] else np.iinfo(np.int64).max
        change[-1] = 2 * open_bins[capacity - size] + 1 if size < capacity else 0
        gap = int(change.argmin()) + size
        if gap == capacity:
            target, bins = bins, bins + 1
        else:
            target = by_gap[gap].pop()
            open_bins[gap] -= 1
        placed[item], offsets[item] = target, capacity - gap
        if gap > size:
            by_gap[gap - size].append(target)
            open_bins[gap - size] += 1
    return placed, offsets


def pack(pieces: DataFrame, *, length: int = 2048, group_rows: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, each piece's place in a sequence of ``length`` tokens.

    Pieces are dealt by a hash of their document into groups of about ``group_rows``, which are packed
    by themselves, longest piece first. The few open sequences at a group's end are the only cost.
    """
    groups = max(1, round(pieces.count() / group_rows))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    columns = pieces.columns

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        bins, offsets = sum_of_squares(frame["length"].to_numpy(), length)
        return frame[columns].assign(sequence_id=(int(frame["_group"].iloc[0]) << 32) + bins, offset=offsets)

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return dealt.groupBy("_group").applyInPandas(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, ranks_path: str, *, length: int = 2048) -> DataFrame:
    """The training sequences of ``documents``: ``token_pieces`` with the place of each by ``pack``.

    A sequence is the ``ids`` of its pieces, joined in the order of ``offset``. ``ids_crc32`` is their checksum. Only
    the pieces' lengths are needed to place them, so the ids stay out of the packing and are joined to it afterwards.
    """
    pieces = token_pieces(documents, ranks_path, length=length)
    pieces = saved(pieces.withColumns({"ids_crc32": F.crc32("ids"), "_row": F.monotonically_increasing_id()}), "pieces")
    places = pack(pieces.select("_row", "doc_id", "piece", "length"), length=length).select("_row", "sequence_id", "offset")
    return pieces.join(places, "_row").drop("_row")
