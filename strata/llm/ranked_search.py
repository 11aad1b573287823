"""The best documents for every query text, ranked by the words they share.

Scores are a matrix product: query weights by words, times word impacts by documents. Queries are
taken in small groups, and the words that a group holds are cut into tiles. Documents pass by in tiles,
too, so that every product is one of two small dense matrices. All numbers are integers held as
floats, and tiles are cut so that no sum over one reaches 2^53, which keeps scores exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import saved
from strata.llm.words import find_words, hash_words, lower_ascii, texts

_TERM_BYTES = np.array([chr(b).isalnum() for b in range(128)] + [True] * 128)
_TILE_QUERIES = 64
_TILE_WORDS = 4096
_TILE_DOCUMENTS = 1024
_PASS_BYTES = 32 << 20
_EXACT = 1 << 53
_MOST_IMPACT = 10**6


class Tile(NamedTuple):
    """Some words (as sorted places in the vocabulary) and their weights in a group of queries.

    Entry i says that query ``first`` + ``row[i]`` gives the word ``words[column[i]]`` the weight ``weight[i]``.
    No query's sum over the tile can reach 2^53.
    """

    first: int
    words: np.ndarray
    row: np.ndarray
    column: np.ndarray
    weight: np.ndarray


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of rows as the first row's number, the code of every term, and each row's first term.

    Terms are the longest runs of ASCII letters and digits and of characters beyond ASCII, with A-Z in lower case.
    """
    for block in texts(column):
        data = lower_ascii(block.data)
        words = find_words(data, block.bounds, _TERM_BYTES)
        yield block.first, hash_words(data, words), words.bounds


def _counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For every document with terms how many it has, and which terms of the (sorted) vocabulary how often."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(shared.value)
        for batch in batches:
            for first, codes, bounds in _terms(batch.column("text")):
                n = np.diff(bounds)
                at = np.searchsorted(shared.value, codes)
                known = np.flatnonzero(shared.value[np.minimum(at, size - 1)] == codes) if size else np.zeros(0, np.int64)
                row = np.searchsorted(bounds, known, "right") - 1
                cells, times = np.unique(row * size + at[known], return_counts=True)
                starts = pa.array(np.searchsorted(cells, np.arange(len(n) + 1) * size), pa.int32())
                table = pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(n)),
                        pa.array(n.astype(np.int64)),
                        pa.ListArray.from_arrays(starts, pa.array((cells % max(size, 1)).astype(np.int32))),
                        pa.ListArray.from_arrays(starts, pa.array(times.astype(np.int64))),
                    ],
                    ["doc_id", "n", "terms", "times"],
                )
                yield table.filter(pa.array(n > 0))

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n long, terms array<int>, times array<long>")


def _tiles(query: np.ndarray, word: np.ndarray, weight: np.ndarray) -> list[Tile]:
    """Cut the queries' vocabulary into tiles, from one entry for each query and word."""
    most = (_EXACT - 1) // _MOST_IMPACT
    while (heavy := weight > most).any():  # such a word is entered again, in another tile
        query, word = (np.concatenate([x, x[heavy]]) for x in (query, word))
        weight = np.concatenate([np.minimum(weight, most), weight[heavy] - most])
    _, copy = np.unique(np.stack([query, word]), axis=1, return_inverse=True)
    order = np.argsort(copy, kind="stable")
    copy[order] = np.arange(len(order)) - np.searchsorted(copy[order], copy[order])

    tiles = []
    order = np.lexsort((word, copy, query // _TILE_QUERIES))
    query, word, weight, copy = (x[order] for x in (query, word, weight, copy))
    low = 0
    while low < len(query):
        first = query[low] // _TILE_QUERIES * _TILE_QUERIES
        high = int(np.searchsorted(query // _TILE_QUERIES, first // _TILE_QUERIES, "right"))
        high = low + int(np.searchsorted(copy[low:high], copy[low], "right"))
        # All entries of one word stay together: a tile ends before the word that would make it too large or too heavy.
        words, start = np.unique(word[low:high], return_index=True)
        heaviest = np.maximum.reduceat(weight[low:high], start)
        n = max(1, min(_TILE_WORDS, int(np.searchsorted(np.cumsum(heaviest), most, "right"))))
        high = low + int(start[n]) if n < len(words) else high
        words, column = np.unique(word[low:high], return_inverse=True)
        tiles.append(Tile(int(first), words, query[low:high] - first, column, weight[low:high]))
        low = high
    return tiles


def _best(query: np.ndarray, doc_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """The places of each query's ``k`` best entries: highest scores first, equal ones by ascending id."""
    order = np.lexsort((doc_id, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def _search(counts: DataFrame, tiles: list[Tile], n_documents: int, n_terms: int, k: int) -> DataFrame:
    """Each partition's ``k`` best documents of every query."""
    shared = counts.sparkSession.sparkContext.broadcast(tiles)

    def impacts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, word and impact of every entry of the batch."""
        n = batch.column("n").to_numpy()
        sizes = np.diff(batch.column("terms").offsets.to_numpy())
        length = 25 + 75 * n * n_documents // n_terms
        document = np.repeat(np.arange(len(n)), sizes)
        times = batch.column("times").flatten().to_numpy()
        return document, batch.column("terms").flatten().to_numpy(), 10**9 * times // (1000 * times + 8 * length[document])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3
        for whole in batches:
            for low in range(0, whole.num_rows, _TILE_DOCUMENTS):
                batch = whole.slice(low, _TILE_DOCUMENTS)
                document, word, impact = impacts(batch)
                ids = batch.column("doc_id").to_numpy()
                for first, group in groupby(shared.value, lambda tile: tile.first):
                    scores = np.zeros((_TILE_QUERIES, len(ids)), np.int64)
                    for tile in group:
                        weights = np.zeros((_TILE_QUERIES, len(tile.words)))
                        weights[tile.row, tile.column] = tile.weight
                        at = np.minimum(np.searchsorted(tile.words, word), len(tile.words) - 1)
                        known = tile.words[at] == word
                        table = np.zeros((len(tile.words), len(ids)))
                        table[at[known], document[known]] = impact[known]
                        scores += (weights @ table).astype(np.int64)
                    # Only entries that reach a query's k-th best score can be among its best; ties all stay until ids decide.
                    least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.zeros(len(scores), np.int64)
                    query, at = np.nonzero(scores >= np.maximum(least, 1)[:, None])
                    new = first + query, ids[at], scores[query, at]
                    chosen = _best(*new, k)
                    best = [np.concatenate([x, y[chosen]]) for x, y in zip(best, new, strict=True)]
                chosen = _best(*best, k)
                best = [x[chosen] for x in best]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query", "doc_id", "score"])

    return counts.mapInArrow(multiply, "query long, doc_id long, score long")


def best_documents(documents: DataFrame, queries: DataFrame, *, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every query; equal scores by ascending ``doc_id``.

    ``queries`` has ``item_id`` and ``text``; rows of one ``item_id`` are one query (equal rows count once). Returns
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. A word counts the more, the fewer documents hold it,
    and the more, the larger its share of a document is. Null texts have no words; rows without an id are left out.

    Queries may be many: their texts are handled in passes of about 32 MB over all documents.
    """
    queries = queries.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    passes = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _PASS_BYTES
    found = None
    for number in range(passes):
        some = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        result = _one_pass(documents, some, k)
        found = result if found is None else found.unionByName(result)
    return found


def _one_pass(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    items = queries.toArrow().combine_chunks()
    ids, row_of = np.unique(items.column("item_id").to_numpy(), return_inverse=True)
    codes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for chunk in items.column("text").chunks:
        for first, found, bounds in _terms(chunk):
            codes.append(found)
            rows.append(np.repeat(row_of[first : first + len(bounds) - 1], np.diff(bounds)))
    vocabulary, word = np.unique(np.concatenate(codes), return_inverse=True)
    cells, times = np.unique(np.concatenate(rows) * len(vocabulary) + word, return_counts=True)

    counts = saved(_counts(documents, vocabulary), "term-counts")
    n_documents, n_terms = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("documents")).toArrow()
    documents_with = np.zeros(len(vocabulary), np.int64)
    documents_with[held.column("term").to_numpy()] = held.column("documents").to_numpy()
    weight = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * documents_with + 1))).astype(np.int64)
    query, word = np.divmod(cells, max(len(vocabulary), 1))
    tiles = _tiles(query, word, times * weight[word])

    best = saved(_search(counts, tiles, n_documents, n_terms, k), "partition-best")
    # First the best of each slice of ids, then of all, so that no task ever gets more than a few hundred rows of a query.
    order = F.col("score").desc(), F.col("doc_id")
    slices = Window.partitionBy("query", F.pmod("doc_id", F.lit(64))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(slices)).where(F.col("rank") <= k)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
    names = documents.sparkSession.createDataFrame(pa.table({"query": np.arange(len(ids)), "item_id": ids}))
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
