"""Clustering of embeddings around centroids, over dictionaries of subvectors.

Vectors are turned into integers once and stored in chunks.  In a chunk, every
block of neighbouring dimensions is a dictionary of its distinct subvectors and
a code for each vector, which loses nothing.  A round computes the distance of
each dictionary entry to each centroid once; a vector's distance is then the sum
of the entries that its codes name.  All sums are exact integers, so results
depend neither on the order of rows nor on how they are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loom.llm.texts import staged

LARGEST = 2**27  # of a component; distances of larger ones may not fit 64 bits
CHUNK = 2**16  # vectors in a chunk at most, so that codes fit 16 bits

BLOCKS = "array<struct<first: long, width: long, entries: binary, codes: binary>>"
_ARROW_BLOCKS = pa.list_(pa.struct([("first", pa.int64()), ("width", pa.int64()), ("entries", pa.binary()),
                                    ("codes", pa.binary())]))


def integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component."""
    out = np.floor(vectors * scale)
    if np.abs(out, out=out.copy()).max(initial=0) > LARGEST:
        raise ValueError(f"a component is beyond {LARGEST} / {scale}, so distances would not fit 64 bits")
    return out.astype(np.int32)


def encode(vectors: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """``(first dimension, entries, codes)`` of each block of dimensions.

    Blocks start with one dimension.  Neighbours merge as long as their common
    dictionary has at most an eighth as many entries as there are vectors, since
    only shared entries save work."""
    blocks = []
    for i in range(vectors.shape[1]):
        entries, codes = np.unique(vectors[:, i], return_inverse=True)
        blocks.append((i, entries[:, None], codes))
    merged = True
    while merged:
        merged, at, out = False, 0, []
        while at < len(blocks):
            first, entries, codes = blocks[at]
            at += 1
            if at < len(blocks) and 8 * max(len(entries), len(blocks[at][1])) <= len(codes):
                _, others, more = blocks[at]
                both, joint = np.unique(codes * len(others) + more, return_inverse=True)
                if 8 * len(both) <= len(codes):
                    entries, codes = np.hstack([entries[both // len(others)], others[both % len(others)]]), joint
                    merged, at = True, at + 1
            out.append((first, entries, codes))
        blocks = out
    return blocks


def _decoded(chunk: list[dict]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for b in chunk:
        yield b["first"], np.frombuffer(b["entries"], dtype=np.int32).reshape(-1, b["width"]), \
            np.frombuffer(b["codes"], dtype=np.uint16)


def assign(chunk: list[dict], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector of a chunk, the first of equally near
    ones, and the squared distance to it."""
    total = 0
    for first, entries, codes in _decoded(chunk):
        apart = entries[:, None, :].astype(np.int64) - centroids[None, :, first:first + entries.shape[1]]
        total = total + (apart * apart).sum(axis=2)[codes]
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(nearest)), nearest]


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int) -> DataFrame:
    """``(id, v)`` of the vectors with ``dimensions`` finite components."""
    v = F.col(vector_col).cast("array<double>")
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col(id_col).alias("id"), v.alias("v")).where((F.size("v") == dimensions) & ~odd)


def encoded_chunks(vectors: DataFrame, scale: int) -> DataFrame:
    """``(ids, blocks)``: the vectors ``(id, v)`` in encoded chunks."""

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.slice(at, CHUNK)
                flat = part.column("v").flatten().to_numpy(zero_copy_only=False)
                matrix = integers(flat.reshape(len(part), -1), scale)
                blocks = [{"first": i, "width": e.shape[1], "entries": np.ascontiguousarray(e).tobytes(),
                           "codes": c.astype(np.uint16).tobytes()}
                          for i, e, c in encode(matrix)]
                ids = part.column("id")
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([blocks], _ARROW_BLOCKS)],
                    ["ids", "blocks"])

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(chunked, f"ids array<{id_type}>, blocks {BLOCKS}")


def first_centroids(vectors: DataFrame, k: int, seed: int, scale: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 after the seed."""
    rows = vectors.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).alias("h"), "v") \
        .orderBy(F.asc_nulls_last("h"), "v").limit(k).collect()
    return integers(np.array([r["v"] for r in rows], dtype=float), scale).astype(np.int64)


def _sums(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One row for each cluster: its vectors' summed components, their number
    and their summed distance."""
    k, d = centroids.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, d + 2), np.int64)
        for batch in batches:
            for chunk in batch.column("blocks"):
                chunk = chunk.as_py()
                nearest, distance = assign(chunk, centroids)
                total[:, d] += np.bincount(nearest, minlength=k)
                np.add.at(total[:, d + 1], nearest, distance)
                for first, entries, codes in _decoded(chunk):
                    uses = np.bincount(codes.astype(np.int64) * k + nearest, minlength=len(entries) * k)
                    total[:, first:first + entries.shape[1]] += uses.reshape(-1, k).T @ entries.astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = np.zeros((k, d + 2), np.int64)
    for place, total in chunks.select("blocks").mapInArrow(partial, "place long, total long") \
            .groupBy("place").agg(F.sum("total")).collect():
        sums.flat[place] = total
    return sums


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64,
                    scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id_col, cluster, distance, cluster_inertia, inertia, centroid)`` of
    every usable vector after ``rounds`` rounds of k-means.

    Components count as ``floor(scale * x)``.  Vectors of another length, and
    those with a null or non-finite component, are left out.  Ties go to the
    cluster with the smaller number, and a cluster that loses all its vectors
    keeps its centroid.  Repeated rows count each; equal ids are ordered by
    their vectors and null ids last where the first centroids are chosen.  With
    fewer than ``k`` usable vectors there are fewer clusters, without any the
    result is empty.  A component so large that distances may not fit 64 bits
    fails the job.

    The vectors are read twice and encoded once; each round then reads the
    encoded chunks and sends one sum for each cluster and dimension to the driver."""
    usable = usable_vectors(vectors, id_col, vector_col, dimensions)
    chunks = staged(encoded_chunks(usable, scale), "vector-chunks")
    centroids = first_centroids(usable, k, seed, scale)
    id_type = vectors.schema[id_col].dataType
    schema = StructType([StructField(id_col, id_type)] + [StructField(c, LongType()) for c in ("cluster", "distance")])
    if not len(centroids):
        empty = vectors.sparkSession.createDataFrame([], schema)
        return empty.select(F.col(id_col), F.col("cluster").cast("int"), "distance",
                            F.lit(0).cast("long").alias("cluster_inertia"), F.lit(0).cast("long").alias("inertia"),
                            F.array().cast("array<long>").alias("centroid"))
    for _ in range(rounds):
        sums = _sums(chunks, centroids)
        used = sums[:, dimensions] > 0
        centroids[used] = sums[used, :dimensions] // sums[used, dimensions, None]
    inertia = _sums(chunks, centroids)[:, dimensions + 1].tolist()

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, chunk in zip(batch.column("ids"), batch.column("blocks")):
                nearest, distance = assign(chunk.as_py(), centroids)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(nearest), pa.array(distance)],
                                                 [id_col, "cluster", "distance"])

    by_cluster = lambda values: F.array(*values)[F.col("cluster").cast("int")]
    return chunks.mapInArrow(assigned, schema).select(
        F.col(id_col), F.col("cluster").cast("int").alias("cluster"), "distance",
        by_cluster([F.lit(i).cast("long") for i in inertia]).alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("long").alias("inertia"),
        by_cluster([F.lit(c.tolist()).cast("array<long>") for c in centroids]).alias("centroid"))
