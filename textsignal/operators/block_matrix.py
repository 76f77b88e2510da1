"""A sparse matrix that multiplies vectors which are as distributed as it is itself.

*Blocks* are an RDD with one element per partition. With n of them, position i of a vector lies in
block ``i % n`` at ``i // n``, and a block of several vectors is an array with a row for each. They
are RDDs because those stay co-partitioned when stored, so that an iteration can combine its stored
state without shuffling it. All sums are taken in a fixed order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from textsignal.core.storage import get_checkpoint_folder

_NUMPY_TYPES = {"int": "i4", "bigint": "i8", "double": "f8"}


def partition_into_blocks(rows: DataFrame, position: str, blocks: int) -> RDD:
    """Numeric rows, from partitions of bounded size, as a record array per block."""
    get_checkpoint_folder(rows.sparkSession)
    fields = np.dtype([(name, _NUMPY_TYPES[kind]) for name, kind in rows.dtypes])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (
            np.rec.fromarrays([*map(np.asarray, each.columns)], fields)
            for each in batches
        )
        records = np.concatenate([np.empty(0, fields), *read])
        records = records[np.argsort(records[position] % blocks, kind="stable")]
        parts = np.split(
            records, np.searchsorted(records[position] % blocks, range(1, blocks))
        )
        yield pa.record_batch(
            {"block": range(blocks), "part": [part.tobytes() for part in parts]}
        )

    parts = rows.mapInArrow(cut, "block bigint, part binary").rdd
    return zip_blocks(
        lambda mail: np.frombuffer(b"".join(mail), fields),
        _shuffle_to_blocks(parts, blocks),
    )


def zip_blocks(combine: Callable[..., Any], *sides: RDD) -> RDD:
    """The blocks that ``combine`` makes of the equally numbered blocks of all sides."""
    together = sides[0].context.union(list(sides)) if len(sides) > 1 else sides[0]
    return together.mapPartitions(
        lambda parts: [combine(*parts)], preservesPartitioning=True
    )


def checkpoint_blocks(blocks: RDD) -> RDD:
    """Have blocks cached and reliably checkpointed by the first job that uses them."""
    blocks.cache().checkpoint()
    return blocks


def split_blocks(vectors: RDD, at_least: int) -> RDD:
    """The same vectors in ``at_least`` so many blocks, each old block being cut equally often."""
    blocks = vectors.getNumPartitions()
    if at_least <= blocks:
        return vectors
    pieces = -(-at_least // blocks)

    def cut(
        number: int, held: Iterable[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        for block in held:
            padded = np.pad(block, [(0, 0), (0, -block.shape[1] % pieces)])
            yield from (
                (number + n * blocks, padded[:, n::pieces]) for n in range(pieces)
            )

    return zip_blocks(
        np.hstack,
        _shuffle_to_blocks(vectors.mapPartitionsWithIndex(cut), blocks * pieces),
    )


class _MatrixStrip(NamedTuple):
    """The entries of one block of the matrix's longer side.

    ``own`` is their place in that block. ``places`` lists, per block of the shorter side, the
    places that the strip touches, and ``other`` points into all those lists run together.
    """

    own: np.ndarray
    other: np.ndarray
    value: np.ndarray
    places: list[np.ndarray]


class BlockMatrix:
    """Entries of ``row, column, value``, stored in strips along the longer side of the matrix.

    A product shuffles only values of the shorter side, and only those that a strip touches.
    """

    def __init__(self, entries: DataFrame, height: int, width: int, blocks: int):
        self.blocks = blocks
        self.block_height = -(-height // blocks)
        self.block_width = -(-width // blocks)
        self._is_tall = height > width
        longer, shorter = ("row", "column") if self._is_tall else ("column", "row")
        span = min(self.block_height, self.block_width)

        def strip(records: np.ndarray) -> _MatrixStrip:
            place, block = np.divmod(records[shorter].astype(np.int64), blocks)
            touched, other = np.unique(block * span + place, return_inverse=True)
            starts = np.searchsorted(touched, span * np.arange(1, blocks))
            places = np.split((touched % span).astype(np.int32), starts)
            own = (records[longer] // blocks).astype(np.int32)
            return _MatrixStrip(
                own, other.astype(np.int32), records["value"].copy(), places
            )

        self._strips = checkpoint_blocks(
            zip_blocks(strip, partition_into_blocks(entries, longer, blocks))
        )
        self._strips.count()
        self._routes = checkpoint_blocks(
            self._exchange(lambda each: each.places, self._strips)
        )
        self._routes.count()

    def times(self, vectors: RDD) -> RDD:
        """The products with vectors over the columns, as vectors over the rows."""
        return self._gather(vectors, 1) if self._is_tall else self._scatter(vectors, 1)

    def transposed_times(self, vectors: RDD, power: int = 1) -> RDD:
        """The products of vectors over the rows with a ``power`` of the entries."""
        return (
            self._scatter(vectors, power)
            if self._is_tall
            else self._gather(vectors, power)
        )

    def unpersist(self) -> None:
        """Free the executors' memory of the matrix."""
        self._strips.unpersist()
        self._routes.unpersist()

    def _gather(self, vectors: RDD, power: int) -> RDD:
        """From the shorter side to the longer: each strip is sent the values that it touches."""
        span = max(self.block_height, self.block_width)

        def pick(routes: list[np.ndarray], block: np.ndarray) -> list[np.ndarray]:
            return [block[:, places] for places in routes]

        def multiply(strip: _MatrixStrip, parts: list[np.ndarray]) -> np.ndarray:
            value = strip.value**power
            products = (value * vector[strip.other] for vector in np.hstack(parts))
            return np.array(
                [np.bincount(strip.own, each, span) for each in products], float
            )

        return zip_blocks(
            multiply, self._strips, self._exchange(pick, self._routes, vectors)
        )

    def _scatter(self, vectors: RDD, power: int) -> RDD:
        """From the longer side to the shorter: each strip sends out its partial sums."""
        span = min(self.block_height, self.block_width)

        def multiply(
            strip: _MatrixStrip, block: np.ndarray
        ) -> list[tuple[np.ndarray, np.ndarray]]:
            value = strip.value**power
            sums = np.array(
                [np.bincount(strip.other, value * each[strip.own]) for each in block]
            )
            starts = np.cumsum([len(places) for places in strip.places])[:-1]
            return list(zip(strip.places, np.hsplit(sums, starts)))

        def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
            total = np.zeros((len(parts[0][1]), span))
            for places, sums in parts:
                total[:, places] += sums
            return total

        return zip_blocks(add_up, self._exchange(multiply, self._strips, vectors))

    def _exchange(self, parts_of: Callable[..., list], *sides: RDD) -> RDD:
        """Every block makes a part for every block, which gets them in the senders' order."""

        def address(
            sender: int, made: Iterable[list]
        ) -> Iterator[tuple[int, tuple[int, Any]]]:
            for parts in made:
                yield from enumerate((sender, part) for part in parts)

        sent = zip_blocks(parts_of, *sides).mapPartitionsWithIndex(address)
        return zip_blocks(
            lambda mail: [part for _, part in mail],
            _shuffle_to_blocks(sent, self.blocks),
        )


def _shuffle_to_blocks(messages: RDD, blocks: int) -> RDD:
    """From pairs of a block's number and a message, each block's sorted messages."""
    return zip_blocks(
        lambda *mail: sorted(each for _, each in mail), messages.partitionBy(blocks)
    )
