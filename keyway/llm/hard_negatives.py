"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Every vector lies in the index, an inverted multi-index: each half of a vector has a codebook of its own,
and a pair of codes is a cell. The codebooks are fitted on a bounded sample. The index is a set of Arrow
files in the shared work folder, ordered by cell, so that a task opens only the cells it visits.

An anchor visits cells by falling bound. A half's bound for a code is the anchor's product with the
centroid plus its length times the code's radius, which no vector of the code exceeds; a cell's bound is
the sum of two. A search ends when the next bound is below the worst score that could still enter the
result, so results are exact whatever the codebooks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyway.llm.shared_files import open_shared, replacing
from keyway.session import fresh_dir

# Rows of one batch of an index file, and vectors at most that an anchor looks at before it looks at its bound again.
_BATCH, _FIRST_WAVE, _LAST_WAVE = 4096, 1024, 1 << 16
# Products of shorter vectors are exact in a double.
_LONGEST = float(1 << 26)
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Codes:
    """The centroids of both halves; the first half has the first ``split`` components."""

    split: int
    halves: tuple[np.ndarray, np.ndarray]

    def cell(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector: its nearest centroid in both halves."""
        near = [np.argmax(x @ c.T - (c * c).sum(1) / 2, 1) for x, c in zip(self.cut(vectors), self.halves)]
        return near[0] * len(self.halves[1]) + near[1]

    def cut(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.split], vectors[:, self.split :]


@dataclass(frozen=True)
class MultiIndex:
    """Written vectors: where the pieces of each cell are, and how far vectors lie from their centroids.

    ``pieces`` has for each cell its runs of batches as (part, first batch, batches); their number is
    bounded by those of cells and parts. ``rows`` counts the vectors of each cell.
    """

    folder: str
    codes: Codes
    radii: tuple[np.ndarray, np.ndarray]
    pieces: dict[int, list[tuple[int, int, int]]]
    rows: np.ndarray

    def bounds(self, anchors: np.ndarray) -> list[np.ndarray]:
        """For both halves: the most that a vector of each code can add to each anchor's score."""
        cut = zip(self.codes.cut(anchors), self.codes.halves, self.radii)
        # The slack covers rounding; scores are whole numbers.
        return [a @ c.T + np.linalg.norm(a, axis=1)[:, None] * r + 0.25 for a, c, r in cut]


def fit_codebook(vectors: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """Centroids by Lloyd's rounds from evenly spaced distinct vectors."""
    if not vectors.size:
        return np.zeros((1, vectors.shape[1]))
    distinct = np.unique(vectors, axis=0)
    centroids = distinct[np.linspace(0, len(distinct) - 1, min(codes, len(distinct))).astype(int)]
    for _ in range(rounds):
        near = np.argmax(vectors @ centroids.T - (centroids * centroids).sum(1) / 2, 1)
        count = np.bincount(near, minlength=len(centroids))[:, None]
        total = np.stack([np.bincount(near, column, len(centroids)) for column in vectors.T], 1)
        centroids = np.where(count > 0, total / np.maximum(count, 1), centroids)
    return centroids


def _vectors(batch: pa.RecordBatch, dims: int, scale: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows that take part, and their scaled vectors as whole numbers."""
    flat = batch.column("vector").flatten().cast(pa.float64()).fill_null(float("nan")).to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore"):
        scaled = np.floor(scale * flat).reshape(-1, dims)
        good = np.linalg.norm(scaled, axis=1) < _LONGEST
    return batch.select(["id", "label"]).filter(pa.array(good)), scaled[good]


def _with_cells(rows: DataFrame, codes: Codes, dims: int, scale: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, scaled = _vectors(batch, dims, scale)
            packed = pa.array([x.tobytes() for x in scaled.astype("<i4")], pa.binary())
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(codes.cell(scaled)), packed], ["id", "label", "cell", "vector"])

    return rows.mapInArrow(run, "id long, label long, cell long, vector binary")


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, dims).astype(float)


def write_index(rows: DataFrame, codes: Codes, dims: int, scale: int, parts: int) -> MultiIndex:
    """Writes ``rows`` (``id``, ``label``, ``vector``) ordered by cell; equal rows count once."""
    folder = fresh_dir(rows.sparkSession, "vector-index")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of one cell each, at most ``_BATCH``, without those equal to the one before them."""
        last = None
        for batch in batches:
            columns = [batch.column(name) for name in ("cell", "id", "label", "vector")]
            keys = list(zip(*(c.to_pylist() for c in columns)))
            new = [a != b for a, b in zip(keys, [last, *keys])]
            last = keys[-1] if keys else last
            batch = batch.filter(pa.array(new, pa.bool_()))
            cells = batch.column("cell").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(cells)]
            for a, b in zip(edges, edges[1:]):
                yield from (batch.slice(i, min(_BATCH, b - i)) for i in range(a, b, _BATCH))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found = TaskContext.get().partitionId(), []
        schema = pa.schema([("id", pa.int64()), ("label", pa.int64()), ("vector", pa.binary())])
        with replacing(f"{folder}/part-{part:06d}.arrow") as out, pa.ipc.new_file(out, schema) as file:
            for number, piece in enumerate(pieces(batches)):
                cell = piece.column("cell")[0].as_py()
                file.write_batch(pa.RecordBatch.from_arrays([piece.column(n) for n in schema.names], schema=schema))
                codes_of = divmod(cell, len(codes.halves[1]))
                cut = codes.cut(_matrix(piece.column("vector"), dims))
                reach = [np.linalg.norm(x - c[i], axis=1).max() for x, c, i in zip(cut, codes.halves, codes_of)]
                if found and found[-1][0] == cell:
                    _, _, first, count, rows, *before = found.pop()
                    found.append((cell, part, first, count + 1, rows + piece.num_rows, *map(max, before, reach)))
                else:
                    found.append((cell, part, number, 1, piece.num_rows, *reach))
        names = ["cell", "part", "first", "batches", "rows", "reach1", "reach2"]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)

    # A cell with a third of all rows spans several parts.
    order = ("cell", "id", "label", "vector")
    laid = _with_cells(rows, codes, dims, scale).repartitionByRange(parts, "cell", "id").sortWithinPartitions(*order)
    schema = "cell long, part long, first long, batches long, rows long, reach1 double, reach2 double"
    radii = tuple(np.zeros(len(c)) for c in codes.halves)
    places, sizes = defaultdict(list), np.zeros(len(radii[0]) * len(radii[1]), np.int64)
    for r in sorted(laid.mapInArrow(run, schema).collect()):
        places[r.cell].append((r.part, r.first, r.batches))
        sizes[r.cell] += r.rows
        for radius, code, reach in zip(radii, divmod(r.cell, len(radii[1])), (r.reach1, r.reach2)):
            radius[code] = max(radius[code], reach)
    return MultiIndex(folder, codes, radii, dict(places), sizes)


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int]]:
    """All cells and their bounds, by falling sum of the two halves' bounds.

    The heap has at most one cell for each code of the first half: the best one not yet visited.
    """
    one, two = np.argsort(-first), np.argsort(-second)
    best, other = first[one].tolist(), second[two].tolist()
    heap = [(-best[0] - other[0], 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, int(one[i]) * len(other) + int(two[j])
        if j + 1 < len(other):
            heappush(heap, (-best[i] - other[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(best):
            heappush(heap, (-best[i + 1] - other[0], i + 1, 0))


class Windows:
    """The ``count`` highest scores between ``low`` and ``high`` of every window, ties by smaller id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, count: int):
        self.low, self.high, self.count = low, high, count
        self.floor = low.copy()
        self.slot, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def offer(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray, fits: np.ndarray) -> None:
        """Scores of some vectors (columns) for some windows (rows), of which those that ``fits`` marks count."""
        row, column = np.nonzero(fits & (scores >= self.floor[slots, None]) & (scores <= self.high[slots, None]))
        self.found.append((slots[row], scores[row, column], ids[column]))

    def settle(self) -> None:
        """Keeps the best of each window and raises the floor of a full one to its worst."""
        slot, score, ids = (np.concatenate(x) for x in zip((self.slot, self.score, self.id), *self.found))
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        top, full = rank < self.count, rank == self.count - 1
        self.slot, self.score, self.id, self.found = slot[top], score[top], ids[top], []
        self.floor[slot[full]] = score[full]


class Search:
    """The searches of a block of anchors, which share what they read."""

    def __init__(self, index: MultiIndex, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.index, self.ids, self.labels, self.vectors = index, ids, labels, vectors
        self.files: dict[int, pa.ipc.RecordBatchFileReader] = {}
        self.visits = 0

    def _read(self, cell: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for part, first, batches in self.index.pieces[cell]:
            if part not in self.files:
                self.files[part] = pa.ipc.open_file(open_shared(f"{self.index.folder}/part-{part:06d}.arrow"))
            for number in range(first, first + batches):
                batch = self.files[part].get_batch(number)
                vectors = _matrix(batch.column("vector"), self.vectors.shape[1])
                yield batch.column("id").to_numpy(), batch.column("label").to_numpy(), vectors

    def _visit(self, floors: Callable[[], np.ndarray], look: Callable[..., None], settle: Callable[[], None]) -> None:
        """Every anchor visits cells until the next bound is below its floor, which ``settle`` raises."""
        orders = [cells_by_bound(*halves) for halves in zip(*self.index.bounds(self.vectors))]
        going, wave = list(range(len(orders))), _FIRST_WAVE
        while going:
            wanted, still, floor = defaultdict(list), [], floors()
            for anchor in going:
                ahead = 0
                for bound, cell in orders[anchor]:
                    if bound < floor[anchor]:
                        break
                    if self.index.rows[cell]:
                        wanted[cell].append(anchor)
                        ahead += self.index.rows[cell]
                        if ahead >= wave:
                            still.append(anchor)
                            break
            for cell, who in sorted(wanted.items()):
                self.visits += len(who)
                for ids, labels, vectors in self._read(cell):
                    look(np.array(who), self.vectors[who] @ vectors.T, ids, labels)
            settle()
            going, wave = still, min(2 * wave, _LAST_WAVE)

    def positives(self, count: int) -> Windows:
        """The best rows of each anchor's own label."""
        anywhere = np.full(len(self.ids), np.inf)
        best = Windows(-anywhere, anywhere, count)

        def look(who: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
            best.offer(who, scores, ids, (self.labels[who, None] == labels) & (self.ids[who, None] != ids))

        self._visit(lambda: best.floor, look, best.settle)
        return best

    def negatives(self, positives: Windows, count: int, band: tuple[int, int]) -> Windows:
        """The best rows of other labels in the window that each positive opens, in percent of its score."""
        score, owner = positives.score.astype(np.int64), positives.slot
        low, high = -(-score * band[0] // 100), score * band[1] // 100
        best = Windows(np.where(low > high, np.inf, low), high.astype(float), count)

        def floors() -> np.ndarray:
            floor = np.full(len(self.ids), np.inf)
            np.minimum.at(floor, owner, best.floor)
            return floor

        def look(who: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
            slots = np.flatnonzero(np.isin(owner, who))
            row = np.searchsorted(who, owner[slots])
            fits = (self.labels[who, None] != labels) & (self.ids[who, None] != ids)
            best.offer(slots, scores[row], ids, fits[row])

        self._visit(floors, look, best.settle)
        return best


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    sample_rows: int = 20_000,
    cell_rows: int = 256,
    max_codes: int = 256,
    block: int = 256,
) -> DataFrame:
    """For each anchor and positive, the ``negatives`` best rows of another label inside the score band.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` says which rows are anchors. A score is
    the product of vectors scaled by ``scale`` and rounded down; ties go to the smaller id. An anchor's
    positives are its ``positives`` best rows of the same label. ``band`` is in percent of the positive's
    score. About ``sample_rows`` vectors are read to fit the codebooks; every row is indexed.

    Rows take no part if the id, label, vector or a component is null or not finite, if the vector's length
    is not the commonest one, or if it is so long that scores would not be exact. Equal rows count once;
    rows that share an anchor's id are neither its positives nor its negatives. Anchors without a positive
    or without a row in the band have no result. Other columns are ignored.
    """
    spark = rows.sparkSession
    named = rows.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), anchors.alias("anchor")
    ).where("id is not null and label is not null and size(vector) > 0")
    sizes = named.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"))
    usual = sizes.orderBy(F.desc("rows"), F.desc("dims")).first()
    if usual is None or not usual.anchors:
        return spark.createDataFrame([], _RESULT)
    dims = usual.dims
    named = named.where(F.size("vector") == dims)
    spot = F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    sample = named.where(spot < F.lit((sample_rows << 20) // usual.rows)).select("id", "label", "vector").toArrow()
    scaled = np.concatenate([np.zeros((0, dims)), *(_vectors(b, dims, scale)[1] for b in sample.to_batches())])
    split, wanted = (dims + 1) // 2, min(max_codes, max(1, round((usual.rows / cell_rows) ** 0.5)))
    codes = Codes(split, tuple(fit_codebook(x, wanted) for x in (scaled[:, :split], scaled[:, split:])))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-usual.rows // (1 << 18)))
    index = spark.sparkContext.broadcast(write_index(named.select("id", "label", "vector"), codes, dims, scale, parts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block):
                own = batch.slice(at, block)
                ids = own.column("id").to_numpy()
                search = Search(index.value, ids, own.column("label").to_numpy(), _matrix(own.column("vector"), dims))
                near = search.positives(positives)
                far = search.negatives(near, negatives, band)
                rank = np.arange(len(far.slot)) - np.searchsorted(far.slot, far.slot) + 1
                columns = [ids[near.slot[far.slot]], near.id[far.slot], rank.astype(np.int32), far.id]
                columns += [near.score[far.slot].astype(np.int64), far.score.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in _RESULT.split(", ")])

    # Anchors of one cell want much the same cells.
    chosen = _with_cells(named.where("anchor").select("id", "label", "vector"), codes, dims, scale).dropDuplicates()
    return chosen.repartitionByRange(-(-usual.anchors // block), "cell", "id").mapInArrow(run, _RESULT)


def mine_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, against all vectors of the table.

    One label in seven is moved on by one, so that neighbours of another label exist among near copies.
    """
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 50 == 0)
