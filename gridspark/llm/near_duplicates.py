"""Exact Jaccard join of documents on word shingles.

Every document's shingle hashes are cut into more ranges than two similar documents of its size may
differ in: similar documents then agree in all shingles of several ranges. The hash of a range, with its
band of sizes, names a tile. As several ranges must agree, every set leaves as many of its tiles as it
can spare, the most crowded ones first: a passage that very many documents share brings them together in
none. Within tiles, hashed bitmaps bound the overlap from above by their bit counts, and pairs that stay
possible are decided by intersecting the sorted shingle arrays. Groups need no more links than connect
them, so a tile first compares its members with one of them, and then only those still apart.
"""

from __future__ import annotations

from collections.abc import Sequence, Sized
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.llm.common import block_tiles, components, discard, materialise, mix64, table

WIDTH, PERCENT = 4, 85
BITMAP_BITS = 512  # at least; larger sets have the power of two from twice their size on
BLOCK = 1024  # members of a tile that one task compares with as many others
TASK_ROWS = 1 << 15  # members of tiles that one task takes, about
FULL_ROWS = 1 << 12  # the same where members come with all their shingles
SPARE = 1 << 32  # a limit is a band times this, plus the number of tiles that a set can spare in the band
TASK_WORDS = 500_000  # distinct words that a task remembers before it starts anew


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def shingles(self, text: bytes, width: int) -> np.ndarray:
        """Sorted distinct hashes of the text's word shingles; a shorter text is one shingle as a whole."""
        if len(self) > TASK_WORDS:
            self.clear()
        words = text.lower().split()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        width = min(width, len(words))
        if not width:
            return hashes
        n = len(words) - width + 1
        rolled = np.full(n, width, np.uint64)
        for i in range(width):
            rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
        return np.unique(mix64(rolled))


@lru_cache(maxsize=16)
def size_bands(percent: int, most: int = 2**31) -> list[tuple[int, int, int, int]]:
    """Overlapping bands of set sizes, from `low` to `high`, with the `low` of the next band and the ranges that
    each uses: two sets of at least this similarity meet in the last band that holds the smaller one."""
    bands, low = [], 1
    while low < most:
        high = -(-low * 100**3 // percent**3)
        after = max(low + 1, -(-(high + 1) * percent // 100))
        apart = (100 - percent) * (after - 1 + high) // (100 + percent)
        bands.append((low, high, after, apart + 1 + apart // 8))
        low = after
    return bands


def range_keys(shingles: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """For each size band of a set, its limit and a hash for every range.

    Empty ranges count as the most crowded tiles, so they are spared first and seldom need a hash."""
    out, n = [], len(shingles)
    for band, (low, high, after, ranges) in enumerate(size_bands(percent)):
        if low > n:
            break
        largest = min(high, 100 * n // percent) if n < after else after - 1  # partner to be met in this band
        if high < n or 100 * largest < percent * n:
            continue
        spare = ranges - (100 - percent) * (n + largest) // (100 + percent) - 1
        part = ((shingles >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums = np.add.reduceat(mix64(shingles, 1), first)
        keys = mix64(sums + part[first] * np.uint64(0x9E3779B97F4A7C15), band + 2)
        empty = ranges - len(first)
        if empty > spare:
            left = np.setdiff1d(np.arange(ranges, dtype=np.uint64), part[first])[spare:]
            keys = np.concatenate([keys, mix64(left, band + 2)])
        out.append((band * SPARE + max(0, spare - empty), keys))
    return out


def _set_id(shingles: np.ndarray) -> int:
    return int(mix64(np.add.reduce(mix64(shingles, 1), keepdims=True), len(shingles)).view(np.int64)[0])


def bitmap(shingles: np.ndarray) -> bytes:
    size = max(BITMAP_BITS, 1 << (2 * len(shingles) - 1).bit_length())
    bits = np.zeros(size, bool)
    bits[shingles % np.uint64(size)] = True
    return np.packbits(bits).tobytes()


def folded(bitmaps: pa.Array, width: int) -> np.ndarray:
    """Bitmaps as rows of `width` bytes: the parts of longer ones are laid over each other, which gives the
    bitmap of that size."""
    size, rows = pc.binary_length(bitmaps).to_numpy(), np.zeros((len(bitmaps), width // 8), np.uint64)
    for own in np.unique(size):
        at = np.flatnonzero(size == own)
        parts = np.frombuffer(b"".join(bitmaps.take(pa.array(at)).to_pylist()), np.uint64).reshape(len(at), -1, width // 8)
        rows[at] = np.bitwise_or.reduce(parts, axis=1)
    return rows


def _texts(column: pa.Array) -> list[bytes]:
    return pc.fill_null(column.cast(pa.large_binary()), b"").to_pylist()


def _lists(parts: Sequence[Sized], values: pa.Array) -> pa.ListArray:
    """The values as one list for each part, as long as the part."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), values)


def _signatures(width: int, percent: int):
    """Size, set hash, tiles by band and bitmap of every document; a task gives the last two of equal sets once."""
    def run(batches):
        words, seen = WordHashes(), set()
        for batch in batches:
            n, sets, tiles, bits = [], [], [], []
            for text in _texts(batch.column(1)):
                shingles = words.shingles(text, width)
                n.append(len(shingles))
                sets.append(_set_id(shingles) if n[-1] else None)
                new = n[-1] and sets[-1] not in seen
                tiles.append(range_keys(shingles, percent) if new else [])
                bits.append(bitmap(shingles) if new else None)
                seen.add(sets[-1])
            limits, keys = zip(*(band for bands in tiles for band in bands), strict=True) if any(tiles) else ((), ())
            keys = _lists(keys, pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)))
            tiles = _lists(tiles, pa.StructArray.from_arrays([pa.array(limits, pa.int64()), keys], ["limit", "keys"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(sets, pa.int64()), tiles, pa.array(bits, pa.binary())],
                                             ["doc_id", "n_shingles", "set_id", "tiles", "bits"])
    return run


def _sets(width: int):
    """Full sets of the texts that have the wanted set, or of every text where none is named."""
    def run(batches):
        words = WordHashes()
        for batch in batches:
            out = []
            for text, wanted in zip(_texts(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                shingles = words.shingles(text, width)
                if len(shingles) and (own := _set_id(shingles)) == (own if wanted is None else wanted):
                    out.append((own, len(shingles), bitmap(shingles), shingles.tobytes()))
            columns = list(zip(*out, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
                ["set_id", "n", "bits", "shingles"])
    return run


def most_similar(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Upper bound of the similarity, in percent, of sets with these bitmaps and sizes: a bit that only
    one of them has stands for at least one shingle that the other lacks."""
    both = np.bitwise_count(a & b).sum(-1, dtype=np.int64)
    most = np.minimum(n_a - np.bitwise_count(a).sum(-1, dtype=np.int64), n_b - np.bitwise_count(b).sum(-1, dtype=np.int64)) + both
    return 100 * most / (n_a + n_b - most)


def _possible_pairs(batch: pa.RecordBatch, percent: int) -> np.ndarray:
    n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
    a, b, possible = batch.column("bits_a"), batch.column("bits_b"), np.zeros(len(batch), bool)
    width = np.minimum(pc.binary_length(a).to_numpy(), pc.binary_length(b).to_numpy())
    for common in np.unique(width):
        at = np.flatnonzero(width == common)
        rows = (folded(x.take(pa.array(at)), int(common)) for x in (a, b))
        possible[at] = most_similar(*rows, n_a[at], n_b[at]) >= percent
    return possible


def _possible(percent: int):
    def run(batches):
        for batch in batches:
            yield batch.select(["a", "b"]).filter(pa.array(_possible_pairs(batch, percent)))
    return run


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _verify(percent: int):
    def run(batches):
        for batch in batches:
            linked = np.zeros(len(batch), bool)
            for i in range(len(batch)):
                a, b = (np.frombuffer(batch.column(c)[i].as_buffer(), np.uint64) for c in ("shingles_a", "shingles_b"))
                linked[i] = similar(a, b, percent)
            yield batch.select(["a", "b"]).filter(pa.array(linked))
    return run


class Bitmaps:
    """Bitmaps of a task's sets, at the size that the sets of a tile have in common."""

    def __init__(self, column: pa.ChunkedArray):
        self.column = column.combine_chunks()
        self.width, self.rows = pc.binary_length(self.column).to_numpy(), {}

    def common(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of this size, and where each set's row stands."""
        width = int(min(self.width[left].min(), self.width[right].min()))
        if width not in self.rows:
            at = np.flatnonzero(self.width >= width)
            place = np.zeros(len(self.width), np.int64)
            place[at] = np.arange(len(at))
            self.rows[width] = folded(self.column.take(pa.array(at)), width), place
        return self.rows[width]


def _tiles(rows: pa.Table, ids: np.ndarray):
    """Every different tile of a task, as the sets (by their place in `ids`) on its left and right side."""
    rows = rows.sort_by("key")
    key, of = rows.column("key").to_numpy(), np.searchsorted(ids, rows.column("id").to_numpy())
    left, right = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("as_left", "as_right"))
    cuts, seen = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)], set()
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        sides = tuple(np.sort(of[start:end][side[start:end]]) for side in (left, right))
        if (name := (sides[0].tobytes(), sides[1].tobytes())) not in seen:
            seen.add(name)
            if len(sides[0]) and len(sides[1]):
                yield sides


def _has_partner(percent: int):
    """Members that the bitmaps leave a possible partner of another group in the tile, of those that ask for one."""
    def run(rows: pa.Table, sets: pa.Table) -> pa.Table:
        sets = sets.sort_by("id")
        ids, group, n = (sets.column(c).to_numpy() for c in ("id", "group", "size"))
        asks, bitmaps = sets.column("asks").to_numpy(zero_copy_only=False).copy(), Bitmaps(sets.column("bits"))
        found = np.zeros(len(ids), bool)
        for left, right in _tiles(rows, ids):
            bits, at = bitmaps.common(left, right)
            for i in left[asks[left]]:
                j = right[group[right] != group[i]]
                if (most_similar(bits[at[i]], bits[at[j]], n[i], n[j]) >= percent).any():
                    asks[i], found[i] = False, True
        return pa.table({"set_id": ids[found]})
    return run


def _connect(percent: int):
    """Links between similar sets of different groups: as many as connect the groups that meet in a task."""
    def run(rows: pa.Table, sets: pa.Table) -> pa.Table:
        sets = sets.sort_by("id")
        ids, n = (sets.column(c).to_numpy() for c in ("id", "size"))
        group, bitmaps, found = sets.column("group").to_numpy().copy(), Bitmaps(sets.column("bits")), []
        shingles = [np.frombuffer(x.as_buffer(), np.uint64) for x in sets.column("shingles")]
        for left, right in _tiles(rows, ids):
            bits, at = bitmaps.common(left, right)
            for i in left:
                j = right[group[right] != group[i]]
                j = j[most_similar(bits[at[i]], bits[at[j]], n[i], n[j]) >= percent]
                while len(j):
                    if similar(shingles[i], shingles[j[0]], percent):
                        found.append((ids[i], ids[j[0]]))
                        group[group == group[j[0]]] = group[i]
                    j = j[1:][group[j[1:]] != group[i]]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})
    return run


def _compare(members: DataFrame, sets: DataFrame, task, columns: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Run a comparison of tiles: `members` names the sets of every key, with the smallest one as `first`, `sets` has a
    row for each id. Tiles with the same smallest set go to the same task, which gets every bitmap once."""
    sizes = members.groupBy("key", "first").agg(F.count("*").alias("n"))
    shares = sizes.groupBy("first").agg(F.ceil(F.sum("n") / task_rows).alias("shares"))
    sizes = sizes.join(shares, "first").select("key", "n", F.xxhash64("first", F.pmod(F.xxhash64("key"), F.col("shares"))).alias("beside"))
    members = materialise(members.select("key", F.col("set_id").alias("id")).join(sizes, "key"))
    tile = ["large", "part", "i", "j"]
    tiles = block_tiles(members, "key", BLOCK, 1 + members.count() * 2 // task_rows, "beside").select("key", "id", *tile, "as_left", "as_right")
    needed = tiles.select(*tile, "id").distinct().toDF(*tile, "id").join(sets, "id")
    return tiles.groupBy(*tile).cogroup(needed.groupBy(*tile)).applyInArrow(task, columns)


def group_near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The group of every document: doc_id, n_shingles and component_id, the smallest doc_id that is
    reachable over pairs whose shingle sets have a Jaccard similarity of at least `percent`.

    Words are split at ASCII white space, A-Z count as a-z. Null texts and texts without words have
    no shingles and stay alone. Repeated rows are documents that share an id. Sets and shingles are
    told apart by 64-bit hashes. Columns other than doc_id and text are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialise(docs.mapInArrow(_signatures(width, percent), "doc_id long, n_shingles long, set_id long, tiles array<struct<limit:long,keys:array<long>>>, bits binary"))
    keyed = signed.select("set_id", F.inline("tiles")).select("set_id", "limit", F.explode("keys").alias("key"))
    same = Window.partitionBy("key")
    ends = F.min("set_id").over(same).alias("first"), F.max("set_id").over(same).alias("last")
    met = keyed.select("key", "set_id", "limit", *ends, F.count("*").over(same).alias("crowd")).where("first <> last").drop("first", "last").distinct()
    crowded = F.row_number().over(Window.partitionBy("set_id", "limit").orderBy(F.desc("crowd"), "key"))
    met = met.select("key", "set_id", (crowded > F.col("limit") % SPARE).alias("stays")).where("stays")
    shared = materialise(met.select("key", "set_id", *ends).where("first <> last").select("key", "set_id", "first"))
    owners = materialise(signed.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))
    marks = materialise(
        signed.where("bits IS NOT NULL").join(shared.select("set_id").distinct(), "set_id", "left_semi")
        .select("set_id", F.col("n_shingles").alias("n"), "bits").dropDuplicates(["set_id"]).join(owners, "set_id"))
    keys, signed = signed, materialise(signed.select("doc_id", "n_shingles", "set_id"))
    discard(keys)

    def beside(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("set_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
        return pairs

    # The bitmaps tell which sets can have a partner at all; only those are built in full.
    first = shared.where("set_id <> first").select(F.col("first").alias("a"), F.col("set_id").alias("b")).distinct()
    first = materialise(beside(first, marks, "n", "bits").mapInArrow(_possible(percent), "a long, b long"))
    likely = first.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    known = shared.join(likely.withColumn("known", F.lit(True)), "set_id", "left")
    open_tiles = known.groupBy("key").agg(F.count("*").alias("n"), F.max(F.col("known").isNull()).alias("open")).where("n > 2 AND open")
    asking = marks.join(likely.withColumn("known", F.lit(True)), "set_id", "left").select(
        F.col("set_id").alias("id"), F.col("set_id").alias("group"), F.col("n").alias("size"), "bits", F.col("known").isNull().alias("asks"))
    likely = materialise(likely.union(
        _compare(shared.join(open_tiles, "key", "left_semi"), asking, _has_partner(percent), "set_id long")).distinct())
    shared = materialise(shared.join(likely, "set_id", "left_semi"))
    wanted = marks.join(likely, "set_id", "left_semi").select("doc_id", "set_id")
    columns = "set_id long, n long, bits binary, shingles binary"
    # Sets that only documents without an id have are found by their texts.
    nameless = docs.where("doc_id IS NULL").select("text", F.lit(None).cast("long").alias("set_id")).mapInArrow(_sets(width), columns)
    sets = materialise(
        docs.join(wanted, "doc_id").select("text", "set_id").mapInArrow(_sets(width), columns)
        .union(nameless.join(wanted.where("doc_id IS NULL").select("set_id"), "set_id", "left_semi")).dropDuplicates(["set_id"]))

    likely = materialise(beside(first, sets, "n", "bits").mapInArrow(_possible(percent), "a long, b long"))
    linked = materialise(beside(likely, sets, "shingles").mapInArrow(_verify(percent), "a long, b long"))

    def groups_of(linked: DataFrame) -> DataFrame:
        return components(linked).withColumnsRenamed({"id": "set_id", "component_id": "group"})

    def open_tiles(members: DataFrame) -> DataFrame:
        """Members of the tiles that hold several groups, with equal tiles once."""
        tiles = members.groupBy("key").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"),
                                           F.sum(F.xxhash64("set_id") % (1 << 40)).alias("members"))
        tiles = tiles.where("low <> high").groupBy("n", "members").agg(F.min("key").alias("key"))
        return members.join(tiles, "key", "left_semi")

    groups = groups_of(linked)
    apart = sets.join(groups, "set_id", "left").select(
        F.col("set_id").alias("id"), F.coalesce("group", "set_id").alias("group"), F.col("n").alias("size"), "bits", F.lit(True).alias("asks"), "shingles")
    members = open_tiles(shared.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id")))
    # Only sets that may still join another group are compared in full.
    joins = materialise(_compare(members, apart.drop("shingles"), _has_partner(percent), "set_id long").distinct())
    members = open_tiles(members.join(joins, "set_id", "left_semi"))
    groups = groups_of(linked.union(_compare(members, apart.drop("asks"), _connect(percent), "a long, b long", FULL_ROWS)))
    named = owners.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    first = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = named.join(first, "group").select("set_id", "component_id")
    return signed.join(found, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return group_near_duplicates(table(spark, root, "documents"))
