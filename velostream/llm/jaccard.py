"""N-gram Jaccard join by parity sketches: which texts share at least 75 % of their shingles.

Two sets of shingles that are that alike differ in at most (|A| + |B|) / 7 shingles. Each set is
dealt over one block more than that, for the sizes of its band, and each block keeps the XOR of
its shingles: the blocks' Hamming distance is at most the sets' difference, so that at least one
block of two alike sets is equal. Rows of equal blocks are sorted together and compared with the
neighbours before them; the nearest that looks alike is verified on the shingles themselves.

Where more rows have an equal block than that covers, and these rows are not all in one
group yet, all of them are compared: first by their minima, which gathers the groups that a link
could join, and then each such gathering on its shingles, in pairs of blocks of bounded size.

From bands above SAMPLE shingles a sample drawn by hash is dealt, the same for both texts, and
small bands are dealt several times, since an equal block may be empty; either way two texts at
the very threshold are overlooked less than once in a million. Equal sets are joined as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostream.llm.blocks import in_block_pairs, joining_links
from velostream.llm.components import connected_components
from velostream.llm.tables import read_table, written

WORDS = 5
PERCENT = 75
SAMPLE = 160
NEIGHBOURS = 8
MIN_EQUAL_BITS = 42  # of 64 one-bit minima: 56 are expected at the threshold, 32 of unrelated sets
MINIMA = 256  # one-bit minima that tell alike texts from others with a common passage
MOST_UNEQUAL = 64  # of MINIMA: 32 are expected at the threshold, 128 of unrelated sets
BLOCK_ROWS, BLOCK_SHINGLES = 4096, 250_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True
BASE, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        row = np.full(max(n, 1 << 20), base, np.uint64)
        row[0] = 1
        _powers[base] = np.multiply.accumulate(row)
    return _powers[base][:n]


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles; a null text has none."""
    column = texts.cast(pa.large_binary())
    sizes = np.array([len(x) if x is not None else 0 for x in column.to_pylist()], np.int64)
    data = LOWER[np.frombuffer(b"".join(x or b"" for x in column.to_pylist()), np.uint8)]
    ends_of_texts = np.cumsum(sizes)
    letter = ~BLANK[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    inner = ends_of_texts[ends_of_texts < len(data)]
    first[inner] = letter[inner]
    last = letter.copy()
    last[:-1] &= ~letter[1:]
    inner = inner[inner > 0] - 1
    last[inner] = letter[inner]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _power(BASE, len(data)), dtype=np.uint64)])
    word = _mixed((sums[ends] - sums[starts]) * _power(INVERSE, len(data) + 1)[starts])
    counts = np.searchsorted(starts, np.concatenate([[0], ends_of_texts]))
    window = np.zeros(max(len(word) - WORDS + 1, 0), np.uint64)
    for k in range(WORDS):
        window = window * np.uint64(BASE) + word[k:k + len(window)]
    window = _mixed(window)
    sets = []
    for a, b in zip(counts[:-1], counts[1:]):
        if b - a >= WORDS:
            sets.append(np.unique(window[a:b - WORDS + 1]))
        else:
            short = np.full(min(b - a, 1), b - a, np.uint64)
            for x in word[a:b]:
                short = _mixed(short + x)
            sets.append(short)
    return sets


def _blocks(band: int) -> tuple[int, float, int]:
    """Blocks, sampled share and repetitions for the sets of one band and the band below."""
    most = (4 / 3) ** (band + 1)
    share = min(1.0, SAMPLE / most)
    return int(2 * most * share / 7) + 1, share, 12 if most < 16 else 6 if most < 64 else 2 if most < 120 else 1


def block_keys(found: np.ndarray) -> np.ndarray:
    """Keys of the parity sketch's blocks, in the set's own band and the next."""
    own = int(math.log(len(found), 4 / 3) + 1e-9)
    keys = []
    for band in (own, own + 1):
        count, share, times = _blocks(band)
        drawn = found if share == 1 else found[_mixed(found + np.uint64(7)) < np.uint64(int(share * 2**64))]
        for k in range(times):
            place = _mixed(drawn + np.uint64(977 * k + 13)) % np.uint64(count)
            parity = np.zeros(count, np.uint64)
            np.bitwise_xor.at(parity, place.astype(np.intp), drawn)
            where = np.flatnonzero(parity)
            keys.append(_mixed(parity[where] + where.astype(np.uint64) * np.uint64(BASE) + np.uint64(band * 1009 + k)))
    return np.concatenate(keys)


def _minimum_bits(found: np.ndarray, classes: int = 64) -> np.ndarray:
    """One bit of the smallest hash in each class, 64 to a number: alike sets agree in most of them."""
    least = np.zeros(classes, np.uint64)
    least[(_mixed(found) & np.uint64(classes - 1)).astype(np.intp)[::-1]] = found[::-1]
    return np.bitwise_or.reduce((_mixed(least) >> np.uint64(63)).reshape(-1, 64) << np.arange(64, dtype=np.uint64), axis=1)


def _sliced(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _sliced(batches):
        sets = shingle_sets(batch.column(1))
        keys = [block_keys(x) if len(x) else x for x in sets]
        ends = np.cumsum([0, *map(len, keys)])
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(list(map(len, sets)), pa.int64()),
            pa.array(np.array([np.sum(x, dtype=np.uint64) for x in sets], np.uint64).view(np.int64)),
            pa.array(np.array([np.bitwise_xor.reduce(_mixed(x)) if len(x) else 0 for x in sets], np.uint64).view(np.int64)),
            pa.array(np.array([_minimum_bits(x)[0] for x in sets], np.uint64).view(np.int64)),
            pa.array([_minimum_bits(x, MINIMA).tobytes() for x in sets], pa.binary()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys).view(np.int64)))],
            names=["doc_id", "n_shingles", "total", "parity", "bits", "minima", "keys"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row the nearest neighbour before it with an equal key whose minima look alike, and the open keys.

    A key is open if it has rows that were not compared, more than NEIGHBOURS apart or perhaps in the
    task before or after this one, or rows that look like several neighbours, of which one is given.
    """
    held = [np.empty(0, np.int64)] * 3
    last = None
    for batch in batches:
        fresh = batch.num_rows
        if not fresh:
            continue
        held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
        keys, ids, bits = held
        found, linked, several = [np.empty((0, 2), np.int64)], np.zeros(len(keys), bool), [keys[:0]]
        for apart in range(1, min(NEIGHBOURS, len(keys) - 1) + 1):
            first = max(apart, len(keys) - fresh)
            where = np.flatnonzero(keys[first:] == keys[first - apart:len(keys) - apart]) + first
            equal = 64 - np.bitwise_count((bits[where] ^ bits[where - apart]).view(np.uint64))
            where = where[equal >= MIN_EQUAL_BITS]
            several.append(keys[where[linked[where]]])
            where = where[~linked[where]]
            linked[where] = True
            found.append(np.stack([np.maximum(ids[where], ids[where - apart]), np.minimum(ids[where], ids[where - apart])], 1))
        far = keys[NEIGHBOURS + 1:]
        yield _found(np.unique(np.concatenate(found), axis=0),
                     np.unique(np.concatenate([far[far == keys[:len(far)]], *several, keys[:1] if last is None else keys[:0]])))
        last = keys[-1:]
        held = [x[-NEIGHBOURS - 1:] for x in held]
    if last is not None:
        yield _found(np.empty((0, 2), np.int64), last)


def _found(pairs: np.ndarray, open_keys: np.ndarray) -> pa.RecordBatch:
    none = [pa.nulls(len(open_keys), pa.int64())]
    columns = [pa.concat_arrays([pa.array(pairs[:, k]), *none]) for k in (0, 1)]
    return pa.RecordBatch.from_arrays([pa.concat_arrays([pa.nulls(len(pairs), pa.int64()), pa.array(open_keys)]), *columns],
                                      names=["open", "a", "b"])


def _likely_links(rows: pa.Table) -> pa.Table:
    """Links between the groups of rows whose minima allow the texts to be alike."""
    minima = np.frombuffer(b"".join(rows["minima"].to_pylist()), np.uint64).reshape(-1, MINIMA // 64)
    sizes = rows["n_shingles"].to_numpy()

    def alike(row: int, others: np.ndarray) -> np.ndarray:
        unequal = np.bitwise_count(minima[others] ^ minima[row]).sum(axis=1, dtype=np.int64)
        # A shingle that only one text has changes one minimum at most.
        return unequal <= np.minimum(MOST_UNEQUAL, (sizes[others] + sizes[row]) // 7)

    return joining_links(rows["component_id"].to_numpy(), alike)


def _true_links(rows: pa.Table) -> pa.Table:
    """Links between the groups of rows that share enough shingles."""
    sets = rows["shingles"].to_pylist()
    sizes = np.array([len(x) // 4 for x in sets])
    ends = np.cumsum(sizes)
    values, codes = np.unique(np.frombuffer(b"".join(sets), "<u4"), return_inverse=True)
    held = {"rows": np.arange(len(sets)), "codes": codes}
    marked = np.zeros(len(values), np.int32)

    def alike(row: int, others: np.ndarray) -> np.ndarray:
        if 2 * len(others) <= len(held["rows"]):
            held["rows"], held["codes"] = others, np.concatenate([codes[ends[k] - sizes[k]:ends[k]] for k in others])
        own = codes[ends[row] - sizes[row]:ends[row]]
        marked[own] = 1
        starts = np.cumsum(sizes[held["rows"]]) - sizes[held["rows"]]
        common = np.add.reduceat(marked[held["codes"]], starts)[np.searchsorted(held["rows"], others)]
        marked[own] = 0
        return 100 * common >= PERCENT * (sizes[row] + sizes[others] - common)

    return joining_links(rows["component_id"].to_numpy(), alike)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """32 bits of each shingle are enough to compare two sets."""
    for batch in _sliced(batches):
        sets = [np.sort((x >> np.uint64(32)).astype("<u4")).tobytes() for x in shingle_sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _sliced(batches):
        linked = []
        for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
            both = np.sort(np.concatenate([x, y]))
            common = np.count_nonzero(both[1:] == both[:-1])
            linked.append(100 * common >= PERCENT * (len(x) + len(y) - common))
        yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    left = sets.withColumnsRenamed({"id": "a", "shingles": "of_a"})
    right = sets.withColumnsRenamed({"id": "b", "shingles": "of_b"})
    return pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b").select("a", "b", "of_a", "of_b").mapInArrow(_verified, "a long, b long")


def _between(pairs: DataFrame, joined: DataFrame) -> DataFrame:
    """The pairs whose texts lie in different groups, with these groups."""
    of_a = joined.withColumnsRenamed({"id": "a", "component": "in_a"})
    of_b = joined.withColumnsRenamed({"id": "b", "component": "in_b"})
    return (pairs.join(of_a, "a", "left").join(of_b, "b", "left")
            .select("a", "b", F.coalesce("in_a", "a").alias("in_a"), F.coalesce("in_b", "b").alias("in_b"))
            .filter("in_a <> in_b"))


def _joined_by_open_keys(texts: DataFrame, linkable: DataFrame, grouped: DataFrame, open_keys: DataFrame) -> DataFrame:
    """The groups that links between rows of the open keys join, as id and component."""
    the_set = ["n_shingles", "total", "parity"]
    of_sets = linkable.join(grouped, the_set).filter("doc_id = id")
    # A text has many keys, few of them open: the keys are moved once and bare, and what is compared joins those left.
    rows = written(of_sets.select(F.explode("keys").alias("key"), "total", "component_id").join(open_keys, "key").distinct(), "open-rows")
    apart = written(rows.groupBy("key").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
                    .filter("low <> high").select("key"), "open-keys")
    compared = of_sets.select(*the_set, "component_id", "id", "minima").distinct().drop("parity")
    met = in_block_pairs(written(rows.join(apart, "key").join(compared, ["total", "component_id"]).drop("total"), "compared-rows"),
                         "key", F.lit(1), BLOCK_ROWS)
    likely = met.groupBy("key", "low", "high").applyInArrow(_likely_links, "a long, b long")
    gathered = written(connected_components(likely), "gathered-groups").withColumnsRenamed({"id": "component_id", "component": "gathering"})

    members = written(grouped.join(gathered, "component_id").select("id", "component_id", "gathering", "n_shingles"), "gathered-texts")
    sets = (texts.join(members.select("id").distinct(), texts["doc_id"] == F.col("id")).select("id", "text").dropDuplicates(["id"])
            .mapInArrow(_hashed, "id long, shingles binary"))
    blocks = in_block_pairs(members, "gathering", F.col("n_shingles"), BLOCK_SHINGLES).join(sets, "id")
    return connected_components(blocks.groupBy("gathering", "low", "high").applyInArrow(_true_links, "a long, b long"))


def similar_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for ``documents`` (doc_id, text; other columns are left out).

    Texts with fewer than WORDS words are one shingle; texts without words link with nothing.
    Rows that repeat a doc_id are rows of the result too; rows without doc_id link with nothing.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = written(texts.mapInArrow(
        _sketched, "doc_id long, n_shingles long, total long, parity long, bits long, minima binary, keys array<long>"), "parity-sketches")
    the_set = ["n_shingles", "total", "parity"]
    linkable = sketches.filter("doc_id is not null and n_shingles > 0")
    classes = written(linkable.groupBy(*the_set).agg(F.min("doc_id").alias("id")), "shingle-classes")
    rows = (linkable.join(classes.select("id", *the_set), the_set)
            .filter("doc_id = id").select(F.explode("keys").alias("key"), "id", "bits"))
    # The id ends the order, so that a very common block is spread over several tasks.
    ordered = rows.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    found = written(ordered.mapInArrow(_alike, "open long, a long, b long").filter("open is not null or a > b")
                    .groupBy("open", "a", "b").count(), "similar-pairs")
    pairs = found.filter("open is null").select("a", "b", "count")

    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = written(texts.hint("merge").join(ids, texts["doc_id"] == ids["id"]).select("id", "text").dropDuplicates(["id"])
                   .mapInArrow(_hashed, "id long, shingles binary"), "shingle-hashes")
    # First one likely link for each text, then only the pairs that these have not joined.
    likely = pairs.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    links = written(_verify(likely, sets), "similar-links")
    joined = written(connected_components(links), "joined-texts")
    pairs_apart = _between(pairs, joined).join(likely, ["a", "b"], "left_anti").select("a", "b")
    between = _between(written(_verify(pairs_apart, sets), "links-between"), joined).select(
        F.col("in_a").alias("a"), F.col("in_b").alias("b"))
    above = connected_components(between).withColumnsRenamed({"id": "group", "component": "above"})
    grouped = written(classes.join(joined, "id", "left").withColumn("group", F.coalesce("component", "id"))
                      .join(above, "group", "left").select("id", *the_set, F.coalesce("above", "group").alias("component_id")),
                      "text-groups")
    open_keys = found.filter("open is not null").select(F.col("open").alias("key")).distinct()
    last = _joined_by_open_keys(texts, linkable, grouped, open_keys).withColumnsRenamed({"id": "component_id", "component": "last"})
    of_class = grouped.join(last, "component_id", "left").select(*the_set, F.coalesce("last", "component_id").alias("component_id"))
    return (linkable.join(of_class, the_set).select("doc_id", "n_shingles", "component_id")
            .unionByName(sketches.filter("doc_id is null or n_shingles = 0")
                         .select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
