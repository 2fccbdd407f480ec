"""Near-duplicate documents: all pairs whose sets of word shingles are alike.

Two sets with a Jaccard similarity of t or more share one of the first
(1 - t) * n + 1 shingles of each, in any order that all sets keep to.  Shared
shingles of that kind bring candidates together.  Candidates are then compared
as points: shingles are dealt to GROUPS groups by hash, and two sets can't
have more in common than the sum of the smaller counts of every group.  The
points of all sets with a shingle lie in an R-tree, whose boxes rule out many
sets at once by the same sum.  What is left is compared exactly.

Order and groups only save work: no link is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.components import connected_components
from postlens.llm.words import mixed, slices, words_of
from postlens.session import work_dir

GRAM = 5
PERCENT = 80
GROUPS = 256
MANY = 255
FANOUT = 16

#: Shingles in many sets come last in the order.  They are found in a sample of so many documents.
SAMPLE_DOCUMENTS = 4_000
SAMPLE_FREQUENT = 3

#: Sets with one shingle are searched in blocks of at most so many.
BLOCK = 4096

_LAST = np.uint64(1 << 63)


def shingle_sets(texts: pa.Array, gram: int = GRAM) -> list[np.ndarray]:
    """Hashes of each text's distinct runs of ``gram`` words; of all its words if it has fewer."""
    words = words_of(texts)
    h = words.hashes
    runs = h[: max(0, len(h) - gram + 1)].copy()
    for k in range(1, gram):
        runs = mixed(runs + np.uint64(k)) ^ h[k : k + len(runs)]
    runs = mixed(runs)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= gram:
            out.append(np.unique(runs[a : b - gram + 1]))
        elif b > a:
            whole = hashlib.blake2b(h[a:b].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(whole, np.uint64))
        else:
            out.append(h[:0])
    return out


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _counts(shingles: np.ndarray) -> bytes:
    """The set as a point: how many of its shingles fall in each group, MANY standing for any greater count."""
    counts = np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
    return np.minimum(counts, MANY).astype(np.uint8).tobytes()


def most_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """What the sets or boxes of each row of points can have in common at most."""
    least = np.minimum(a, b)
    return least.sum(1, dtype=np.int64) + np.where((least == MANY).any(1), 1 << 40, 0)


class RTreeForest:
    """An R-tree for every key over the points that have it, all built and searched level by level together."""

    def __init__(self, keys: np.ndarray, points: np.ndarray, sizes: np.ndarray):
        order = np.lexsort((sizes, keys))
        self.rows = order
        keys, upper, least, most = keys[order], points[order], sizes[order], sizes[order]
        self.levels = [(None, upper, least, most)]
        while True:
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            place = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
            starts = np.flatnonzero(place % FANOUT == 0)
            upper = np.maximum.reduceat(upper, starts)
            least, most = np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts)
            self.levels.append((np.append(starts, len(keys)), upper, least, most))
            keys = keys[starts]
            if len(np.unique(keys)) == len(keys):
                self.keys = keys
                break

    def search(self, keys: np.ndarray, points: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, row) with one key whose points allow a similarity of ``percent``."""
        node = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        query = np.flatnonzero(self.keys[node] == keys)
        node = node[query]
        for level in range(len(self.levels) - 1, -1, -1):
            children, upper, least, most = self.levels[level]
            passed = [self._may(points, sizes, query[i : i + 100_000], upper, least, most, node[i : i + 100_000], percent) for i in range(0, len(query), 100_000)]
            keep = np.concatenate(passed) if passed else np.zeros(0, bool)
            query, node = query[keep], node[keep]
            if level:
                n = children[node + 1] - children[node]
                query = np.repeat(query, n)
                node = np.repeat(children[node] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return query, self.rows[node]

    @staticmethod
    def _may(points, sizes, query, upper, least, most, node, percent) -> np.ndarray:
        size = sizes[query]
        common = most_common(points[query], upper[node])
        other = np.maximum(least[node], -(-percent * size // 100))
        return (percent * least[node] <= 100 * size) & (percent * size <= 100 * most[node]) & ((100 + percent) * common >= percent * (size + other))


def _points(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, GROUPS)


class JaccardJoin:
    """Steps of the join over one table; intermediate tables lie in the shared work folder."""

    def __init__(self, docs: DataFrame, id_column: str, text_column: str, gram: int, percent: int):
        self.docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
        self.spark, self.gram, self.percent = docs.sparkSession, gram, percent

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        path = work_dir(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def frequent_shingles(self) -> np.ndarray:
        """Shingles that many documents of a sample have; this sets the order, not the result."""
        gram = self.gram

        def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                every = np.concatenate(shingle_sets(batch.column("text"), gram))
                values, n = np.unique(every, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["shingle", "n"])

        share = min(1.0, SAMPLE_DOCUMENTS / max(1, self.docs.count()))
        counts = self.docs.sample(share, seed=7).mapInArrow(shingles, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
        often = counts.where(F.col("n") >= SAMPLE_FREQUENT).select("shingle").toArrow().column("shingle").to_numpy()
        return np.sort(often.astype(np.int64).view(np.uint64))

    def summaries(self) -> DataFrame:
        """doc_id, n_shingles, set_id and the point of every document."""
        gram = self.gram

        def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                sets = shingle_sets(batch.column("text"), gram)
                columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([_counts(s) for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "set_id", "point"])

        id_type = self.docs.schema["doc_id"].dataType.simpleString()
        return self._stored(self.docs.mapInArrow(summarise, f"doc_id {id_type}, n bigint, set_id bigint, point binary"), "shingle-summaries")

    def shared_keys(self) -> DataFrame:
        """key, set_id, n and the key's place in the set for the first shingles of every set that another set has among its first, too."""
        gram, percent, frequent = self.gram, self.percent, self.frequent_shingles()

        def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = set()
            for batch in slices(batches):
                keys, ids, sizes = [], [], []
                for s in shingle_sets(batch.column("text"), gram):
                    if not len(s) or (i := _set_id(s)) in seen:
                        continue
                    seen.add(i)
                    last = np.isin(s, frequent, assume_unique=True, kind="sort") if len(frequent) else np.zeros(len(s), bool)
                    order = np.sort(s >> np.uint64(1) | np.where(last, _LAST, np.uint64(0)))
                    keys.append(order[: len(s) - -(-percent * len(s) // 100) + 1])
                    ids.append(i)
                    sizes.append(len(s))
                if keys:
                    n = [len(k) for k in keys]
                    columns = [np.concatenate(keys).view(np.int64), np.repeat(np.array(ids, np.int64), n), np.repeat(np.array(sizes, np.int32), n), np.concatenate([np.arange(k, dtype=np.int32) for k in n])]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "set_id", "n", "place"])

        entries = self.docs.mapInArrow(first_shingles, "key bigint, set_id bigint, n int, place int")
        # Frequent keys are negative: they are shared anyway, and are spread over many tasks.
        frequent_key = F.col("key") < 0
        part = F.when(frequent_key, F.pmod(F.col("set_id"), F.lit(1024))).otherwise(0)
        same = Window.partitionBy("key", part)
        shared = entries.withColumn("low", F.min("set_id").over(same)).withColumn("high", F.max("set_id").over(same))
        return self._stored(shared.where(frequent_key | (F.col("low") < F.col("high"))).select("key", "set_id", "n", "place").distinct(), "shared-shingles")

    def links(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The pairs (a, b) of set ids that are alike, as the sets' first documents."""
        gram, percent = self.gram, self.percent
        side = lambda x: sets.select(F.col("set_id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("n", "point", "first_id")])
        both = pairs.join(side("a"), "a").join(side("b"), "b")

        def allowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    n = [batch.column(c).to_numpy() for c in ("n_a", "n_b")]
                    common = most_common(_points(batch.column("point_a")), _points(batch.column("point_b")))
                    may = pa.array((100 + percent) * common >= percent * (n[0] + n[1]))
                    yield batch.select(["first_id_a", "first_id_b"]).filter(may)

        may = self._stored(both.mapInArrow(allowed, "first_id_a bigint, first_id_b bigint"), "candidate-pairs")
        # A table of bits, of one size for any input, tells most documents that no pair needs them.
        bits = 1 << 23
        spot = F.pmod(F.xxhash64("id"), F.lit(bits))
        ids = may.select(F.explode(F.array("first_id_a", "first_id_b")).alias("id")).distinct()
        filled = ids.groupBy(F.shiftright(spot, 5).alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, cast(pmod(xxhash64(id), {bits}) & 31 as int)))").alias("bits")).toArrow()
        table = np.zeros(bits // 32, np.int64)
        table[filled.column("word").to_numpy()] = filled.column("bits").to_numpy()

        def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.column("spot").to_numpy()
                for part in slices(iter([batch.filter(pa.array((table[at >> 5] >> (at & 31)) & 1 == 1))])):
                    sets = [s.view(np.int64) for s in shingle_sets(part.column("text"), gram)]
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

        texts = self.docs.where("doc_id IS NOT NULL").withColumn("spot", F.pmod(F.xxhash64("doc_id"), F.lit(bits)))
        full = self._stored(texts.mapInArrow(needed, "id bigint, shingles array<bigint>"), "candidate-shingles")
        side = lambda x: full.select(F.col("id").alias(f"first_id_{x}"), F.col("shingles").alias(x))
        common = F.size(F.array_intersect("a", "b"))
        alike = 100 * common >= percent * (F.size("a") + F.size("b") - common)
        found = may.join(side("a"), "first_id_a").join(side("b"), "first_id_b").where(alike)
        return self._stored(found.select(F.col("first_id_a").alias("a"), F.col("first_id_b").alias("b")), "links")

    def hub_pairs(self, keys: DataFrame) -> DataFrame:
        """Every set with one set picked at random for each key: most of a family of copies meets in these."""
        hubs = keys.groupBy("key").agg(F.min_by(F.struct("set_id", "n"), F.xxhash64("key", "set_id")).alias("hub"))
        fits = (self.percent * F.col("n") <= 100 * F.col("hub.n")) & (self.percent * F.col("hub.n") <= 100 * F.col("n"))
        pairs = keys.join(hubs, "key").where(fits & (F.col("set_id") != F.col("hub.set_id")))
        return pairs.select(F.least("set_id", "hub.set_id").alias("a"), F.greatest("set_id", "hub.set_id").alias("b")).distinct()

    def other_pairs(self, keys: DataFrame, sets: DataFrame, found: DataFrame) -> DataFrame:
        """Pairs that share a key, lie in different components so far and may be alike by their points.

        Of a key's sets those outside its largest component look for partners
        among all.  Both sides are cut into blocks, so a key that very many
        sets share is searched by many tasks.
        """
        percent = self.percent
        label = sets.join(found, sets.first_id == found.node, "left").select("set_id", "point", F.coalesce("component", "first_id").alias("component"))
        known = self._stored(keys.join(label.drop("point"), "set_id"), "labelled-shingles")
        parts = known.groupBy("key", "component").agg(F.count("*").alias("size"))
        open_keys = parts.groupBy("key").agg(F.count("*").alias("parts"), F.sum("size").alias("size"), F.max_by("component", "size").alias("largest"), F.max("size").alias("most"))
        open_keys = open_keys.where("parts > 1 AND size > 2")
        blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
        open_keys = open_keys.select("key", "largest", blocks("size").alias("n_rows"), F.greatest(F.lit(1), F.ceil((F.col("size") - F.col("most")) / BLOCK)).cast("int").alias("n_queries"))
        rows = known.join(open_keys, "key")
        of = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int")
        every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
        index = rows.select("key", "set_id", "n", "place", "component", F.lit(False).alias("asks"), of("n_rows").alias("block"), F.explode(every("n_queries")).alias("asking"))
        asking = rows.where("component != largest").select("key", "set_id", "n", "place", "component", F.lit(True).alias("asks"), F.explode(every("n_rows")).alias("block"), of("n_queries").alias("asking"))
        dealt = index.union(asking).select("set_id", "n", "place", "component", "asks", F.xxhash64("key", "block", "asking").alias("tree")).join(label.select("set_id", "point"), "set_id")

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = []
            for batch in batches:
                held.append(batch)
                trees = batch.column("tree")
                if sum(b.num_rows for b in held) < 20_000 or trees[0] == trees[-1]:
                    continue
                table = pa.Table.from_batches(held)
                last = int(np.searchsorted(table.column("tree").to_numpy(), trees[-1].as_py()))
                yield pairs_in(table.slice(0, last))
                held = table.slice(last).combine_chunks().to_batches()
            if held:
                yield pairs_in(pa.Table.from_batches(held))

        def pairs_in(table: pa.Table) -> pa.RecordBatch:
            tree, ids, n, place, component, asks = (table.column(c).to_numpy() for c in ("tree", "set_id", "n", "place", "component", "asks"))
            points = _points(table.column("point"))
            a, b = np.flatnonzero(asks), np.flatnonzero(~asks)
            pairs = np.zeros((2, 0), np.int64)
            if len(a) and len(b):
                i, j = RTreeForest(tree[b], points[b], n[b]).search(tree[a], points[a], n[a], percent)
                i, j = a[i], b[j]
                # Alike sets have enough left from their first common shingle on; at later ones they need not be found again.
                left = np.minimum(n[i] - place[i], n[j] - place[j]).astype(np.int64)
                apart = (component[i] != component[j]) & ((100 + percent) * left >= percent * (n[i].astype(np.int64) + n[j]))
                pairs = np.sort([ids[i[apart]], ids[j[apart]]], axis=0)
                pairs = np.unique(pairs, axis=1)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], ["a", "b"])

        sorted_rows = dealt.repartition("tree").sortWithinPartitions("tree")
        return sorted_rows.mapInArrow(search, "a bigint, b bigint").distinct()

    def run(self) -> DataFrame:
        docs = self.summaries()
        sets = docs.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.first("point").alias("point"))
        sets = self._stored(sets, "shingle-sets")
        keys = self.shared_keys()
        links = self.links(self.hub_pairs(keys), sets)
        more = self.links(self.other_pairs(keys, sets, connected_components(links)), sets)
        found = connected_components(links.union(more))
        labels = sets.join(found, sets.first_id == found.node, "left").select("set_id", F.coalesce("component", "first_id").alias("component_id"))
        out = docs.join(labels, "set_id", "left")
        return out.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", gram: int = GRAM, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their shingle sets have ``percent`` of their union in
    common; the component is the least id that links lead to.  A text with
    fewer than ``gram`` words is one shingle.  A NULL or blank text has none
    and links with nothing.  Ids are unique integers; other columns are not
    read; an empty table gives no rows.
    """
    return JaccardJoin(docs, id_column, text_column, gram, percent).run()
