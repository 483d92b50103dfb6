"""Groups of documents whose shingle sets are similar, by an exact grouped prefix join.

Two sets of similarity ``t`` or more share a member among the first few of each, in whatever
order all sets are sorted. Sets are sorted with members that many texts have last, so texts meet by what is
rare in them:

1. Documents with equal sets count as one set, and sets with equal prefixes and sizes become one group.
2. Prefix members that several groups have bring these together; size and position rule out most pairs.
3. One set stands for each group: it is compared with the others of its group, and with those that stand for
   the most ordinary group of each such run. The links found join sets.
4. Pairs of groups whose sets are still apart are expanded into their sets, and these are compared, all of them.

Step 4 makes the result whole; step 3 spares it the pairs inside large groups of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.llm.components import components
from salesfold.llm.staging import Scratch, staged
from salesfold.llm.textbytes import Block, blocks, lowered, mix, text_shingles

#: A shingle is reported as common when so many of the texts counted at once have it; the most common ones are remembered.
COMMON_IN_SOME = 2
COUNTED_AT_ONCE = 500_000
COMMON_KEPT = 500_000
#: A run of more sets than this is kept whole; in a shorter one, those that fit no other are left out at once.
SHORT_RUN = 1000
#: Text bytes for each bucket of prefix members.
BUCKET_TEXT = 64 << 20
#: Marks a row that names a set of a group instead of a prefix member.
MEMBER = -1


def _sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of each text (row, hash), their number, and a hash of the whole set (0 where it is empty)."""
    row, value = text_shingles(lowered(block), words)
    size = np.bincount(row, minlength=len(block))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value), dtype=np.uint64)])
    ends = np.cumsum(size)
    node = mix((total[ends] - total[ends - size]) ^ mix(size.astype(np.uint64)))
    return row, value, size, np.where(size > 0, node, np.uint64(0)).view(np.int64)


def _least_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Members that sets of these sizes share at least if they are similar enough."""
    return -(-(a + b) * percent // (100 + percent))


def _common(words: int):
    """Shingles that ``COMMON_IN_SOME`` or more of some thousand texts have, with their number there."""

    def counted(values: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(values), return_counts=True)
        many = counts >= COMMON_IN_SOME
        return pa.record_batch([pa.array(found[many].view(np.int64)), pa.array(counts[many])], ["hash", "n"])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values: list[np.ndarray] = []
        for batch in batches:
            for block in blocks(batch["text"]):
                values.append(_sets(block, words)[1])
                if sum(map(len, values)) >= COUNTED_AT_ONCE:
                    yield counted(values)
                    values.clear()
        if values:
            yield counted(values)

    return emit


def _prefixes(words: int, percent: int, buckets: int, common: np.ndarray, often: np.ndarray):
    """Prefix members of every group of a block, by bucket: hash, group, size of its sets and the member's position.

    The sets of a group come along with the group in place of the hash and ``MEMBER`` in place of the position.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                row, value, size, node = _sets(block, words)
                _, first = np.unique(node, return_index=True)
                own = np.zeros(len(block), bool)
                own[first] = True
                row, value = row[own[row]], value[own[row]]
                at = np.minimum(np.searchsorted(common, value), max(len(common) - 1, 0))
                rank = np.where(common[at] == value, often[at], 0) if len(common) else np.zeros(len(value), np.int64)
                order = np.lexsort([rank, row])  # equal ranks stay in order of hash
                row, value = row[order], value[order]
                begin = np.searchsorted(row, np.arange(len(block)))
                position = np.arange(len(row)) - begin[row]
                kept = position <= size[row] - -(-size[row] * percent // 100)
                row, value, position = row[kept], value[kept], position[kept]
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value), dtype=np.uint64)])
                ends = np.searchsorted(row, np.arange(len(block) + 1))
                group = mix(mix(total[ends[1:]] - total[ends[:-1]]) + size.astype(np.uint64))
                sets = np.flatnonzero(own & (size > 0))
                lead = np.zeros(len(block), bool)
                lead[sets[np.unique(group[sets], return_index=True)[1]]] = True
                value, position, row = value[lead[row]], position[lead[row]], row[lead[row]]
                owner = np.concatenate([group[row].view(np.int64), node[sets]])
                value = np.concatenate([value, group[sets]])
                position = np.concatenate([position, np.full(len(sets), MEMBER)])
                row = np.concatenate([row, sets])
                bucket = ((value >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                parts = [(k, order[edges[k] : edges[k + 1]]) for k in np.flatnonzero(np.diff(edges)).tolist()]
                columns = (value, owner, size[row].astype("<i4"), position.astype("<i4"))
                yield pa.record_batch([pa.array([k for k, _ in parts], pa.int32()), *(pa.array([c[i].tobytes() for _, i in parts], pa.binary()) for c in columns)], ["bucket", "hashes", "nodes", "sizes", "positions"])

    return emit


def _fits(size: np.ndarray, position: np.ndarray, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sets can be similar enough if their first common member has these positions."""
    return np.minimum(size[i] - position[i], size[j] - position[j]) >= _least_overlap(size[i], size[j], percent)


def _shared(percent: int):
    """The prefix members of a bucket that bring together groups which fit each other, a row for each group; and all sets of groups."""

    def emit(table: pa.Table) -> pa.Table:
        value, node, size, position = (np.concatenate([np.frombuffer(x.as_buffer(), k) for chunk in table[c].chunks for x in chunk]) for c, k in (("hashes", "<u8"), ("nodes", "<i8"), ("sizes", "<i4"), ("positions", "<i4")))
        order = np.lexsort([node, value])
        new = np.concatenate([[True], (value[order][1:] != value[order][:-1]) | (node[order][1:] != node[order][:-1])])
        order = order[new]
        order = order[np.lexsort([size[order], value[order]])]
        value, node, size, position = value[order], node[order], size[order].astype(np.int64), position[order].astype(np.int64)
        long = np.zeros(len(value), bool)
        far = np.flatnonzero(value[SHORT_RUN:] == value[:-SHORT_RUN])
        long[far] = long[far + SHORT_RUN] = True
        kept = long.copy()
        left = np.arange(len(value))
        for gap in range(1, SHORT_RUN + 1):
            left = left[left + gap < len(value)]
            left = left[value[left] == value[left + gap]]
            if not len(left):
                break
            kept[left] |= long[left + gap]
            kept[left + gap] |= long[left]
            fits = left[_fits(size, position, left, left + gap, percent)]
            kept[fits] = kept[fits + gap] = True
        kept |= position == MEMBER
        return pa.table({"hash": value[kept].view(np.int64), "node": node[kept], "size": size[kept].astype(np.int32), "position": position[kept].astype(np.int32)})

    return emit


def _pairs(percent: int, centred: bool):
    """Pairs of sets with a common prefix member, different labels, and sizes and positions that allow the similarity."""

    def emit(table: pa.Table) -> pa.Table:
        value, node, size, position, label = (table[c].to_numpy() for c in ("hash", "node", "size", "position", "label"))
        order = np.lexsort([node, position, value]) if centred else np.lexsort([node, size, value])
        value, node, size, position, label = value[order], node[order], size[order].astype(np.int64), position[order], label[order]
        found, limit = [], [1_000_000]

        def add(i: np.ndarray, j: np.ndarray) -> None:
            fits = (label[i] != label[j]) & _fits(size, position, i, j, percent)
            a, b = node[i[fits]], node[j[fits]]
            found.append(np.column_stack([np.minimum(a, b), np.maximum(a, b)]))
            if sum(map(len, found)) > limit[0]:
                found[:] = [np.unique(np.concatenate(found), axis=0)]
                limit[0] = max(limit[0], 2 * len(found[0]))

        if centred:
            new = np.concatenate([[True], value[1:] != value[:-1]])
            add(np.flatnonzero(new)[np.cumsum(new) - 1], np.arange(len(value)))
            add(np.arange(len(value) - 1)[~new[1:]], np.arange(1, len(value))[~new[1:]])
        else:
            left, gap = np.arange(len(value)), 1
            while len(left):
                left = left[left + gap < len(value)]
                left = left[(value[left] == value[left + gap]) & (100 * size[left] >= percent * size[left + gap])]
                add(left, left + gap)
                gap += 1
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return emit


def _similar(percent: int, kind: str):
    """Pairs similar enough by their members, numbers of type ``kind``.

    Shortened members can only look more alike than whole ones, so no similar pair is lost by them.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), kind), np.frombuffer(y.as_buffer(), kind)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                kept.append(100 * shared >= percent * (len(both) - shared))
            yield pa.record_batch([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return emit


def similar_documents(docs: DataFrame, percent: int = 80, words: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, ``n_shingles`` and ``component_id``, the smallest id reachable over similar documents.

    A document's set holds its distinct ``words``-word shingles, A-Z in lower case; with fewer words, the whole
    sequence. Documents are linked if their sets' common members are ``percent`` percent or more of all
    members. Links are exact up to collisions of 64-bit hashes.

    A null or empty text, or one without words, is linked with nothing and is its own component. Null ids take part, and
    a component of null ids alone has a null ``component_id``. Repeated ids are kept, a row each.
    """
    found = _labelled(docs, percent, words, id_column, text_column)
    smallest = found.where("n_shingles > 0").groupBy("label").agg(F.min("id").alias("component_id"))
    full = found.where("n_shingles > 0").join(smallest, "label").select("id", "n_shingles", "component_id")
    empty = found.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return full.unionByName(empty).withColumnRenamed("id", id_column)


def without_similar(docs: DataFrame, percent: int = 80, words: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each component of ``similar_documents``, with all columns, and every row without words.

    The row with the smallest id stays, one with a null id only where no other is; of equal ids, that with the smallest
    checksum of id and text. Of rows with equal id and text one stays. Only such repeated rows are shuffled with their text.
    """
    found = _labelled(docs, percent, words, id_column, text_column).where("n_shingles > 0")
    rows = found.groupBy("label", "id", "row").count()
    first = rows.groupBy("label").agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("first"))
    key = max(docs.columns, key=len) + " row"  # no column of the caller's has this name
    changed = staged(rows.join(first, "label").where("row != first or count > 1").select(F.col("row").alias(key), (F.col("row") == F.col("first")).alias("stays")), "similar-rows")
    keyed = docs.withColumn(key, F.xxhash64(id_column, text_column))
    single = keyed.join(changed.select(key), key, "left_anti")
    repeated = keyed.join(changed.where("stays").select(key), key, "left_semi").dropDuplicates([key])
    return single.unionByName(repeated).select(docs.columns)


def _labelled(docs: DataFrame, percent: int, words: int, id_column: str, text_column: str) -> DataFrame:
    """Per row: ``id``, ``row`` (a checksum of id and text), ``n_shingles`` and the ``label`` of its component."""
    texts = docs.select(F.col(text_column).alias("text"))
    chosen = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(id_column, text_column).alias("row"), F.col(text_column).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                _, _, size, node = _sets(block, words)
                yield pa.record_batch([*(batch[c].slice(block.first, len(block)) for c in ("id", "row")), pa.array(node), pa.array(size), pa.array(np.diff(block.offsets))], ["id", "row", "node", "n_shingles", "n_bytes"])

    info = staged(chosen.mapInArrow(describe, "id long, row long, node long, n_shingles long, n_bytes long"), "shingle-sets")
    total = info.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BUCKET_TEXT))

    # Which shingles are common only decides the order, so a bounded list of them changes the cost, never the result.
    common = texts.mapInArrow(_common(words), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "hash").limit(COMMON_KEPT).toArrow()
    hashes, often = common["hash"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(hashes)
    met = texts.mapInArrow(_prefixes(words, percent, buckets, hashes[order], often[order]), "bucket int, hashes binary, nodes binary, sizes binary, positions binary")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                _, value, size, node = _sets(block, words)
                ends = np.concatenate([[0], np.cumsum(size)])
                whole, short = (pa.array([v[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()) for v in (value, (value >> np.uint64(48)).astype("<u2")))
                yield pa.record_batch([pa.array(node), whole, short], ["node", "members", "short"])

    with Scratch() as scratch:
        runs = scratch(met.groupBy("bucket").applyInArrow(_shared(percent), "hash long, node long, size int, position int"), "prefix-runs")
        prefixes = runs.where(F.col("position") != MEMBER).withColumnRenamed("node", "group")
        members = runs.where(F.col("position") == MEMBER).select(F.col("hash").alias("group"), "node", "size")
        stand = members.groupBy("group").agg(F.min("node").alias("node"), F.count("*").alias("n_sets"))
        met_groups = prefixes.select("group").distinct().withColumn("met", F.lit(True))
        groups = scratch(stand.join(met_groups, "group", "left").where("met or n_sets > 1").drop("met"), "set-groups")
        members = scratch(members.join(groups.select("group", "n_sets"), "group"), "group-sets")
        # One row of each set that takes part, found by a checksum of its id and text.
        owners = info.join(members.select("node"), "node").groupBy("node").agg(F.min("row").alias("row")).select("row")
        sources = docs.select(F.xxhash64(id_column, text_column).alias("row"), F.col(text_column).alias("text")).join(owners, "row").dropDuplicates(["row"])
        sets = scratch(sources.select("text").mapInArrow(gather, "node long, members binary, short binary"), "members")

        def compared(pairs: DataFrame, sets: DataFrame, column: str, kind: str) -> DataFrame:
            x, y = (sets.select(F.col("node").alias(n), F.col(column).alias(m)) for n, m in (("a", "x"), ("b", "y")))
            return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_similar(percent, kind), "a long, b long")

        def met_pairs(labelled: DataFrame, centred: bool) -> DataFrame:
            bucketed = labelled.select("hash", "node", "size", "position", "label", F.pmod(F.xxhash64("hash"), F.lit(buckets)).alias("bucket"))
            return bucketed.groupBy("bucket").applyInArrow(_pairs(percent, centred), "a long, b long").distinct()

        def linked(pairs: DataFrame) -> DataFrame:
            # Most pairs of merely related texts fall here, at a quarter of the bytes.
            likely = scratch(compared(pairs, sets, "short", "<u2"), "likely-pairs")
            nodes = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
            return compared(likely, sets.join(nodes, "node", "left_semi"), "members", "<u8")

        between = prefixes.join(groups, "group").select("hash", "node", "size", "position")
        inside = members.where("n_sets > 1").select(F.col("group").alias("hash"), "node", "size", F.lit(0).alias("position"))
        first = components(linked(met_pairs(between.unionByName(inside).withColumn("label", F.col("node")), True)))

        # A group whose sets are all joined has their label, another one its own.
        labelled = scratch(members.join(first, "node", "left").select("group", "node", F.coalesce("label", "node").alias("label")), "labelled-sets")
        states = labelled.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high"))
        apart = F.col("low") != F.col("high")
        runs = prefixes.join(states.select("group", F.when(apart, F.col("group")).otherwise(F.col("low")).alias("label")), "group")
        mixed = runs.groupBy("hash").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
        pairs = met_pairs(runs.join(mixed.select("hash"), "hash").withColumnRenamed("group", "node"), False)
        pairs = pairs.unionByName(states.where(apart).select(F.col("group").alias("a"), F.col("group").alias("b")))
        x, y = (labelled.select(F.col("group").alias(g), F.col("node").alias(n), F.col("label").alias(m)) for g, n, m in (("a", "x", "x_label"), ("b", "y", "y_label")))
        expanded = pairs.join(x, "a").join(y, (pairs["b"] == y["b"]) & (F.col("x_label") != F.col("y_label")) & ((F.col("a") != y["b"]) | (F.col("x") < F.col("y"))))
        rest = linked(expanded.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
        joined = components(first.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(rest))

    return info.join(joined, "node", "left").withColumn("label", F.coalesce("label", "node"))
