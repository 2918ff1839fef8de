"""Documents linked by the Jaccard similarity of their word shingles, found with PartEnum signatures.

Sets of shingles with a common signature are candidates, and only links between different components matter. First,
every member of a signature is compared with the group's first document, which the others were likely copied from; a
thousand copies of a text cost a thousand comparisons. What then still shares a signature across components mostly
just misses the limit. Only these sets sign once more, by fine ranges, and do without as many of the most common ones
as they can spare. Each round compares the members of a remaining signature with a few of their own, and more in each
round, until no signature joins different components. So no link between components is lost.

A comparison starts with a small parity sketch that can only underrate a difference, then is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import arrow_schema, batch_of, text_rows, utf8
from tessera.llm.components import components
from tessera.llm.partenum import fine_signatures, signatures
from tessera.llm.words import mixed, run_hashes, word_hashes
from tessera.sources.store import materialized

#: A text that is compared with very many others is sent to this many tasks at most.
TASKS_PER_TEXT = 1024

_SETS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_id", T.LongType()),
        T.StructField("sketch", T.BinaryType()),
    ]
)
_SIGNED = T.StructType([T.StructField(c, T.LongType()) for c in ("signature", "set_id")])
_FINELY_SIGNED = T.StructType([*_SIGNED, T.StructField("room", T.LongType())])
_PAIR = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted hashes; a text of fewer words is one shingle."""
    found = word_hashes((text or b"").lower())
    return np.unique(run_hashes(found, min(words, len(found)))) if len(found) else found


def set_id(own: np.ndarray) -> int:
    return int(np.add.reduce(mixed(own)).astype(np.int64)) if len(own) else 0


def sketch(own: np.ndarray) -> bytes:
    """Whether an odd number of elements falls on each of at least twice as many bits as there are elements."""
    bits = max(64, 1 << (2 * len(own)).bit_length())
    return np.packbits(np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def sketch_distance(a: bytes, b: bytes) -> int:
    """At most the number of elements in which two sets differ."""
    x, y = (np.frombuffer(s, np.uint8) for s in sorted((a, b), key=len))
    y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
    return int(np.bitwise_count(x ^ y).sum())


def _measure(words: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = arrow_schema(_SETS)
        for batch in batches:
            sizes, ids, sketches = [], [], []
            for text in utf8(batch.column("text")):
                own = shingles(text, words)
                sizes.append(len(own))
                ids.append(set_id(own) if len(own) else None)
                sketches.append(sketch(own))
            yield batch_of(schema, [batch.column("doc_id"), sizes, ids, sketches])

    return measure


def _sign(words: int, percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = arrow_schema(_SIGNED)
        for batch in batches:
            found: dict[int, np.ndarray] = {}
            for text in utf8(batch.column("text")):
                own = shingles(text, words)
                if len(own) and (key := set_id(own)) not in found:
                    found[key] = signatures(own, percent)
            if found:
                ids = np.repeat(np.array([*found], np.int64), [len(x) for x in found.values()])
                yield batch_of(schema, [np.concatenate([*found.values()]).view(np.int64), ids])

    return sign


def _sign_finely(words: int, percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = arrow_schema(_FINELY_SIGNED)
        for batch in batches:
            for key, text in zip(batch.column("set_id").to_pylist(), utf8(batch.column("text"))):
                own = shingles(text, words)
                if set_id(own) == key:  # else another text under the same key
                    signed, rooms = fine_signatures(own, percent)
                    yield batch_of(schema, [signed.view(np.int64), np.full(len(signed), key), rooms])

    return sign


def _may_link(percent: int):
    """Drops pairs whose sketches alone differ too much."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = arrow_schema(_PAIR)
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("a", "b", "size", "sketch_a", "sketch_b")))
            kept = [(a, b) for a, b, n, x, y in rows if (100 + percent) * sketch_distance(x, y) <= (100 - percent) * n]
            yield batch_of(schema, list(zip(*kept)) or [[], []])

    return check


def _link(words: int, percent: int):
    """Compares each text with the one of its group that comes first; rows arrive sorted by group."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, first, own_id = arrow_schema(_PAIR), np.zeros(0, np.uint64), None
        for batch in batches:
            linked = []
            columns = (batch.column(c).to_pylist() for c in ("a", "b"))
            for a, b, text in zip(*columns, utf8(batch.column("text"))):
                own = shingles(text, words)
                if set_id(own) != b:
                    continue  # another text under the same key
                if a == b:
                    first, own_id = own, a
                elif own_id == a:
                    common = len(np.intersect1d(first, own, assume_unique=True))
                    if 100 * common >= percent * (len(first) + len(own) - common):
                        linked.append((a, b))
            yield batch_of(schema, list(zip(*linked)) or [[], []])

    return link


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` of sets, with their common ``size``, that are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    pairs = materialized(pairs.mapInArrow(_may_link(percent), _PAIR), "pairs")
    task = F.pmod(F.xxhash64("b"), F.lit(TASKS_PER_TEXT)).alias("task")
    rows = pairs.select("a", "b", task)
    rows = rows.unionByName(rows.select("a", F.col("a").alias("b"), "task").distinct())
    rows = rows.join(texts.withColumnRenamed("set_id", "b"), "b").withColumn("later", F.col("a") != F.col("b"))
    ordered = rows.repartition("a", "task").sortWithinPartitions("a", "task", "later")
    return ordered.select("a", "b", "text").mapInArrow(_link(words, percent), _PAIR)


def _with_component(members: DataFrame, component: DataFrame) -> DataFrame:
    members = members.join(component, "set_id", "left")
    return members.withColumn("component", F.coalesce("component", "set_id"))


def _open_groups(members: DataFrame, component: DataFrame) -> DataFrame:
    """Members with their component, of signatures that still join different components."""
    members = _with_component(members, component)
    groups = members.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    return members.join(groups.where("x != y").select("signature"), "signature")


def _needed(signed: DataFrame, component: DataFrame) -> DataFrame:
    """Finely signed sets without the most common signatures that they can spare.

    Signatures within one component count as the rarest, since they can't lead to a new link.
    """
    signed = _with_component(signed, component)
    groups = signed.groupBy("signature").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n")
    )
    signed = signed.join(groups.where("x != y").select("signature", "n"), "signature")
    common_first = Window.partitionBy("set_id", "room").orderBy(F.desc("n"), F.desc("signature"))
    room = F.col("room").bitwiseAND((1 << 32) - 1)
    return signed.withColumn("at", F.row_number().over(common_first)).where(F.col("at") > room).select("signature", "set_id")


def near_copies(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest key that links lead to.

    Documents link when the Jaccard similarity of their sets of shingles of ``words`` words is at least ``percent``
    per cent. Texts that are null or have no words have no shingles and no links. Rows with one key and different
    texts are compared each by its own text; repeated rows keep their rows. Other columns are ignored.
    """
    docs = text_rows(docs, id_col, text_col)
    sets = materialized(docs.mapInArrow(_measure(words), _SETS), "sets")
    by_set = sets.where(F.col("set_id").isNotNull()).groupBy("set_id")
    first = by_set.agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    sizes = first.drop("sketch")

    signed = docs.mapInArrow(_sign(words, percent), _SIGNED)
    shared = signed.groupBy("signature").agg(F.min("set_id").alias("x"), F.max("set_id").alias("y"))
    members = signed.join(shared.where("x != y").select("signature"), "signature").distinct()
    members = materialized(members.join(sizes, "set_id"), "members")
    wanted = members.select("set_id", F.col("first").alias("doc_id")).distinct()
    texts = materialized(docs.join(wanted, "doc_id").select("set_id", "text"), "texts")

    def compared(members: DataFrame, component: DataFrame, taken: int) -> tuple[DataFrame, DataFrame]:
        """Components after comparing all members with up to ``taken`` of each signature, and those taken."""
        slot = F.pmod(F.xxhash64("set_id", F.lit(taken)), F.lit(taken))
        some = members.groupBy("signature", slot.alias("slot")).agg(F.min(F.struct("first", "set_id", "n_shingles", "component")).alias("s"))
        some = some.select("signature", F.col("s.set_id").alias("a"), F.col("s.n_shingles").alias("n"), F.col("s.component").alias("of_a"))
        alike = 100 * F.least("n", "n_shingles") >= percent * F.greatest("n", "n_shingles")
        pairs = members.join(some, "signature").where((F.col("component") != F.col("of_a")) & alike)
        pairs = pairs.select(F.least("a", "set_id").alias("a"), F.greatest("a", "set_id").alias("b"), (F.col("n") + F.col("n_shingles")).alias("size")).distinct()
        links = component.toDF("a", "b").unionByName(_links(pairs, first, texts, words, percent))
        return components(links).toDF("set_id", "component"), some.select("signature", F.col("a").alias("set_id"))

    none = members.select("set_id", F.col("set_id").alias("component")).where("false")
    component, _ = compared(_with_component(members, none), none, 1)
    still_open = _open_groups(members, component).select("set_id").distinct()
    signed = texts.join(still_open, "set_id", "left_semi").mapInArrow(_sign_finely(words, percent), _FINELY_SIGNED)
    members, taken = _needed(materialized(signed, "signed"), component).join(sizes, "set_id"), 1
    while not (members := materialized(_open_groups(members, component), "members")).isEmpty():
        component, done = compared(members, component, taken)
        # Whoever was compared with all others of a signature is done there.
        members = members.drop("component").join(done, ["signature", "set_id"], "left_anti")
        taken *= 64

    smallest = first.join(component, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    root = smallest.groupBy("component").agg(F.min("first").alias("component_id"))
    found = smallest.join(root, "component").select("set_id", "component_id")
    return sets.join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
