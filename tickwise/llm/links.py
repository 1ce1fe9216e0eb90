"""Links between similar items: which pairs to compare, and the components they form.

Items that may be similar share a bucket. Comparing all pairs of a bucket would
take time that grows with its square, so each item is first compared with one
other item of each bucket. That joins most items that belong together, and only
pairs that are still in different components have to be compared then.

Where an item may only go if it is itself similar to one that stays, components
say too little: ``covered_items`` settles the items one by one, in their order.
Crowded buckets are split there by how their items differ from the first one.

Items carry ``marks``, 64 bits of which similar items differ in few. They tell
most other pairs apart before the texts are fetched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import write_table

#: Whether two items of a bucket can be similar at all, by the size and rest of each
#: and the number of marks in which they differ. For the second one it must also hold
#: for a smaller size with a larger rest, which stand for a component.
PairTest = Callable[[Column, Column, Column, Column, Column], Column]
#: Takes the items of crowded buckets, each with an item ``first`` that all of its bucket have
#: in common. Returns them twice, without ``first`` but with keys in ``bucket``. Of two similar
#: items with the same ``first``, one has a key in the first frame that the other has in the second.
Splitter = Callable[[DataFrame], tuple[DataFrame, DataFrame]]
#: All pairs are made in buckets of this many items or fewer. Splitting costs some 50 keys an item.
CROWDED = 64
_FIELDS = ("node", "size", "rest", "marks")


def parity_marks(values: Column) -> Column:
    """64 bits, each telling whether an odd number of the array's values fall to it.

    Arrays that differ by n values, counting repeats, differ in at most n bits.
    """

    def flip(seen: Column, value: Column) -> Column:
        place = F.xxhash64(value).bitwiseAND(F.lit(63)).cast("int")
        return seen.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))

    return F.aggregate(values, F.lit(0).cast("bigint"), flip)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links (``a``, ``b``) reach from it.

    Each round gives every node the smallest label among its neighbours and
    then the label of its label, so long chains shorten by half. Only nodes
    that have links are returned. Rounds are written tables, so a lost
    executor costs at most one round.
    """
    # A generator gives both directions from one pass; a union would work the links out twice.
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = write_table(links.where("a != b").select(F.inline(ways)).distinct(), "links")
    labels = write_table(edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        better = labels.join(near, F.col("node") == F.col("a")).select("node", "component", F.least("component", "near").alias("via"))
        further = labels.select(F.col("node").alias("via"), F.col("component").alias("root"))
        moved = better.join(further, "via", "left").select(
            "node", F.least("via", "root").alias("component"), (F.least("via", "root") < F.col("component")).alias("moved")
        )
        labels = write_table(moved, "labels")
        if labels.where("moved").isEmpty():
            return labels.select("node", "component")


def _possible(test: PairTest, some: str = "b_marks", every: str = "b_marks") -> Column:
    """The test for an item a and an item b, or a component with marks that some and every item has."""
    marks = F.col("a_marks")
    apart = F.bit_count(marks.bitwiseAND(F.bitwise_not(some))) + F.bit_count(F.bitwise_not(marks).bitwiseAND(F.col(every)))
    return test(*(F.col(c) for c in ("a_size", "a_rest", "b_size", "b_rest")), apart)


def star_pairs(places: DataFrame, test: PairTest) -> DataFrame:
    """Each item of ``places`` (``bucket, node, size, rest, marks``) with the first one of each of its buckets."""
    first = F.first(F.struct(*_FIELDS)).over(Window.partitionBy("bucket").orderBy("node"))
    a = [F.col(f"first.{c}").alias(f"a_{c}") for c in _FIELDS]
    b = [F.col(c).alias(f"b_{c}") for c in _FIELDS]
    pairs = places.withColumn("first", first).where("first.node != node").select(*a, *b).where(_possible(test))
    return pairs.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()


def open_places(places: DataFrame, components: DataFrame, test: PairTest) -> DataFrame:
    """The places, with their ``component``, in buckets that hold more than one component.

    Those that fail the test even for the smallest size and largest rest of their
    bucket are left out, so that they aren't compared with each item there.
    """
    places = places.drop("component").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    present = places.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("open"), F.min("size").alias("least"), F.max("rest").alias("most")
    )
    able = test(F.col("size"), F.col("rest"), F.col("least"), F.col("most"), F.lit(0))
    return write_table(places.join(present.where("open"), "bucket").where(able).drop("open", "least", "most"), "open-places")


def neighbour_pairs(places: DataFrame, test: PairTest) -> DataFrame:
    """Each item of ``open_places`` with the next of its buckets, if that is in another component.

    The order is random and differs between buckets. An item that isn't similar
    to the first one of a large family so meets several other members.
    """
    fields = (*_FIELDS, "component")
    order = Window.partitionBy("bucket").orderBy(F.xxhash64("node", "bucket"), "node")
    pairs = places.withColumn("other", F.lag(F.struct(*fields)).over(order)).where("other.component != component")
    pairs = pairs.select(*(F.col(f"other.{c}").alias(f"a_{c}") for c in fields), *(F.col(c).alias(f"b_{c}") for c in fields))
    return pairs.where(_possible(test)).select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct()


def open_pairs(places: DataFrame, components: DataFrame, test: PairTest) -> DataFrame:
    """All possible pairs that share a bucket but aren't in one component yet."""
    places = open_places(places, components, test)
    a, b = (
        places.select("bucket", *(F.col(c).alias(f"{x}_{c}") for c in (*_FIELDS, "component"))) for x in "ab"
    )
    # An item meets whole components first, so that no pairs are made within one.
    others = b.groupBy("bucket", "b_component").agg(
        F.min("b_size").alias("b_size"), F.max("b_rest").alias("b_rest"), F.bit_or("b_marks").alias("some"), F.bit_and("b_marks").alias("every")
    )
    able = _possible(test, "some", "every")
    met = a.join(others, (a.bucket == others.bucket) & (F.col("a_component") < F.col("b_component")) & able)
    met = met.select(a.bucket, *(f"a_{c}" for c in _FIELDS), "b_component")
    pairs = met.join(b, ["bucket", "b_component"]).where(_possible(test))
    return pairs.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()


def leading_pairs(places: DataFrame, test: PairTest) -> DataFrame:
    """Items that come first by ``rank`` in all their buckets, each with the others there."""
    first = F.first(F.struct(*_FIELDS)).over(Window.partitionBy("bucket").orderBy("rank"))
    later = write_table(places.withColumn("first", first).where("first.node != node"), "later-places")
    a = [F.col(f"first.{c}").alias(f"a_{c}") for c in _FIELDS]
    pairs = later.select(*a, *(F.col(c).alias(f"b_{c}") for c in _FIELDS)).where(_possible(test))
    pairs = pairs.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()
    return pairs.join(later.select(F.col("node").alias("a")).distinct(), "a", "left_anti")


def earlier_pairs(places: DataFrame, test: PairTest) -> DataFrame:
    """All possible pairs that share a bucket, with the earlier item by ``rank`` as ``a``."""
    a, b = (places.select("bucket", *(F.col(c).alias(f"{x}_{c}") for c in (*_FIELDS, "rank"))) for x in "ab")
    pairs = a.join(b, "bucket").where((F.col("a_rank") < F.col("b_rank")) & _possible(test))
    return pairs.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()


def split_pairs(places: DataFrame, test: PairTest, split: Splitter) -> DataFrame:
    """``earlier_pairs``, but items of crowded buckets only meet under the keys that ``split`` gives them."""
    places = write_table(places.select("bucket", *_FIELDS, "rank"), "uncovered-places")
    sizes = places.groupBy("bucket").agg(F.count("*").alias("items"), F.min(F.struct("rank", "node")).alias("head"))
    crowded = write_table(sizes.where(F.col("items") > CROWDED).select("bucket", "head"), "crowded-buckets")
    if crowded.isEmpty():
        return earlier_pairs(places, test)
    # Buckets of one family mostly share a first item, or their first items share a bucket.
    # Each item is then taken once for all of them.
    heads = places.join(crowded, "bucket").groupBy("node").agg(F.min("head").alias("first"))
    firsts = crowded.join(heads, F.col("head.node") == F.col("node")).select("bucket", F.col("first.node").alias("first"))
    members = write_table(places.join(firsts, "bucket").select(*_FIELDS, "rank", "first").distinct(), "crowded-items")
    a, b = (
        keyed.select("bucket", *(F.col(c).alias(f"{x}_{c}") for c in (*_FIELDS, "rank"))).distinct()
        for x, keyed in zip("ab", split(members), strict=True)
    )
    met = a.join(b, "bucket").where((F.col("a_node") != F.col("b_node")) & _possible(test))
    one, other = F.struct(F.col("a_rank").alias("rank"), F.col("a_node").alias("node")), F.struct(F.col("b_rank").alias("rank"), F.col("b_node").alias("node"))
    met = met.select(F.least(one, other)["node"].alias("a"), F.greatest(one, other)["node"].alias("b"))
    return earlier_pairs(places.join(crowded, "bucket", "left_anti"), test).unionAll(met).distinct()


def covered_items(
    places: DataFrame, test: PairTest, verified: Callable[[DataFrame], DataFrame], split: Splitter | None = None
) -> DataFrame:
    """``node`` and ``keeper`` of the items that are similar to an earlier one that stays.

    ``places`` has a ``rank`` besides the other columns, different for each item.
    ``verified`` keeps the similar ones of the pairs (``a``, ``b``) it is given.
    ``split`` spares crowded buckets the comparison of all their pairs.
    Items without an earlier similar one stay and cover those similar to them; that
    is repeated with the rest, as often as the longest chain of such decisions.
    """

    def cover(links: DataFrame) -> DataFrame:
        return write_table(links.groupBy("b").agg(F.min("a").alias("keeper")).withColumnRenamed("b", "node"), "covered")

    # Most of a large family is similar to its first item and needs no other comparison.
    covered = fresh = cover(verified(leading_pairs(places, test)))
    rest = places.join(fresh, "node", "left_anti")
    links = write_table(verified(split_pairs(rest, test, split) if split else earlier_pairs(rest, test)), "links")
    while not links.isEmpty():
        fresh = cover(links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_anti"))
        covered = covered.unionAll(fresh)
        for end in "ab":
            links = links.join(fresh.select(F.col("node").alias(end)), end, "left_anti")
        links = write_table(links.select("a", "b"), "links")
    return covered
