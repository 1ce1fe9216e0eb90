"""Remove repeated and nearly repeated lines, with DataFrame functions only.

A line within k edits of another one has at least one of that line's k + 1
segments unchanged, near the same place. Every line is therefore entered under
its own segments and under the few substrings that could equal a segment of a
line up to k characters shorter. Lines that meet under an entry are compared
with a banded bit-parallel edit distance. From the first line of the corpus on,
a line then goes if it is near an earlier one that stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.common import only_keys, read_texts, write_table
from tickwise.llm.links import covered_items, parity_marks

#: Insertions, deletions and replacements of one character between near copies.
MAX_EDITS = 2
#: Shorter lines (headings, list marks, blank lines) are part of a text's form and stay.
MIN_CHARS = 20


def segment_entries(line: Column, chars: Column, edits: int) -> Column:
    """Hashes of a line's segments and of its substrings that may equal another line's.

    A hash covers the segment's number, the length of the line it belongs to
    and its characters. For segment i of a line shorter by ``less``, an edit
    script leaves at most i edits before it and ``edits`` - i after it, which
    bounds how far it can have moved.
    """
    entries = []
    for less in range(edits + 1):
        length = chars - less
        width = F.floor(length / (edits + 1)).cast("int")
        wider_from = edits + 1 - length % (edits + 1)
        for i in range(edits + 1):
            start = width * i + F.greatest(F.lit(0), F.lit(i) - wider_from)
            size = width + F.when(F.lit(i) >= wider_from, 1).otherwise(0)
            for shift in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1):
                entries.append(F.xxhash64(F.lit(i), length, F.substring(line, start + shift + 1, size)))
    return F.array_distinct(F.array(*entries))


def _common_start(a: Column, b: Column) -> Column:
    """With how many equal characters both texts start, found by halving steps."""
    steps = F.array(*[F.lit(1 << n) for n in range(30, -1, -1)])
    shortest = F.least(F.length(a), F.length(b))

    def longer(common: Column, step: Column) -> Column:
        same = F.substring(a, common + 1, step) == F.substring(b, common + 1, step)
        return F.when((common + step <= shortest) & same, common + step).otherwise(common)

    return F.aggregate(steps, F.lit(0), longer)


def _without_common_start(a: Column, b: Column) -> tuple[Column, Column]:
    """Both texts without the characters they start with in common."""
    common = _common_start(a, b)
    return F.substring(a, common + 1, F.length(a)), F.substring(b, common + 1, F.length(b))


def _same_between(x: str, y: str, edits: int) -> Column:
    """Whether texts that differ at both ends can be at most ``edits`` edits apart.

    Two of the edits are at the ends. Of ``edits`` - 1 parts of what lies
    between, one must then be unchanged and have moved by fewer than ``edits``.
    """
    parts = max(edits - 1, 1)
    width = F.floor((F.length(x) - 2) / parts).cast("int")
    same = F.length(x) < 2 + parts
    for part in range(parts):
        start = width * part + 2
        for shift in range(1 - edits, edits):
            moved = F.when(start + shift >= 1, F.substring(y, start + shift, width))
            same = same | F.coalesce(F.substring(x, start, width) == moved, F.lit(False))
    return same


def within_edits(pairs: DataFrame, a: str, b: str, edits: int) -> DataFrame:
    """Keep the rows whose texts ``a`` and ``b`` are at most ``edits`` edits apart.

    What both start or end with in common is left out first. The rest then starts
    and ends with an edit, so most other pairs fail a comparison of what lies
    between. For each number of errors, one bit per diagonal of the band tells
    whether the cell there can be reached; a character moves all diagonals at once.
    """
    for names in ((a, b), ("_x", "_y")):
        x, y = _without_common_start(*map(F.col, names))
        # A generator's output is worked out once, not again wherever it is used.
        ends = F.inline(F.array(F.struct(F.reverse(x).alias("_x"), F.reverse(y).alias("_y"))))
        pairs = pairs.select(*(c for c in pairs.columns if c not in ("_x", "_y")), ends)
    pairs = pairs.where(_same_between("_x", "_y", edits))
    letters = F.inline(F.array(F.struct(F.split("_x", "").alias("_xs"), F.split("_y", "").alias("_ys"))))
    pairs = pairs.select("*", letters)
    band = (1 << (2 * edits + 1)) - 1

    def equal_diagonals(at: Column) -> Column:
        """Diagonals where this character of y equals the one of x."""
        bits = F.lit(0)
        for diagonal in range(-edits, edits + 1):
            same = F.when(at + diagonal >= 1, F.get("_xs", at + diagonal - 1) == F.get("_ys", at - 1))
            # Beyond the end of x there is no letter, so the comparison is null there.
            bits = bits + F.when(same, 1 << (diagonal + edits)).otherwise(0)
        return bits

    def step(reached: Column, equal: Column) -> Column:
        after = []
        for errors in range(edits + 1):
            cells = reached[errors].bitwiseAND(equal)
            if errors:
                fewer = reached[errors - 1]
                cells = cells.bitwiseOR(fewer).bitwiseOR(F.shiftright(fewer, 1)).bitwiseOR(F.shiftleft(after[-1], 1))
            after.append(cells.bitwiseAND(F.lit(band)))
        return F.array(*after)

    start = F.array(*[F.lit(((1 << (errors + 1)) - 1) << edits & band) for errors in range(edits + 1)])
    length = F.length("_y")
    columns = F.when(length > 0, F.transform(F.sequence(F.lit(1), F.greatest(length, F.lit(1))), equal_diagonals))
    last = F.aggregate(F.coalesce(columns, F.array().cast("array<int>")), start, step)[edits]
    diagonal = F.length("_x") - length
    near = (F.abs(diagonal) <= edits) & (last.bitwiseAND(F.expr(f"shiftleft(1, greatest(0, length(_x) - length(_y) + {edits}))")) != 0)
    return pairs.where(near).drop("_x", "_y", "_xs", "_ys")


def _steps_towards(x: Column, other: Column, common: Column) -> Column:
    """The text after each edit that can make it agree with the other one where they first differ."""
    start, letter = F.substring(x, F.lit(1), common), F.substring(other, common + 1, F.lit(1))
    rest, after = F.substring(x, common + 1, F.length(x)), F.substring(x, common + 2, F.length(x))
    return F.array(F.concat(start, letter, after), F.concat(start, after), F.concat(start, letter, rest))


def keys_by_difference(members: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keys under which lines at most two edits apart meet, for lines with the same ``first`` line.

    The place of a line is where it first and last differs from ``first``. If two
    similar lines have different places, the one that differs further out has an
    edit there, and one of three steps towards ``first`` undoes it. So they share a
    place at once or after one step, or two steps in all make them equal.
    """
    firsts = members.select("first").distinct().join(texts.select(F.col("node").alias("first"), F.col("line").alias("_first")), "first")
    lines = members.join(texts.select("node", F.col("line").alias("_form")), "node").join(firsts, "first")
    # Few lines take long here, so they are dealt to all cores, however small they are.
    lines = lines.repartition(members.sparkSession.sparkContext.defaultParallelism, "node", "first")

    def placed(forms: DataFrame) -> DataFrame:
        # A generator's output is worked out once, not again wherever it is used.
        back = F.struct(F.reverse("_form").alias("_back"), F.reverse("_first").alias("_first_back"))
        forms = forms.select("*", F.inline(F.array(back)))
        start = _common_start(F.col("_form"), F.col("_first"))
        end = _common_start(F.col("_back"), F.col("_first_back"))
        return forms.select("*", F.inline(F.array(F.struct(start.alias("_start"), end.alias("_end")))))

    def steps() -> Column:
        from_start = _steps_towards(F.col("_form"), F.col("_first"), F.col("_start"))
        from_end = _steps_towards(F.col("_back"), F.col("_first_back"), F.col("_end"))
        return F.array_distinct(F.concat(from_start, F.transform(from_end, F.reverse)))

    def key(kind: str, *values: Column | str) -> Column:
        return F.xxhash64(F.lit(kind), *values)

    # The line itself and what one step makes of it.
    forms = F.posexplode(F.concat(F.array("_form"), steps())).alias("_step", "_form")
    forms = placed(placed(lines).select(*members.columns, "_first", forms)).withColumn("_whole", F.col("_step") == 0)
    place, form = key("place", "first", "_start", "_end"), F.col("_form")
    one = F.when(F.col("_whole"), F.array(place, key("text", form))).otherwise(F.array(key("step", form)))
    stepped = F.transform(steps(), lambda text: key("text", text))
    other = F.when(F.col("_whole"), F.array(place)).otherwise(F.concat(F.array(place, key("step", form)), stepped))
    kept = [c for c in members.columns if c != "first"]
    keyed = write_table(forms.select(*kept, one.alias("one"), other.alias("other")), "line-keys")
    return tuple(keyed.select(*kept, F.explode(side).alias("bucket")) for side in ("one", "other"))


def remove_repeated_lines(
    df: DataFrame, key: str = "doc_id", column: str = "text", edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Cut lines that repeat an earlier one, or differ from it by a few edits.

    Lines end at a line feed. They are taken in order of their row's key, null
    first, and from top to bottom. A line goes if one that stays before it is
    equal or at most ``edits`` edits away, so a chain of small steps keeps a
    line wherever it has moved too far from the last one kept. Lines under
    ``min_chars`` characters always stay. Returns all columns and rows, with
    the text that is left, ``n_lines`` before, ``n_removed`` and
    ``removed_lines``: the place of each, and key and place of the first line
    that it repeats, counted from 0. Columns of these names are replaced. Null texts stay null, with no lines. Equal
    rows count as one text and keep the same lines.
    """
    rows = df.withColumn("_row", F.xxhash64(F.col(key).cast("string"), F.col(column)))
    lines = rows.where(F.col(column).isNotNull()).select(
        F.col(key).alias("key"), "_row", F.posexplode(F.split(column, "\n")).alias("at", "line")
    )
    lines = lines.withColumn("chars", F.length("line")).withColumn("node", F.xxhash64("line"))
    long_lines = lines.where(F.col("chars") >= max(min_chars, edits * (edits + 2)))
    # Each different line once, so that a line found everywhere is one entry of its buckets.
    different = write_table(long_lines.select("node", "line", "chars").distinct(), "lines")

    # Entries under which different lines meet; neighbours tell, however many rows one has.
    entries = different.select("node", F.col("chars").alias("size"), F.explode(segment_entries(F.col("line"), F.col("chars"), edits)).alias("bucket"))
    order = Window.partitionBy("bucket").orderBy("node")
    entries = entries.withColumn("before", F.lag("node").over(order)).withColumn("after", F.lead("node").over(order))
    places = write_table(
        entries.where("before != node or after != node").select("node", "size", F.col("size").alias("rest"), "bucket").distinct(), "line-places"
    )
    texts = only_keys(different.select("node", "line"), places, "node")
    texts = texts.select("node", "line", F.inline(F.array(F.struct(F.split("line", "").alias("letters")))))
    two_letters = F.transform("letters", lambda letter, at: F.concat(letter, F.get("letters", at + 1)))
    place = F.struct("key", "_row", "at")
    ranks = only_keys(long_lines.select("node", "key", "_row", "at"), places, "node").groupBy("node").agg(F.min(place).alias("rank"))
    texts = write_table(texts.withColumn("marks", parity_marks(two_letters)).drop("letters").join(ranks, "node"), "line-texts")
    places = write_table(places.join(texts.select("node", "marks", "rank"), "node"), "ranked-places")

    def verified(pairs: DataFrame) -> DataFrame:
        a, b = (texts.select(F.col("node").alias(x), F.col("line").alias(f"{x}_line")) for x in "ab")
        return within_edits(pairs.join(a, "a").join(b, "b"), "a_line", "b_line", edits).select("a", "b")

    def near(chars: Column, _: Column, least: Column, most: Column, apart: Column) -> Column:
        # An edit takes away at most two pairs of adjacent letters and adds two.
        return (least <= chars + edits) & (most >= chars - edits) & (apart <= 4 * edits)

    # Two steps settle two edits; lines that may be further apart are compared pair by pair.
    split = (lambda members: keys_by_difference(members, texts)) if edits <= 2 else None
    covered = covered_items(places, near, verified, split)
    members = long_lines.select("key", "_row", "at", "node").join(covered, "node", "left")
    members = members.withColumn("class", F.coalesce("keeper", "node")).select("key", "_row", "at", "class")
    # A line that stays comes before all that it covers, so it is the first of its class.
    firsts = members.groupBy("class").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    repeats = members.join(firsts, "class").where(~place.eqNullSafe(F.col("first")))
    removed = F.struct(F.col("at").alias("line"), F.col("first.key").alias("kept_key"), F.col("first.at").alias("kept_line"))
    cut = repeats.groupBy("_row").agg(F.sort_array(F.collect_set(removed)).alias("_cut"))

    result = rows.join(cut, "_row", "left").withColumn("_lines", F.split(column, "\n"))
    # The lines are used twice below, so Spark works them out once for each text.
    places_left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_cut.line"))
    left = F.array_join(F.transform(places_left, lambda at: F.col("_lines")[at]), "\n")
    added = ("n_lines", "n_removed", "removed_lines")
    kept = [c for c in df.columns if c.lower() not in (column.lower(), *added)]
    result = result.select(
        *kept,
        F.when(F.col("_cut").isNull(), F.col(column)).otherwise(left).alias(column),
        F.coalesce(F.size("_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.when(F.col("_cut").isNotNull(), F.size("_cut")), F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("_cut", F.array().cast(cut.schema["_cut"].dataType)).alias("removed_lines"),
    )
    return result.select(*(c for c in df.columns if c.lower() not in added), *added)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines that an earlier one has, give or take two edits."""
    return remove_repeated_lines(read_texts(spark, data_dir, "documents", "doc_id"))
