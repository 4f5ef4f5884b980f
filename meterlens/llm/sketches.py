"""Document fingerprints: invertible Bloom lookup sketches of a text's paragraphs.

A text is cut into short paragraphs, whose digests go to three cells each of a small
table; a cell keeps the number of its digests, their exclusive or, and that of their check
hashes.  Subtracting the tables of two versions cancels what both have.  Peeling then takes
digests out of cells that hold a single one, until the table is empty and all differing
digests are known.  If it stops early, a larger table is tried.

Digests of long texts are first dealt to strata by their hash, so that the work grows in
proportion to the text.  A text's paragraphs are a set: order and repeats don't count for
likeness, while the fingerprint begins with a hash of the whole text and tells them apart.

Defined results: null text counts as empty, two texts without paragraphs are alike, and a
single document is followed by itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.session import workspace

# A sentence or line, cut after 200 characters.
PARAGRAPH = r"[^.!?\n]{1,200}[.!?\n]*|[.!?\n]+"
# Cells in each third of the tables that are tried in turn, and of the fingerprint's own.
SIZES, OWN_SIZE = (5, 11, 23, 47, 97, 199), 3
# Digests of both versions in a stratum, about.
STRATUM = 6
TURNS = 6


def digests(text: Column) -> Column:
    """Hashes of a text's distinct paragraphs."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _placed(digest: Column, sign: Column, size: int) -> Column:
    """A digest that counts ``sign`` times, with its cell in each third of the table, for which other bits of it are read."""
    places = [F.pmod(F.shiftright(digest, 20 * t), F.lit(size).cast("long")).cast("int").alias(f"p{t}") for t in range(3)]
    return F.struct(digest.alias("x"), sign.alias("s"), *places)


def _add(cell: Column, entry: Column) -> Column:
    return F.struct((cell["n"] + entry["s"]).alias("n"), cell["key"].bitwiseXOR(entry["x"]).alias("key"), cell["check"].bitwiseXOR(F.xxhash64(entry["x"])).alias("check"))


def sketch(found: Column, size: int) -> Column:
    """Table of three thirds of ``size`` cells for an array of digests."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))
    cells = F.sequence(F.lit(0), F.lit(size - 1))
    third = lambda placed, t: F.transform(cells, lambda c: F.aggregate(F.filter(placed, lambda e: e[f"p{t}"] == c), empty, _add))
    return _with(F.transform(found, lambda x: _placed(x, F.lit(1), size)), lambda placed: F.struct(*[third(placed, t).alias(f"t{t}") for t in range(3)]))


def subtracted(table: Column, other: Column) -> Column:
    """One table less another of the same size: digests that both hold cancel out."""
    less = lambda a, b: F.struct((a["n"] - b["n"]).alias("n"), a["key"].bitwiseXOR(b["key"]).alias("key"), a["check"].bitwiseXOR(b["check"]).alias("check"))
    return _with(F.struct(table.alias("a"), other.alias("b")), lambda both: F.struct(*[
        F.zip_with(both["a"][t], both["b"][t], less).alias(t) for t in ("t0", "t1", "t2")]))


def _cells(table: Column) -> Column:
    return F.concat(table["t0"], table["t1"], table["t2"])


def peeled(table: Column, size: int) -> Column:
    """The digests in a subtracted table, or null if they can't all be recovered.

    Each has its digest ``x`` and ``s``, which is 1 if the first version has it and -1 if the other has.
    """
    def turn(state: Column, _: Column) -> Column:
        single = F.filter(_cells(state["table"]), lambda c: (F.abs(c["n"]) == 1) & (c["check"] == F.xxhash64(c["key"])))
        taken = F.transform(F.array_distinct(single), lambda c: _placed(c["key"], -c["n"], size))
        third = lambda found, t: F.transform(state["table"][f"t{t}"], lambda cell, i: F.aggregate(F.filter(found, lambda f: f[f"p{t}"] == i), cell, _add))
        return _with(taken, lambda found: F.when(F.size(found) == 0, state).otherwise(F.struct(
            F.struct(*[third(found, t).alias(f"t{t}") for t in range(3)]).alias("table"),
            F.concat(state["found"], F.transform(found, lambda f: F.struct(f["x"].alias("x"), (-f["s"]).alias("s")))).alias("found"))))

    start = F.struct(table.alias("table"), F.array().cast("array<struct<x:bigint,s:int>>").alias("found"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(TURNS)), start, turn)
    return _with(end, lambda e: F.when(F.forall(_cells(e["table"]), lambda c: (c["n"] == 0) & (c["key"] == 0)), e["found"]))


def differing(own: Column, other: Column) -> Column:
    """Digests that only one version has, from the smallest pair of tables whose difference can be peeled.

    Digests of one stratum that not even the largest tables tell apart are not to be expected in
    any corpus; they end the job with an error rather than a wrong result.
    """
    tried = [peeled(subtracted(sketch(own, size), sketch(other, size)), size) for size in SIZES]
    return F.coalesce(*tried, F.raise_error(F.lit("paragraph digests can't be told apart")).cast("array<struct<x:bigint,s:int>>"))


def fingerprint(text: Column, found: Column) -> Column:
    """Hash of the text and its smallest table, in hexadecimal."""
    cells = F.transform(_cells(sketch(found, OWN_SIZE)), lambda c: F.concat(*[F.lpad(F.hex(c[f]), n, "0") for f, n in (("n", 8), ("key", 16), ("check", 16))]))
    return F.lower(F.concat(F.lpad(F.hex(F.xxhash64(text)), 16, "0"), F.array_join(cells, "")))


def following(docs: DataFrame) -> DataFrame:
    """The document with the next smaller doc_id, after the smallest the largest: doc_id, size, next_id.

    Ids are ranged over partitions and put in order there; one row for each partition links
    them up.
    """
    workspace(docs.sparkSession)
    ids = docs.select("doc_id", F.length("text").cast("long").alias("size")).repartitionByRange("doc_id")
    ids = ids.withColumn("part", F.spark_partition_id()).checkpoint()
    last = ids.groupBy("part").agg(F.max("doc_id").alias("last"))
    by_part = Window.orderBy("part")
    highest = F.max("last").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    last = last.select("part", F.coalesce(F.lag("last").over(by_part), highest).alias("before"))
    within = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ids.join(last, "part").select("doc_id", "size", F.coalesce(within, "before").alias("next_id"))


def with_edits(docs: DataFrame) -> DataFrame:
    """Each text with an edited version and the digests of the next document: doc_id, text, edited, next.

    In the edited version the start of the next document takes the place of the second half.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = following(docs).select(F.col("doc_id").alias("to"), F.floor(F.col("size") / 2).cast("int").alias("half"), "next_id")
    sent = docs.join(order, docs["doc_id"] == order["next_id"]).select(
        F.col("to").alias("doc_id"), "half", F.substr("text", F.lit(1), F.col("half")).alias("start"), digests(F.col("text")).alias("next"))
    kept = F.substr("text", F.lit(1), F.length("text") - F.col("half"))
    return docs.join(sent, "doc_id").select("doc_id", "text", F.concat(kept, "start").alias("edited"), "next")


def differences(pairs: DataFrame) -> DataFrame:
    """The paragraph digests in which two versions differ, for each stratum of each pair.

    ``pairs`` has doc_id, kind (a number that tells a document's pairs apart) and the digests
    ``own`` and ``other``.  The result has doc_id, kind, n (digests of both versions in the
    stratum) and ``differing``, an array of digests ``x`` with ``s``: 1 if only ``own`` has it,
    -1 if only ``other`` has.  Pairs without any digest have no row.
    """
    strata = F.ceil((F.size("own") + F.size("other")) / STRATUM)
    entry = lambda sign: lambda x: F.struct(F.pmod(F.xxhash64(x, F.lit(1)), strata).alias("stratum"), x.alias("x"), F.lit(sign).alias("s"))
    dealt = pairs.select("doc_id", "kind", F.inline(F.concat(F.transform("own", entry(1)), F.transform("other", entry(-1)))))
    side = lambda sign: F.collect_list(F.when(F.col("s") == sign, F.col("x")))
    dealt = dealt.groupBy("doc_id", "kind", "stratum").agg(side(1).alias("own"), side(-1).alias("other"))
    return dealt.select("doc_id", "kind", (F.size("own") + F.size("other")).alias("n"), differing(F.col("own"), F.col("other")).alias("differing"))


def compare(versions: DataFrame) -> DataFrame:
    """Fingerprints and likeness of each text, its edited version and the next document.

    ``versions`` comes from ``with_edits``.  Likeness is the share of common paragraphs among
    all paragraphs of both, by the digests that ``differences`` recovers.
    """
    rows = versions.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "text", "edited",
        digests(F.col("text")).alias("own"), digests(F.col("edited")).alias("new"), "next")
    rows = rows.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("text"), F.col("own")).alias("fingerprint"),
                       fingerprint(F.col("edited"), F.col("new")).alias("edited_fingerprint"), "own", "new", "next")
    names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint"]
    pair = lambda kind, other: F.struct(F.lit(kind).alias("kind"), F.col(other).alias("other"))
    strata = differences(rows.select("doc_id", "own", F.inline(F.array(pair(0, "new"), pair(1, "next")))))
    total = lambda value, kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, value)), F.lit(0))
    counts = strata.select("doc_id", "kind", "n", F.size("differing").alias("differing")).groupBy("doc_id").agg(
        *[total(F.col(c), k).alias(f"{c}{k}") for c in ("n", "differing") for k in (0, 1)])
    alike = lambda k: F.when(F.col(f"n{k}") > 0, (F.col(f"n{k}") - F.col(f"differing{k}")) / (F.col(f"n{k}") + F.col(f"differing{k}"))).otherwise(1.0)
    return rows.select("doc_id", *names).join(counts, "doc_id", "left").select("doc_id", *names, alike(0).alias("near_edited"), alike(1).alias("near_next"))
