"""Find documents whose word shingles agree, by groups of similar documents and their token unions.

1. Documents with equal shingle sets count as one set. MinHash bands bring
   similar sets together: of each band's sets the best connected is the centre,
   and a set that truly agrees with its centre joins the centre's group.
2. What is left are links between groups. Sets that meet in bands, directly or through
   others, are a family, partitioned into groups of bounded size with similar sets together. A
   token-group table holds each group's union. A set can agree with a set of another group only if that
   group's union covers enough of it, so only groups that do are opened, and their sets compared one by one.

Sets with no partner in any band, most of a corpus, cost nothing after the first
pass. The chance that two sets of similarity 0.8 share no band is about one in
ten million, and less for more similar sets; every link reported is checked
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm import fingerprints as fp
from logwarden.llm.tables import store, with_place
from logwarden.operators.graph import components

BANDS, ROWS = 30, 4
SHINGLE = 5
SIMILAR = 80  # per cent
#: Shingles and sets in a group of the last step, on average; two groups are compared in one task.
GROUP_TOKENS = 100_000
GROUP_SETS = 1_500

_rng = np.random.default_rng(11)
FACTORS = _rng.integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of ``ROWS`` MinHash values; equal sets have equal bands."""
    least = np.full(BANDS * ROWS, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at: at + 4096, None] * FACTORS).min(0), out=least)
    weights = fp.powers(fp.ORDER, ROWS)
    return fp.mixed((least.reshape(BANDS, ROWS) * weights).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in fp.blocks(texts):
        runs, first = fp.windows(fp.words(data, offsets), SHINGLE)
        for k in range(len(offsets) - 1):
            yield np.unique(runs[first[k]: first[k + 1]])


def _set_id(shingles: np.ndarray) -> int:
    """A hash of a whole set; 0 for the empty one."""
    if not len(shingles):
        return 0
    weights = fp.powers(fp.ORDER, len(shingles))
    return int(fp.mixed(np.array([(shingles * weights).sum(dtype=np.uint64)]))[0].view(np.int64)) or 1


def signatures(docs: DataFrame) -> DataFrame:
    """``key, set_id, n_shingles, bands`` for each row of ``key, text``."""
    kind = docs.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, sizes, bands = [], [], []
            for s in _sets(b.column("text")):
                ids.append(_set_id(s))
                sizes.append(len(s))
                bands.append(band_hashes(s).view(np.int64) if len(s) else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays([
                b.column("key"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                pa.array(bands, pa.list_(pa.int64()))], ["key", "set_id", "n_shingles", "bands"])

    return docs.select("key", "text").mapInArrow(
        run, f"key {kind}, set_id long, n_shingles long, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``set_id, shingles`` for each row of ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = list(_sets(b.column("text")))
            yield pa.RecordBatch.from_arrays([
                pa.array([_set_id(s) for s in sets], pa.int64()),
                pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set_id", "shingles"])

    return docs.select("text").mapInArrow(run, "set_id long, shingles array<long>")


def _agree(a: Column, b: Column) -> Column:
    """Whether two sets of shingles reach the similarity."""
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= SIMILAR * (F.size(a) + F.size(b) - both)


def _checked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` that agree."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").where(_agree(F.col("of_a"), F.col("of_b"))).select("a", "b")


def similar_sets(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """``set_id, component`` of all sets linked with another; ``signed`` is the stored table of signatures."""
    nodes = signed.where("set_id <> 0").groupBy("set_id").agg(
        F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.min("key").alias("key"))
    banded = store(nodes.select("set_id", "n", F.explode("bands").alias("band")), "bands")
    shared = banded.groupBy("band").agg(F.count("*").alias("met")).where("met > 1")
    members = store(banded.join(shared, "band"), "band-members")

    # The more partners a set has over all bands, the more central it is.
    central = members.groupBy("set_id").agg(F.sum("met").alias("partners"))
    ranked = members.join(central, "set_id").withColumn("rank", F.struct("partners", "set_id"))
    centres = ranked.groupBy("band").agg(F.max("rank").alias("centre"))
    nearest = members.join(centres, "band").groupBy("set_id").agg(F.max("centre").alias("centre"))

    wanted = signed.join(central.select("set_id"), "set_id", "left_semi").groupBy("set_id").agg(F.min("key").alias("key"))
    wanted = store(wanted.select(F.col("key").alias("wanted")).distinct(), "wanted-keys")
    found = docs.join(wanted, docs["key"].eqNullSafe(wanted["wanted"]), "left_semi")
    sets = store(shingle_sets(found).dropDuplicates(["set_id"]), "shingle-sets")

    stars = store(_checked(nearest.select(F.col("set_id").alias("a"), F.col("centre.set_id").alias("b")).where("a <> b"),
                           sets), "stars")
    grouped = components(stars).withColumnsRenamed({"node": "set_id", "component": "grp"})
    members = store(members.join(grouped, "set_id", "left").select(
        "band", "set_id", "n", F.coalesce("grp", "set_id").alias("grp")), "grouped-members")
    opened = _between_groups(members, sets)
    return components(stars.union(opened)).withColumnRenamed("node", "set_id")


def _between_groups(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that join groups whose sets meet in a band."""
    several = members.groupBy("band").agg(F.min("grp").alias("g0"), F.max("grp").alias("g1")).where("g0 <> g1")
    met = members.join(several.select("band"), "band")
    of_set = met.select("set_id", "n", "grp").distinct()
    # A shingle that one set alone holds is in no other group's union.
    tokens = sets.join(of_set, "set_id").select("set_id", F.explode("shingles").alias("token"))
    alone = tokens.groupBy("token").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other")) \
        .where("set_id = other").groupBy("set_id").agg(F.count("*").alias("alone"))
    able = of_set.join(alone, "set_id", "left").where(
        100 * (F.col("n") - F.coalesce("alone", F.lit(0))) >= SIMILAR * F.col("n"))
    able = store(able.join(met.select("set_id", "band"), "set_id").select("set_id", "n", "grp", "band"), "able-members")

    # Sets that meet in a band, directly or through others, are one family.
    chained = able.join(able.groupBy("band").agg(F.min("set_id").alias("b")), "band")
    family = components(chained.select(F.col("set_id").alias("a"), "b")).withColumnRenamed("node", "set_id")
    lead = able.groupBy("grp").agg(F.min("band").alias("lead"))
    of_family = able.select("set_id", "n", "grp").distinct().join(family, "set_id").join(lead, "grp")
    grouped = store(_grouped(of_family), "token-groups")
    return _opened(grouped, sets).join(sets, "set_id").select("component", "i", "j", "set_id", "grp", "shingles") \
        .groupBy("component", "i", "j").applyInArrow(_open, "a long, b long")


def _grouped(of_family: DataFrame) -> DataFrame:
    """Each set's group ``own`` and all groups of its family, ``groups``.

    Sets that are known to agree, or share their least band, lie together, unless they are too many for one group.
    """
    parts = F.ceil(F.greatest(F.sum("n") / GROUP_TOKENS, F.count("*") / GROUP_SETS))
    near = of_family.join(of_family.groupBy("component").agg(parts.alias("parts")), "component") \
        .withColumn("near", F.pmod("lead", "parts")).drop("parts")
    split = near.groupBy("component", "near").agg(parts.alias("parts"))
    own = F.shiftleft("near", 32) + F.pmod(F.xxhash64("set_id"), F.col("parts"))
    dealt = near.join(split, ["component", "near"]).select("component", "set_id", "n", "grp", own.alias("own"))
    return dealt.join(dealt.groupBy("component").agg(F.collect_set("own").alias("groups")), "component")


def _opened(grouped: DataFrame, sets: DataFrame) -> DataFrame:
    """``component, i, j, set_id, grp`` for the pairs of groups ``i, j`` in which a set has to be compared."""
    alone = grouped.where(F.size("groups") == 1).select("component", F.col("own").alias("i"), F.col("own").alias("j"), "set_id", "grp")
    several = grouped.where(F.size("groups") > 1)
    tokens = several.join(sets, "set_id").select("component", "set_id", "own", F.size("groups").alias("of"), F.explode("shingles").alias("token"))
    unions = tokens.groupBy("component", "token").agg(F.collect_set("own").alias("held"), F.first("of").alias("of"))
    # A token in all unions counts once, under -1, not once for each group.
    unions = unions.select("component", "token", F.when(F.size("held") == F.col("of"), F.array(F.lit(-1).cast("long"))).otherwise(F.col("held")).alias("held"))
    covered = tokens.drop("of").join(unions, ["component", "token"]).select("set_id", F.explode("held").alias("other")) \
        .groupBy("set_id", "other").agg(F.count("*").alias("tokens")) \
        .groupBy("set_id").agg(F.map_from_entries(F.collect_list(F.struct("other", "tokens"))).alias("covered"))
    by = lambda group: F.coalesce(F.try_element_at("covered", group), F.lit(0))
    enough = F.filter("groups", lambda g: 100 * (by(g) + by(F.lit(-1).cast("long"))) >= SIMILAR * F.col("n"))
    return several.join(covered, "set_id").select("component", "set_id", "grp", "own", F.explode(enough).alias("other")).select(
        "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id", "grp").union(alone)


def _open(sets: pa.Table) -> pa.Table:
    """Links between the sets of two groups, enough to connect all that are connected.

    The columns of the matrix are the shingles that several sets hold. Sets that
    these columns cover too little of are left out before the rest are compared.
    """
    ids, grp = (sets.column(c).to_numpy() for c in ("set_id", "grp"))
    lists = sets.column("shingles").combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    _, column, held = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(ids)), size)
    in_union = held[column] > 1
    covered = np.bincount(owner[in_union], minlength=len(ids))
    able = 100 * covered >= SIMILAR * size
    keep = in_union & able[owner]
    row = (np.cumsum(able) - 1)[owner[keep]]
    columns, column = np.unique(column[keep], return_inverse=True)
    ids, grp, size = ids[able], grp[able], size[able]
    both = np.zeros((len(ids), len(ids)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, len(columns), 4096):
        lo, hi = np.searchsorted(column, [at, at + 4096])
        part = np.zeros((len(ids), 4096), np.float32)
        part[row[lo:hi], column[lo:hi] - at] = 1
        both += part @ part.T
    linked = (100 * both >= SIMILAR * (size[:, None] + size - both)) | (grp[:, None] == grp)
    label = np.arange(len(ids))
    while len(ids):
        lower = np.where(linked, label, len(ids)).min(1)
        if (lower == label).all():
            break
        label = lower
    apart = grp != grp[label] if len(ids) else np.empty(0, bool)
    return pa.table({"a": ids[apart], "b": ids[label[apart]]})


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row: the smallest id that its links reach.

    The set of a text is its distinct runs of five words (all its words if there
    are fewer), with A-Z as a-z. Null and texts without words have the empty set and stand
    alone, as do rows without a partner. Rows with equal ids are kept as they are;
    null ids are passed over in the choice of the smallest id if there is another.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = store(signatures(rows), "signatures")
    linked = similar_sets(rows, signed)
    keys = signed.select("key", "set_id", "n_shingles")
    sets = keys.where("set_id <> 0").groupBy("set_id").agg(F.min("key").alias("least")).join(linked, "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    first = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    named = store(sets.join(first, "component").select(F.col("set_id").alias("of"), "component_id"), "similar-sets")
    return keys.join(named, keys["set_id"] == named["of"], "left").select(
        F.col("key").alias("doc_id"), "n_shingles", F.coalesce("component_id", "key").alias("component_id"), "set_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose group has an earlier row; all texts without words stay."""
    rows = with_place(docs)
    found = similar_documents(rows.select("place", "row.text"), "place")
    later = store(found.where("doc_id <> component_id").select(F.col("doc_id").alias("place")), "later-copies")
    return rows.join(later, "place", "left_anti").select("row.*")
