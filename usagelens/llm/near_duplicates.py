"""Near-duplicate groups by HyperMinHash sketches and an exact check.

1. Every text becomes its set of hashed word shingles. Equal sets are one
   *set* from here on, however many documents have it.
2. A HyperMinHash sketch of each set: the hash space is cut into 256 buckets;
   a bucket's register holds the leading-zero count and 10 mantissa bits of its
   smallest hash, 2 bytes in all. Only an empty bucket borrows the register of
   a full one, in an order that is fixed for each bucket.
3. Registers are cut into 42 bands of 6. Sets that agree in a band are linked
   with the band's smallest set if the similarity estimated from their
   registers, corrected for chance collisions, is at least ``NEIGHBOUR``.
   Connected sets form a neighbourhood. Two sets with similarity 0.8 share
   about 11 bands; that they share none has a probability of 3 in a million.
   In large tables, many unlike sets may share a band. Those that aren't like
   its smallest set meet again where they agree in a second band too, and so on
   up to ``LEVELS`` bands, so each set meets few others at a time.
4. Within a neighbourhood the full sets are compared, and sets that reach the
   similarity are linked. Large neighbourhoods are dealt out in blocks. A few
   sets visit every block, which joins the groups of different blocks. Sets that
   are still outside the neighbourhood's largest group after that are compared
   with every other block, at most a block of them at a time, so no link is
   missed and no task gets more than about two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.batches import map_batches, stored
from usagelens.llm.components import connected_components
from usagelens.llm.membership import maybe_in, membership_bitmap
from usagelens.llm.words import WordHashes, shingle_set, signed, spaced_words

BUCKETS = 256
MANTISSA_BITS = 10
BAND_ROWS = 6
BANDS = BUCKETS // BAND_ROWS
NEIGHBOUR = 0.6
"""Least estimated similarity of neighbours. Estimates have a standard
deviation of 0.03, so this is far below any similarity that links documents."""
SETTLED = 0.85
"""Estimated similarity to a band's smallest set from which on every set that is
linked with one of the two is a neighbour of the other."""
LEVELS = 4
"""Bands in which sets have to agree at most to be compared."""
COMPANIONS = 8
"""Choices of further bands that are tried for each crowded one."""
BLOCK_SHINGLES = 500_000
"""Shingles (8 bytes each) that are compared in one group."""
VISITED = 8
"""Sets of a block for each one that visits it from the rest of its neighbourhood."""

_FIRST = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(56)
_LENDERS = np.array([np.random.default_rng(b).permutation(BUCKETS)
                     for b in range(BUCKETS)]).astype(np.uint8)

_MIXERS = np.random.default_rng(BUCKETS).integers(1 << 63, size=(BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted, non-empty set of 64-bit hashes."""
    start = np.searchsorted(shingles, _FIRST)
    full = np.flatnonzero(np.diff(np.append(start, len(shingles))))
    smallest = (shingles[start[full]] << np.uint64(8)) | np.uint64(255)
    fraction, exponent = np.frexp(smallest.astype(np.float64))
    mantissa = np.minimum((2 * fraction - 1) * 2 ** MANTISSA_BITS, 2 ** MANTISSA_BITS - 1)
    registers = (np.maximum(64 - exponent, 0) * 2 ** MANTISSA_BITS + mantissa).astype(np.uint16)
    if len(full) < BUCKETS:
        own, registers = registers, registers[_LENDERS[:, full].argmin(axis=1)]
        registers[full] = own
    return registers


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray,
                         size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from rows of registers, less the share of equal
    registers that two disjoint sets of these sizes would have."""
    equal = (a == b).mean(axis=1)
    a, b = np.maximum(size_a / BUCKETS, 1.0), np.maximum(size_b / BUCKETS, 1.0)
    chance = a * b / (a + b) ** 2 / (2 * np.log(2)) / 2 ** MANTISSA_BITS
    return (equal - chance) / (1 - chance)


def links(sets: list[np.ndarray], percent: int, group: np.ndarray,
          start: int = 0) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets which are linked, directly or
    through others: 100 * intersection >= ``percent`` * union. Sets with the same
    number in ``group`` are connected already. Sets before ``start`` aren't
    compared with each other."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(np.concatenate(sets), kind="stable")
    owner = np.repeat(np.arange(len(sets)), sizes)[order]
    values = np.concatenate(sets)[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(values)))
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    begin = np.concatenate([[0], np.cumsum(sizes)])
    group, found = group.copy(), []
    for i in range(start, len(sets)):
        mine = place[begin[i]:begin[i + 1]]
        mine = mine[count[mine] > 1]
        if not len(mine):
            continue
        owners = np.concatenate([owner[f:f + c] for f, c in zip(first[mine], count[mine])])
        shared = np.bincount(owners, minlength=len(sets))[:i]
        near = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[:i] - shared))
        for g in np.setdiff1d(group[near], group[i]):
            found.append((i, int(near[group[near] == g][0])))
            group[group == g] = group[i]
    return found


def _features(documents: DataFrame, words: int) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()),
                        ("n_shingles", pa.int64()), ("set_id", pa.int64()),
                        ("sketch", pa.binary())])
    hashes = WordHashes()

    def features(batch):
        n, ids, sketches = [], [], []
        for text in batch.column("text").to_pylist():
            s = shingle_set(hashes.of(spaced_words(text)), words)
            n.append(len(s))
            ids.append(_set_id(s) if len(s) else None)
            sketches.append(sketch(s).tobytes() if len(s) else None)
        return {"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
                "n_shingles": n, "set_id": ids, "sketch": sketches}

    return map_batches(documents, features, schema)


def _set_id(shingles: np.ndarray) -> int:
    return int(signed(np.array([xxhash.xxh3_64_intdigest(shingles.tobytes())], np.uint64))[0])


def band_keys(registers: np.ndarray, level: int) -> np.ndarray:
    """A key for each choice of companions, row of ``registers`` and band: rows
    with the same key agree in that band and ``level - 1`` others. The last six
    bits are the number of the band."""
    bands = registers[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).astype(np.uint64) + np.uint64(1)
    mixed = (bands * _MIXERS).sum(axis=2)
    mixed ^= mixed >> np.uint64(29)
    steps = range(1, COMPANIONS + 1 if level > 1 else 2)
    keys = np.stack([sum(np.roll(mixed, -i * step, axis=1) for i in range(level)) * _MIXERS[step, 0] for step in steps])
    return (keys & ~np.uint64(63) | np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _neighbourhoods(sets: DataFrame) -> DataFrame:
    """``(node, component)`` of the sets that have neighbours."""
    met = _met(sets.select("set_id", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("sketch", 2 * BAND_ROWS * i + 1, 2 * BAND_ROWS)).bitwiseAND(-64) + i
        for i in range(BANDS)])).alias("key")), sets)
    groups = connected_components(met.where("near").select("a", "b"))
    for level in range(2, LEVELS + 1):
        crowded = stored(_crowded(met, groups), "crowded")
        if crowded.isEmpty():
            break
        met = _met(_further_keys(crowded, sets, level), sets)
        groups = connected_components(groups.union(met.where("near").select("a", "b")).toDF("a", "b"))
    return groups


def _crowded(met: DataFrame, groups: DataFrame) -> DataFrame:
    """``set_id`` and the ``bands`` in which it may still find a set of another of
    the ``groups``. Of those that share a band, most are often in one group: the
    sets outside it look for all others in the bands ``seeks``."""
    unsettled = met.where("bands != 0 AND NOT settled").join(groups.withColumnRenamed("node", "a"), "a", "left").select(
        F.col("a").alias("set_id"), "b", "bands", F.coalesce("component", "a").alias("group"))
    sizes = unsettled.groupBy("b", "group").agg(F.count("*").alias("sets"), F.bit_or("bands").alias("bands"))
    main = sizes.groupBy("b").agg(F.max_by("group", F.struct("sets", "group")).alias("main"))
    outside = sizes.join(main, "b").where("group != main").groupBy("b", "main").agg(F.bit_or("bands").alias("outside"))
    return (unsettled.join(outside, "b")
            .select("set_id", F.expr("bands & outside AS bands"), F.expr("group != main AS apart"))
            .where("bands != 0").groupBy("set_id").agg(
                F.bit_or("bands").alias("bands"), F.bit_or(F.expr("IF(apart, bands, 0)")).alias("seeks")))


def _further_keys(crowded: DataFrame, sets: DataFrame, level: int) -> DataFrame:
    """``set_id`` and each ``key`` by which it meets sets that agree in one of its
    crowded bands and ``level - 1`` others. Keys that no seeking set has are left out."""
    crowded = crowded.join(sets.select("set_id", "sketch"), "set_id")

    def keys_of(rows, column, sought=None):
        def keys(batch):
            registers = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, BUCKETS)
            shared = batch.column(column).to_numpy()[:, None] >> np.arange(BANDS) & 1 == 1
            found = [own[:, bands].ravel() for own, bands in zip(band_keys(registers, level).swapaxes(0, 1), shared)]
            if sought:
                found = [own[maybe_in(sought.value, own.view(np.uint64))] for own in found]
            return {"set_id": batch.column("set_id"), "keys": found}

        return map_batches(rows, keys, pa.schema([("set_id", pa.int64()), ("keys", pa.list_(pa.int64()))])).select(
            "set_id", F.explode("keys").alias("key"))

    sought = membership_bitmap(keys_of(crowded.where("seeks != 0"), "seeks"), F.col("key"))
    return keys_of(crowded, "bands", sought)


def _with_centres(members: DataFrame) -> DataFrame:
    """Pair each set with the smallest set of each of its keys (``members``:
    set_id, key): ``set_id``, ``centre`` and, as bits, the ``bands`` that they share
    with further sets."""
    same_key = Window.partitionBy("key")
    band = F.expr("shiftleft(1L, CAST(key & 63 AS INT))")
    return (members.withColumns({"centre": F.min("set_id").over(same_key), "sets": F.count("*").over(same_key)})
            .where("set_id > centre").groupBy("set_id", "centre")
            .agg(F.bit_or(F.when(F.col("sets") > 2, band).otherwise(0)).alias("bands")))


def _met(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare the sets of each key (``members``: set_id, key) with the smallest
    of them: ``a``, ``b``, the ``bands`` they share with others, whether they are
    ``near``, and whether ``a`` is ``settled``: all sets that are linked with it are near ``b``."""
    one = sets.select("set_id", "n_shingles", "sketch")
    two = sets.select(F.col("set_id").alias("centre"), F.col("n_shingles").alias("centre_shingles"),
                      F.col("sketch").alias("centre_sketch"))

    def compare(batch):
        def registers(column):
            return np.frombuffer(b"".join(batch.column(column).to_pylist()),
                                 np.uint16).reshape(-1, BUCKETS)
        likeness = estimated_similarity(
            registers("sketch"), registers("centre_sketch"), batch.column("n_shingles").to_numpy(),
            batch.column("centre_shingles").to_numpy())
        return {"a": batch.column("set_id"), "b": batch.column("centre"), "bands": batch.column("bands"),
                "near": likeness >= NEIGHBOUR, "settled": likeness >= SETTLED}

    return stored(map_batches(
        _with_centres(members).join(one, "set_id").join(two, "centre"), compare,
        pa.schema([("a", pa.int64()), ("b", pa.int64()), ("bands", pa.int64()), ("near", pa.bool_()),
                   ("settled", pa.bool_())])), "met")


def _full_sets(documents: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the ``chosen`` documents, one or more rows for each.
    Rows of other documents are mostly dropped before anything is shuffled."""
    key = F.xxhash64("doc_id", "text_hash")
    bitmap = membership_bitmap(chosen, key)
    hashes = WordHashes()

    def full(batch):
        keep = np.flatnonzero(maybe_in(
            bitmap.value, batch.column("key").to_numpy().view(np.uint64)))
        texts = batch.column("text").take(pa.array(keep)).to_pylist()
        sets = [shingle_set(hashes.of(spaced_words(t)), words) for t in texts]
        return {"set_id": [_set_id(s) for s in sets], "shingles": [s.tobytes() for s in sets]}

    return map_batches(documents.select("text", key.alias("key")), full,
                       pa.schema([("set_id", pa.int64()), ("shingles", pa.binary())]))


def _linked(dealt: DataFrame, percent: int) -> DataFrame:
    """Compare the full sets that have the same ``cell`` and ``block``: each one
    that ``seeks`` links with all that have another ``label``."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(table):
        ids, first = np.unique(table.column("set_id").to_numpy(), return_index=True)
        seeks = table.column("seeks").to_numpy()[first]
        order = np.argsort(seeks, kind="stable")
        ids, first = ids[order], first[order]
        rows = table.column("shingles").take(pa.array(first)).to_pylist()
        group = np.unique(table.column("label").to_numpy()[first], return_inverse=True)[1]
        found = links([np.frombuffer(r, np.uint64) for r in rows], percent, group,
                      np.count_nonzero(~seeks))
        return pa.table({"a": ids[[i for i, _ in found]], "b": ids[[j for _, j in found]]}, schema)

    return dealt.select("cell", "block", "set_id", "shingles", "label", "seeks").groupBy(
        "cell", "block").applyInArrow(compare, "a bigint, b bigint")


def _links(full: DataFrame, hoods: DataFrame, total: int, percent: int, block: int) -> DataFrame:
    """Links between the sets of each neighbourhood (``hoods``: set_id, hood,
    n_shingles, blocks). Small neighbourhoods are compared together, ``block``
    shingles at a time; a large one has ``blocks`` of its own."""
    cells = max(1, total // block)
    placed = full.join(hoods, "set_id").select(
        "set_id", "shingles", "blocks",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("hood"), F.lit(cells)))
        .otherwise(F.col("hood")).alias("cell"),
        F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("blocks")).alias("block"))
    large = hoods.where("blocks > 1")
    if large.isEmpty():
        return _linked(placed.withColumns({"label": F.col("set_id"), "seeks": F.lit(True)}), percent)
    placed = stored(placed, "shingle-sets")
    every_block = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    visits = F.pmod(F.xxhash64("set_id", F.lit(2)), VISITED * F.col("blocks")) == 0
    within = stored(_linked(placed.withColumns({
        "block": F.explode(F.when(visits, every_block).otherwise(F.array("block"))),
        "label": F.col("set_id"), "seeks": F.lit(True)}), percent), "links")
    labelled = stored(large.join(
        connected_components(within).withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "hood", "n_shingles", F.coalesce("component", "set_id").alias("label")), "labels")
    return within.union(_linked(_across_blocks(placed, labelled, block), percent))


def _across_blocks(placed: DataFrame, labelled: DataFrame, block: int) -> DataFrame:
    """Deal out the sets that are outside their neighbourhood's largest group
    in parties of about ``block`` shingles. Each party meets every block."""
    largest = F.struct("sets", "label")
    # A row for each large neighbourhood: far fewer than there are blocks.
    parties = (labelled.groupBy("hood", "label").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("n"))
               .groupBy("hood").agg(F.max_by("label", largest).alias("main"),
                                    (F.sum("n") - F.max_by("n", largest)).alias("outside"))
               .where("outside > 0")
               .select("hood", "main", (F.floor(F.col("outside") / block) + 1).alias("parties")))
    sets = placed.join(labelled.join(F.broadcast(parties), "hood").drop("hood", "n_shingles"), "set_id")
    hosts = sets.withColumns({"seeks": F.lit(False), "party": F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("parties") - 1))})
    guests = (sets.where("label != main").withColumns({
        "seeks": F.lit(True), "party": F.pmod(F.xxhash64("set_id", F.lit(3)), F.col("parties")),
        "home": F.col("block"), "block": F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))})
        .where("block != home").drop("home"))
    return hosts.unionByName(guests).withColumn("block", F.col("party") * F.col("blocks") + F.col("block"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group ``documents`` (doc_id, text; other columns are ignored) whose sets
    of ``words``-word shingles have 100 * intersection >= ``percent`` * union,
    directly or through other documents.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (0 for a NULL or
    blank text), ``component_id`` (smallest doc_id of the group), ``kept``
    (whether doc_id is the component_id), ``group`` (a number for the group; NULL
    without words) and ``text_hash`` (``xxhash64`` of the text). Texts without words are linked with nothing. Repeated rows and
    repeated doc_ids are rows like any other. A NULL doc_id counts as larger
    than all others; such a row is kept if its group has no other id.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                                 F.xxhash64("text").alias("text_hash"))
    features = stored(_features(documents, words), "sketches")
    sets = stored(features.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"),
        F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch")), "sets")
    narrow = sets.select("set_id", "first.doc_id", "first.text_hash", "n_shingles")
    hoods = _neighbourhoods(sets).join(narrow, F.col("node") == F.col("set_id")).select(
        "set_id", F.col("component").alias("hood"), "doc_id", "text_hash", "n_shingles")
    hoods = stored(hoods, "neighbourhoods")
    sizes = hoods.groupBy("hood").agg(
        (F.floor(F.sum("n_shingles") / block_shingles) + 1).alias("blocks"))
    total = hoods.agg(F.sum("n_shingles")).first()[0] or 0
    linked = _links(_full_sets(documents, hoods, words),
                    hoods.select("set_id", "hood", "n_shingles").join(sizes, "hood"),
                    total, percent, block_shingles)
    groups = connected_components(linked)
    members = narrow.join(groups, F.col("node") == F.col("set_id"), "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("group"))
    smallest = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = members.join(smallest, "group").select("set_id", "component_id", "group")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return features.drop("sketch").join(found, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"), "group", "text_hash")


def one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents``, with all their columns, without near
    duplicates: of each group of ``near_duplicates``, the row with the smallest
    doc_id stays. Texts without words stay, once for each doc_id."""
    found = near_duplicates(documents, words, percent)
    key = F.xxhash64("doc_id", "text_hash")
    kept = (found.where("kept").groupBy(F.coalesce("group", key)).agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"))
        .select(F.xxhash64("first.doc_id", "first.text_hash").alias("key")))
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64(
        F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key"))
    return (rows.join(kept, "key", "left_semi")
            .withColumn("repeat", F.row_number().over(Window.partitionBy("key").orderBy("key")))
            .where("repeat = 1").select("document.*"))
