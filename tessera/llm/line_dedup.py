"""Line deduplication by an exact set-similarity join, in DataFrame functions only.

Lines are compared as sets of words; a later line goes when its Jaccard similarity with an
earlier one is at least 0.8. Lines with fewer than ``MIN_WORDS`` different words go only if an
earlier line is exactly the same.

Words stand between spaces and are compared without case. Equal sets are one entry of the
join, so a line that stands in a third of all documents is compared once. Words are ordered
by rarity. Two similar sets must share a word among the first few of that order (the prefix),
at places that leave enough words behind them, and must be of similar size. Sketches of the
sets rule out most pairs that pass; the rest are compared in full.

A set needs one earlier similar set to go, not all of them. Among the sets with a common prefix
word, each first tries the earlier one that stands in most lines, the one just before it, and
the first. Only where none of these looks similar is it paired with all. So a group of near
copies costs one pair for each member, though every two of them are similar. Sets whose single
partner turns out not to be similar are paired with all afterwards.

Rarity comes from a table of fixed size that counts words by hash, so that it needs no join
with a vocabulary; any fixed order gives the same result. Words are held as 56-bit hashes
below their rarity.

Defined results for odd input: a null text stays null; lines keep their white space; the
order of documents is that of ``doc_id`` (nulls first), and rows that share an id are one
document whose lines come in turn, so equal lines at the same place of such rows all stay;
blank lines stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.llm.common import read_corpus
from tessera.llm.components import worth_joining
from tessera.session import Stages, materialize

MIN_WORDS = 5
# Similar when SIMILAR_DEN * intersection >= SIMILAR_NUM * union.
SIMILAR_NUM, SIMILAR_DEN = 8, 10
# Slots of the rarity table.
RARITY_SLOTS = 1 << 20
# Words of 64 bits in the sketches that rule out candidates. In the index only sets of more than
# LONG_SET words have them all; for the others one is enough.
SKETCH_PARTS = 4
LONG_SET = 96


def _words(line: Column) -> Column:
    return F.split(F.lower(line), " ")


def _lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (its number from 0) and ``content`` of the lines that are not blank."""
    return (documents.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line", "content"))
            .filter(F.trim("content") != ""))


def _rarity(documents: DataFrame) -> DataFrame:
    """One row with an array: for each slot the magnitude of the number of words that fall
    on it."""
    words = documents.select(F.explode(_words(F.replace("text", F.lit("\n"), F.lit(" ")))).alias("word"))
    counts = words.groupBy(_slot(F.xxhash64("word")).alias("slot")).agg(F.count("*").alias("n"))
    return (documents.sparkSession.range(RARITY_SLOTS).select(F.col("id").cast("int").alias("slot")).join(counts, "slot", "left")
            .select("slot", F.floor(F.log2(F.coalesce("n", F.lit(0)) + 1) * 2).cast("byte").alias("magnitude"))
            .agg(F.array_sort(F.collect_list(F.struct("slot", "magnitude"))).alias("all")).select(F.col("all")["magnitude"].alias("rarity")))


def _slot(number: Column) -> Column:
    return number.bitwiseAND(F.lit(RARITY_SLOTS - 1)).cast("int")


def _word_sets(lines: DataFrame, rarity: DataFrame) -> DataFrame:
    """Adds ``words`` to lines: their different words as numbers whose order is that of
    rarity, magnitude first and hash after it."""
    hashes = F.array_remove(F.transform(_words(F.col("content")), lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))
    # Numbers that cannot be null are sorted without boxing.
    magnitude = lambda h: F.coalesce(F.get("rarity", _slot(h)).cast("long"), F.lit(0).cast("long"))
    number = lambda h: F.shiftleft(magnitude(h), 56).bitwiseOR(F.shiftrightunsigned(h, 8))
    return (lines.select("doc_id", "line", "content", F.array_distinct(hashes).alias("hashes"), rarity.scalar().alias("rarity"))
            .select("doc_id", "line", "content", F.sort_array(F.transform("hashes", number)).alias("words")))


def _parity(part: int = 0, parts: int = 1) -> Column:
    """For each of 64 bits whether an odd number of words falls on it, of the words in this
    part. Two sets differ in at least as many words as these bits differ."""
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(F.lit(63)).cast("int"))
    mine = lambda w: bit(w) if parts == 1 else F.when(F.shiftright(w, 6).bitwiseAND(F.lit(parts - 1)) == part, bit(w)).otherwise(F.lit(0).cast("long"))
    return F.aggregate("words", F.lit(0).cast("long"), lambda s, w: s.bitwiseXOR(mine(w)))


_PARITIES = [f"parity{i}" for i in range(SKETCH_PARTS)]


def _short_sketch() -> list[Column]:
    """The sketch of a set in the index. The parts of a long set together, by exclusive or, are
    what a smaller set has as its first part."""
    long = F.size("words") > LONG_SET
    return [F.when(long, _parity(i, SKETCH_PARTS)).otherwise(F.lit(0).cast("long") if i else _parity()).alias(p)
            for i, p in enumerate(_PARITIES)]


def _least_overlap(a: Column, b: Column) -> Column:
    """The fewest common words with which sets of these sizes are similar."""
    return F.ceil((a + b) * SIMILAR_NUM / (SIMILAR_NUM + SIMILAR_DEN))


def _most_differences(a: Column, b: Column) -> Column:
    """The most words by which similar sets of these sizes can differ."""
    return a + b - 2 * _least_overlap(a, b)


# What is known of a set wherever one of its prefix words stands: a number made of how often it
# stands in lines (as a magnitude), its size and the place of the word; where it stands first
# (which names it); and its sketch. Everything here is sent once for each prefix word.
_ENTRY = ["shape", "doc_id", "line", *_PARITIES]
_SHAPE_BITS = 28


def _shape(often: Column, size: Column, at: Column) -> Column:
    return F.shiftleft(often.cast("long"), 2 * _SHAPE_BITS).bitwiseOR(F.shiftleft(size.cast("long"), _SHAPE_BITS)).bitwiseOR(at.cast("long"))


Entry = dict[str, Column]


def _entry(prefix: str = "", within: str | None = None) -> Entry:
    """The parts of an entry, which are columns of their own or lie within one."""
    return {c: F.col(within)[c] if within else F.col(prefix + c) for c in _ENTRY}


def _size(entry: Entry) -> Column:
    return F.shiftright(entry["shape"], _SHAPE_BITS).bitwiseAND(F.lit((1 << _SHAPE_BITS) - 1).cast("long"))


def _words_from_here(entry: Entry) -> Column:
    """The words of a set from the place of this prefix word on."""
    return _size(entry) - entry["shape"].bitwiseAND(F.lit((1 << _SHAPE_BITS) - 1).cast("long"))


def _plausible(a: Entry, b: Entry) -> Column:
    """Whether sets can be similar by their sizes and sketches."""
    smaller, greater = F.least(_size(a), _size(b)), F.greatest(_size(a), _size(b))
    differ = [a[p].bitwiseXOR(b[p]) for p in _PARITIES]
    apart = sum((F.bit_count(d) for d in differ[1:]), F.bit_count(differ[0]))
    together = F.bit_count(reduce(Column.bitwiseXOR, differ))
    same_kind = (smaller > LONG_SET) | (greater <= LONG_SET)
    most = (smaller + greater) * (SIMILAR_DEN - SIMILAR_NUM)
    return ((smaller * SIMILAR_DEN >= greater * SIMILAR_NUM)
            & (F.when(same_kind, apart).otherwise(together) * (SIMILAR_DEN + SIMILAR_NUM) <= most))


def _first_in_common(a: Entry, b: Entry) -> Column:
    """Whether this can be the first word that similar sets share: then all words they share
    stand from here on. Every similar pair meets at such a word."""
    least = (_size(a) + _size(b)) * SIMILAR_NUM
    return ((_words_from_here(a) * (SIMILAR_DEN + SIMILAR_NUM) >= least)
            & (_words_from_here(b) * (SIMILAR_DEN + SIMILAR_NUM) >= least))


def _place(entry: Entry) -> Column:
    return F.struct(entry["doc_id"].alias("doc_id"), entry["line"].alias("line"))


def _can_be_partner(other: Entry, entry: Entry) -> Column:
    return _plausible(entry, other) & (_place(other) < _place(entry))


def _earlier_partners(index: DataFrame) -> DataFrame:
    """``first`` and ``other``, the first places of a set and of an earlier one that can be
    similar; ``guess`` if only one of a word's sets was tried."""
    in_turn = Window.partitionBy("word").orderBy("doc_id", "line")
    before = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    entry = F.struct(*_ENTRY)
    tried = index.select("word", *_ENTRY, F.max(entry).over(before).alias("most"), F.lag(entry).over(in_turn).alias("last"),
                         F.first(entry).over(before).alias("least"))
    guess = F.coalesce(*[F.when(_can_be_partner(_entry(within=c), _entry()), _place(_entry(within=c))) for c in ("most", "last", "least")])
    return _pair_up(tried.select("word", *_ENTRY, guess.alias("guess")), index)


def _pair_up(asking: DataFrame, index: DataFrame) -> DataFrame:
    """The guess of each row of ``asking``, or else all earlier sets of its word that can be similar."""
    others = index.withColumnsRenamed({c: f"other_{c}" for c in ("word", *_ENTRY)})
    entry, other = _entry(), _entry("other_")
    open_ = ((F.col("word") == F.col("other_word")) & F.col("guess").isNull() & _first_in_common(entry, other)
             & _can_be_partner(other, entry))
    found = F.coalesce(F.col("guess"), F.when(F.col("other_word").isNotNull(), _place(other)))
    return (asking.join(others, open_, "left").filter(found.isNotNull())
            .select(_place(entry).alias("first"), found.alias("other"), F.col("guess").isNotNull().alias("guess"))
            .groupBy("first", "other").agg(F.max("guess").alias("guess")))


def _similar_pairs(pairs: DataFrame, documents: DataFrame, rarity: DataFrame, stages: Stages) -> DataFrame:
    """The first places of the sets in ``pairs`` that have an earlier similar one."""
    # The words of the sets in question, from where each stands first.
    asked = pairs.select("first").unionByName(pairs.select(F.col("other").alias("first"))).distinct()
    asked = materialize(asked.select("first.*", F.xxhash64("first.doc_id", "first.line").alias("place")), stages)
    wanted = worth_joining(F.xxhash64("doc_id", "line"), asked, "place")
    here = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("line") == F.col("l"))
    lines = _lines(documents).filter(wanted).join(asked.select(F.col("doc_id").alias("d"), F.col("line").alias("l")), here, "left_semi")
    whole = materialize(_word_sets(lines, rarity).select(F.struct("doc_id", "line").alias("first"), "words", *[_parity(i, SKETCH_PARTS).alias(p) for i, p in enumerate(_PARITIES)]),
                        stages)

    # Longer sketches rule out most pairs before whole sets are sent to each other.
    sketches = whole.select("first", F.size("words").alias("size"), *_PARITIES).dropDuplicates(["first"])
    others = sketches.withColumnsRenamed({"first": "other"} | {c: f"other_{c}" for c in ("size", *_PARITIES)})
    differ = sum(F.bit_count(F.col(p).bitwiseXOR(F.col(f"other_{p}"))) for p in _PARITIES)
    pairs = materialize(pairs.select("first", "other").join(sketches, "first").join(others, "other")
                        .filter(differ <= _most_differences(F.col("size"), F.col("other_size"))).select("first", "other"), stages)
    words = whole.select("first", "words").dropDuplicates(["first"])

    def similar(candidates: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("words", "other_words"))
        return (candidates.join(words, "first")
                .join(words.select(F.col("first").alias("other"), F.col("words").alias("other_words")), "other")
                .filter(common * SIMILAR_DEN >= (F.size("words") + F.size("other_words") - common) * SIMILAR_NUM)
                .select("first"))

    # Mostly the earliest candidate is similar and settles a set; the others are compared in
    # full only for sets where it is not.
    settled = materialize(similar(pairs.groupBy("first").agg(F.min("other").alias("other"))), stages)
    rest = similar(pairs.join(settled, "first", "left_anti")).distinct()
    return materialize(settled.unionByName(rest), stages)


def repeated_lines(documents: DataFrame, stages: Stages) -> DataFrame:
    """``doc_id`` and ``lines``, the sorted numbers of the lines to remove, for documents
    that have any."""
    rarity = materialize(_rarity(documents), stages)
    size = F.size("words")
    prefix = size - F.ceil(size * SIMILAR_NUM / SIMILAR_DEN).cast("int") + 1
    # A set is named by its words, a short line by its text. Short lines have no prefix, so they
    # meet no others.
    long_enough = size >= MIN_WORDS
    named = materialize(_word_sets(_lines(documents), rarity).select(
        "doc_id", "line", F.when(long_enough, F.xxhash64("words")).otherwise(F.xxhash64("content")).alias("set"), size.alias("size"),
        *_short_sketch(), F.slice("words", 1, F.when(long_enough, prefix).otherwise(0)).alias("prefix")), stages)
    # Where a set stands first decides which line is the earlier.
    place = F.struct("doc_id", "line")
    sets = materialize(named.groupBy("set").agg(F.min(place).alias("first"), F.count("*").alias("n")), stages)

    again = sets.filter("n > 1").select("set", "first", F.floor(F.log2("n")).cast("int").alias("often"))
    # Each set where it stands first, with its prefix.
    firsts = materialize(named.filter(F.size("prefix") > 0).join(again, "set", "left").filter(F.col("first").isNull() | (F.col("first") == place))
                         .select("doc_id", "line", "size", *_PARITIES, "prefix", F.coalesce("often", F.lit(0)).alias("often")), stages)

    def by_word(rows: DataFrame) -> DataFrame:
        # None of these is ever null, but without the filter Spark adds one to one side of a join
        # with itself, and then sends both.
        return (rows.select("doc_id", "line", "size", *_PARITIES, "often", F.posexplode("prefix").alias("at", "word"))
                .select("word", "doc_id", "line", *_PARITIES, _shape(F.col("often"), F.col("size"), F.col("at")).alias("shape"))
                .filter(" and ".join(f"{c} is not null" for c in ("word", "shape", *_PARITIES))))

    # Sent to their words once, for the guesses and for the pairs.
    pairs = materialize(_earlier_partners(by_word(firsts).repartition("word")), stages)
    gone = _similar_pairs(pairs, documents, rarity, stages)
    failed = materialize(pairs.filter("guess").select("first").distinct().join(gone, "first", "left_anti"), stages)
    if not failed.isEmpty():
        asking = materialize(by_word(firsts.join(failed, place == F.col("first"), "left_semi")), stages)
        no_guess = F.lit(None).cast(pairs.schema["other"].dataType)
        more = _pair_up(asking.select("word", *_ENTRY, no_guess.alias("guess")), by_word(firsts))
        more = materialize(more.join(pairs, ["first", "other"], "left_anti"), stages)
        if not more.isEmpty():
            gone = gone.unionByName(_similar_pairs(more, documents, rarity, stages))

    # Of a set that is gone, every line goes; of another, all but the first.
    gone = gone.select("first", F.lit(True).alias("gone"))
    limits = sets.join(gone, "first", "left").filter("n > 1 or gone").select("set", "first", F.coalesce("gone", F.lit(False)).alias("gone"))
    return (named.select("doc_id", "line", "set").join(limits, "set").filter(F.col("gone") | (place > F.col("first")))
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines")))


def drop_repeated_lines(documents: DataFrame, stages: Stages) -> DataFrame:
    """The documents without repeated lines, and ``n_removed``, the lines each has lost."""
    found = repeated_lines(documents, stages).withColumnsRenamed({"doc_id": "__doc", "lines": "__removed"})
    kept = [c for c in documents.columns if c not in ("text", "n_removed")]
    joined = documents.join(found, F.col("doc_id").eqNullSafe(F.col("__doc")), "left")
    lines = F.split("text", "\n")
    rest = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("__removed", i)), "\n")
    text = F.when(F.col("__removed").isNull(), F.col("text")).otherwise(rest)
    return joined.select(*kept, text.alias("text"), F.coalesce(F.size("__removed"), F.lit(0)).alias("n_removed"))


def line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its text without repeated lines and how many lines went."""
    documents = read_corpus(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents, Stages(spark)).select("doc_id", "text", F.col("n_removed").cast("long").alias("n_removed"))
