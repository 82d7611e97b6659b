"""Personal data in texts, with the words that would give it away, in DataFrame functions only.

Addresses, card and phone numbers are found by their form. Removing them is not enough when
the words around them reveal them: a name that only ever stands beside one phone number
names its owner. For every word near a found value the corpus tells how much it discloses:
the pointwise mutual information of word and value, as a share of the value's own
information. Above one threshold a word is generalised, above a second one removed.

Counts are numbers of documents in the whole corpus. A word is judged only when it stands
beside a value in ``MIN_CONTEXTS`` different contexts, so that copies of one text prove
nothing.

Defined results for odd input: null and empty texts hold nothing; rows that repeat an id are
searched each. Offsets count characters (code points), and ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.common import read_corpus
from tessera.llm.components import worth_joining
from tessera.session import Stages, materialize

# Each form in the order of reports. Starts are tied to the beginning of a run of characters
# and repetitions do not backtrack, which finds the same matches in linear time.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

CONTEXT_CHARACTERS = 60
MIN_CONTEXTS = 3
GENERALISE, REMOVE = 0.75, 0.9
# A word of four letters or more that stands free, not inside an address.
_TERM = r"(?<![^\s(\"'])\p{L}{4,}+(?=[\s,;:!?)\"']|\.?\s|\.?$)"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    size = F.length(_digits(value))
    if kind == "card":
        return F.when(size.between(13, 19), _luhn(_digits(value))).otherwise(False)
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _located(values: Column, text: Column, pattern: str) -> Column:
    """The matches ``values`` of a pattern with their offsets: each begins after all matches
    before it and the text between them."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    step = F.struct("gap", "value")
    return F.when(F.size(values) > 0, F.aggregate(
        F.slice(F.arrays_zip(gaps.alias("gap"), values.alias("value")), F.lit(1), F.size(values)),
        F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda s, m: F.struct(
            (s["at"] + m["gap"] + F.length(m["value"])).alias("at"),
            F.array_append(s["found"], F.struct((s["at"] + m["gap"]).alias("start"),
                                                (s["at"] + m["gap"] + F.length(m["value"])).alias("end"),
                                                m["value"].alias("value"))).alias("found")),
        lambda s: s["found"])).otherwise(empty)


def find_forms(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds one array of ``start``, ``end`` and ``value`` for each kind of :data:`FORMS`."""
    content = F.coalesce(F.col(text), F.lit(""))
    matches = documents.select("*", *[F.regexp_extract_all(content, F.lit(p), F.lit(0)).alias(f"__{k}") for k, p in FORMS.items()])
    return matches.select(*[documents[c] for c in documents.columns if c not in FORMS],
                          *[F.filter(_located(F.col(f"__{k}"), content, p), lambda m: _valid(k, m["value"])).alias(k)
                            for k, p in FORMS.items()])


def disclosing_terms(documents: DataFrame, mentions: DataFrame, stages: Stages) -> DataFrame:
    """``entity``, ``term`` and ``disclosure`` for the words that give a value away.

    ``mentions`` has one row for each word near a value: ``entity``, ``term``, ``document``
    and ``context``. The corpus is read once, for the words in question only.
    """
    near = materialize(mentions.groupBy("entity", "term")
                       .agg(F.countDistinct("document").alias("together"), F.countDistinct("context").alias("contexts"))
                       .filter(F.col("contexts") >= MIN_CONTEXTS), stages)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), F.lit(0)))
    texts = documents.select(F.posexplode_outer(words).alias("at", "term"))
    of_term = (texts.filter(worth_joining(F.col("term"), near, "term")).groupBy("term").agg(F.count("*").alias("with_term")))
    of_entity = mentions.groupBy("entity").agg(F.countDistinct("document").alias("with_entity"))
    total = documents.agg(F.count("*").alias("total"))
    information = F.log2(F.col("total") / F.col("with_entity"))
    shared = F.log2(F.col("total") * F.col("together") / (F.col("with_term") * F.col("with_entity")))
    return (near.join(of_term, "term").join(of_entity, "entity").withColumn("total", total.scalar())
            .filter(F.col("with_entity") < F.col("total"))
            .select("entity", "term", (shared / information).alias("disclosure")).filter(F.col("disclosure") >= GENERALISE))


def find_personal_data(documents: DataFrame, stages: Stages) -> DataFrame:
    """For each row of ``documents``: ``doc_id``, ``text_hash`` and ``spans``, the personal
    data and disclosing words as ``kind``, ``start``, ``end`` and ``disclosure``, in the order
    of kinds and places."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = find_forms(documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")))
    around = lambda m: F.greatest(m["start"] - CONTEXT_CHARACTERS, F.lit(0))
    all_found = F.concat(*[F.transform(k, lambda m: F.struct(
        F.lit(i).alias("order"), F.lit(k).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.lower(m["value"]).alias("value"),
        around(m).alias("from"), F.substring(text, around(m) + 1, m["end"] + CONTEXT_CHARACTERS - around(m)).alias("context")))
        for i, k in enumerate(FORMS)])
    found = materialize(found.select("doc_id", "text_hash", all_found.alias("found")), stages)

    mentions = found.select("doc_id", "text_hash", F.explode("found").alias("m")).select("doc_id", "text_hash", "m.*")
    context = F.lower("context")
    terms = mentions.withColumn("words", F.regexp_extract_all(context, F.lit(_TERM), F.lit(0)))
    terms = terms.select("*", F.explode(_located(F.col("words"), context, _TERM)).alias("w"))
    # A word at the edge of the context may be cut off.
    whole = ((F.col("w.start") > 0) | (F.col("from") == 0)) & (F.col("w.end") < F.length("context"))
    terms = materialize(terms.filter(whole).select(
        "doc_id", "text_hash", F.concat_ws(":", "kind", "value").alias("entity"), F.col("w.value").alias("term"),
        (F.col("from") + F.col("w.start")).alias("start"), (F.col("from") + F.col("w.end")).alias("end"),
        F.xxhash64("doc_id", "text_hash").alias("document"), F.xxhash64("context").alias("context")), stages)
    telling = disclosing_terms(documents, terms, stages)
    added = (terms.join(telling, ["entity", "term"]).groupBy("doc_id", "text_hash", "start", "end").agg(F.max("disclosure").alias("disclosure"))
             .groupBy(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__hash"))
             .agg(F.array_sort(F.collect_list(F.struct(F.lit("term").alias("kind"), "start", "end", "disclosure"))).alias("added")))
    base = F.transform("found", lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                                                   F.lit(None).cast("double").alias("disclosure")))
    return (found.join(added, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.col("text_hash") == F.col("__hash")), "left")
            .select("doc_id", "text_hash", F.when(F.col("added").isNull(), base).otherwise(F.concat(base, "added")).alias("spans")))


def sanitise(documents: DataFrame, stages: Stages) -> DataFrame:
    """The documents with personal data replaced by its kind, words that disclose it
    generalised to ``[word]``, and words that disclose it strongly removed."""
    spans = find_personal_data(documents, stages).distinct().withColumnsRenamed({"doc_id": "__doc", "text_hash": "__hash"})
    joined = documents.join(spans, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64("text") == F.col("__hash")), "left")
    by_place = F.array_sort("spans", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    mark = lambda s: (F.when(s["kind"] != "term", F.concat(F.lit("["), s["kind"], F.lit("]")))
                      .when(s["disclosure"] >= REMOVE, F.lit("")).otherwise(F.lit("[word]")))
    text = F.aggregate(
        by_place, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.struct(F.greatest(a["at"], s["end"]).alias("at"),
                              F.when(s["start"] < a["at"], a["out"]).otherwise(
                                  F.concat(a["out"], F.substring(F.col("text"), a["at"] + 1, s["start"] - a["at"]), mark(s))).alias("out")),
        lambda a: F.concat(a["out"], F.substring(F.col("text"), a["at"] + 1, F.length("text"))))
    return joined.select(*[F.when(F.size("spans") > 0, text).otherwise(F.col("text")).alias(c) if c == "text" else documents[c]
                           for c in documents.columns])


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many values of each kind it holds, a digest of their places, and
    all spans."""
    found = find_personal_data(read_corpus(spark, root, "documents").select("doc_id", "text"), Stages(spark))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in FORMS]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
