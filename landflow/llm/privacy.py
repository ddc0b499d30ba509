"""Personal data in text: direct identifiers, and names that give them away.

Emails, addresses, card and phone numbers are found by form. A name in the same document
can reveal such an identifier: how strongly is measured over the whole corpus as the
pointwise mutual information of name and identifier, as a share of the identifier's
own information. Names above the removal share are removed, names above the generalisation
share become a general word: everywhere if several documents support it, else only in
the documents that hold the identifier. Column expressions and joins throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landflow.llm.spans import SPAN_TYPE, count_kind, find_all, in_order, listed, locate, no_spans, replace_spans
from landflow.sources.shared import materialize

FORMS = {
    # A match starts where a run of its characters starts, or where the last match ended.
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*FORMS, "name", "removed")
OCTETS = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"
#: A capitalised word of three or more letters.
NAME = r"(?<=[^\p{L}\p{N}])\p{Lu}\p{L}{2,40}+(?=[^\p{L}\p{N}])"
#: Characters on either side of an identifier in which a name counts as standing beside it.
NEAR = 60
#: Different surroundings from which on an identifier's whole documents count, not only the names beside it.
LEAST_CONTEXTS = 3
GENERALISE, REMOVE = 0.7, 0.9
#: Rows of a filter that goes to every task, 64 bits each: a few MB, whatever the corpus.
FILTER_ROWS = 1 << 18


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    return (F.when(span["kind"] == "ip", span["value"].rlike(OCTETS))
            .when(span["kind"] == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", F.length(digits).between(10, 15))
            .otherwise(True))


def with_identifiers(docs: DataFrame) -> DataFrame:
    """The documents with ``_spans``: their direct identifiers in order. Null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("*", *[find_all(text, p).alias(f"_found_{k}") for k, p in FORMS.items()])
    spans = F.concat(*[locate(text, p, F.col(f"_found_{k}"), k) for k, p in FORMS.items()])
    return found.withColumn("_spans", in_order(F.filter(spans, _valid), KINDS)).drop(*[f"_found_{k}" for k in FORMS])


def _row_key() -> Column:
    """Equal for repeated rows only, whose results are the same."""
    return F.sha2(F.concat_ws("|", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.sha2("text", 256)), 256)


def _near(spans: Column, text: Column) -> Column:
    """For every identifier: its normal form, its surroundings without it, and the names in them."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))

    def side(start: Column, length: Column) -> Column:
        part = F.substring(padded, start + 1, length)
        return locate(part, NAME, find_all(part, NAME), "name", start - 1)

    def one(s: Column) -> Column:
        left = F.greatest(s["start"] + 1 - NEAR, F.lit(0))
        before, after = F.substring(text, left, s["start"] - left + 1), F.substring(text, s["end"] + 1, F.lit(NEAR))
        return F.struct(
            F.lower(F.regexp_replace(s["value"], r"[\x20().-]", "")).alias("entity"),
            F.xxhash64(before, after).alias("context"),
            F.concat(side(left, s["start"] + 1 - left), side(s["end"] + 1, F.lit(NEAR))).alias("names"))

    return F.transform(spans, one)


def _names_in(text: Column) -> Column:
    return F.array_distinct(find_all(F.concat(F.lit(" "), text, F.lit(" ")), NAME))


def revealing_names(docs: DataFrame, least_contexts: int = LEAST_CONTEXTS, share: float = GENERALISE) -> DataFrame:
    """``name``, ``row_key`` and ``kind`` of all names that reveal an identifier.

    With n documents, of which n(e) hold identifier e, n(t) hold name t and n(e, t)
    hold both, the share is log(n n(e, t) / n(e) n(t)) / log(n / n(e)). Anywhere in a
    document counts for identifiers with several surroundings, and such names go from all
    documents: their ``row_key`` is null. In the few documents of a rarer identifier any rare
    word would stand out. There only names beside it count, and only in those documents.
    """
    text = F.coalesce("text", F.lit(""))
    holders = with_identifiers(docs.select("doc_id", "text")).where(F.size("_spans") > 0)
    beside = F.transform("n.names", lambda s: s["value"])
    held = materialize(
        holders.select(_row_key().alias("row_key"), _names_in(text).alias("anywhere"), F.explode(_near(F.col("_spans"), text)).alias("n"))
        .groupBy("n.entity", "row_key").agg(F.min("n.context").alias("context"), F.first("anywhere").alias("anywhere"),
                                            F.array_distinct(F.flatten(F.collect_list(beside))).alias("beside")))
    entities = (held.groupBy("entity", "context").agg(F.count("*").alias("n"))
                .groupBy("entity").agg(F.sum("n").alias("entity_docs"), F.count("*").alias("entity_contexts")))
    often = F.col("entity_contexts") >= least_contexts
    found = materialize(held.join(materialize(entities), "entity").select(
        "entity", "row_key", "context", "entity_docs", "entity_contexts",
        F.explode(F.when(often, F.col("anywhere")).otherwise(F.col("beside"))).alias("name")))
    key = ["entity", "name", "entity_docs", "entity_contexts"]
    together = (found.groupBy(*key, "context").agg(F.count("*").alias("n"))
                .groupBy(*key).agg(F.sum("n").alias("both"), F.count("*").alias("contexts"))
                .where(~often | (F.col("contexts") >= least_contexts)))
    names = docs.select(F.explode(_names_in(text)).alias("name")).groupBy("name").agg(F.count("*").alias("name_docs"))
    total = float(docs.count())
    strength = (F.log(F.col("both") * total / (F.col("entity_docs") * F.col("name_docs")))
                / F.log(total / F.col("entity_docs")))
    strong = materialize(names.join(together, "name").where(F.col("entity_docs") < total)
                         .select("entity", "name", often.alias("everywhere"), strength.alias("strength")).where(F.col("strength") >= share))
    there = strong.where("not everywhere").join(found.select("entity", "name", "row_key"), ["entity", "name"])
    places = strong.where("everywhere").select("name", F.lit(None).cast("string").alias("row_key"), "strength").unionByName(
        there.select("name", "row_key", "strength"))
    return materialize(places.groupBy("name", "row_key").agg(F.max("strength").alias("strength"))
                       .select("name", "row_key", F.when(F.col("strength") >= REMOVE, "removed").otherwise("name").alias("kind")))


def _place(key: str) -> tuple[Column, Column]:
    """A key's row in a filter, and its bit there."""
    return F.pmod(F.xxhash64(key), F.lit(FILTER_ROWS)), F.shiftrightunsigned(F.xxhash64(key), 58).cast("int")


def _filter_of(keys: DataFrame, key: str) -> DataFrame:
    """A filter of bounded size with a bit for every key. Other keys may share a bit, so it only rules out."""
    place, bit = _place(key)
    return materialize(keys.groupBy(place.alias("_place")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits")))


def _passing(rows: DataFrame, key: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose key may be in the filter, or with ``left_anti`` those whose key surely is not. No row moves."""
    place, bit = _place(key)
    return rows.join(F.broadcast(keys), (place == keys["_place"]) & (F.getbit(keys["_bits"], bit) == 1), how)


def _with_names(docs: DataFrame) -> DataFrame:
    """The documents with ``_spans``, their identifiers, and ``_names``, all places of names that reveal one."""
    text = F.coalesce("text", F.lit(""))
    revealing = revealing_names(docs)
    everywhere = revealing.where("row_key is null").select("name", "kind")
    held = docs.select(_row_key().alias("_row_key"), F.explode(_names_in(text)).alias("name"))
    anywhere = _passing(held, "name", _filter_of(everywhere, "name")).join(everywhere, "name").select("_row_key", "name", "kind")
    there = revealing.where("row_key is not null").select(F.col("row_key").alias("_row_key"), "name", "kind")
    # A name that reveals something everywhere and here goes as the stronger case demands: removed comes last.
    hits = materialize(anywhere.unionByName(there).groupBy("_row_key", "name").agg(F.max("kind").alias("kind"))
                       .groupBy("_row_key").agg(F.map_from_entries(F.collect_list(F.struct("name", "kind"))).alias("_kinds")))
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    places = locate(padded, NAME, find_all(padded, NAME), "name", -1, lambda name: F.map_contains_key("_kinds", name))
    names = F.transform(places, lambda s: F.struct(s["start"], s["end"], F.col("_kinds")[s["value"]].alias("kind"), s["value"]))
    # Most documents hold no such name. Only the texts of the others move to meet the names.
    keyed, keys = docs.withColumn("_row_key", _row_key()), _filter_of(hits, "_row_key")
    named = (with_identifiers(_passing(keyed, "_row_key", keys).join(hits, "_row_key", "left"))
             .withColumn("_names", F.when(F.col("_kinds").isNotNull(), names.cast(SPAN_TYPE)).otherwise(no_spans())).drop("_kinds"))
    return named.unionByName(with_identifiers(_passing(keyed, "_row_key", keys, "left_anti")).withColumn("_names", no_spans()))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (direct identifiers) and ``spans`` (with the names that reveal them).

    Other columns are ignored; repeated rows give repeated results.
    """
    return _with_names(docs.select("doc_id", "text")).select(
        "doc_id", F.col("_spans").alias("base"), in_order(F.concat("_spans", "_names"), KINDS).alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """The same documents and columns, with personal data replaced by its kind in brackets."""
    spans = in_order(F.concat("_spans", "_names"), KINDS)
    return _with_names(docs).withColumn("text", replace_spans(F.col("text"), spans)).select(*docs.columns)


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document: counts of direct identifiers, a digest of their places, and all places listed."""
    found = find_personal_data(spark.read.parquet(f"{input_dir}/documents.parquet"))
    return found.select(
        "doc_id", *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in FORMS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
