"""Identifier enrichment: ISNI registry responses and the Wikidata person graph.

Remote look-ups are replaced by joins against landed responses and a triple
dump. The triple table can be very large, so every look-up first restricts
it by subject with a semi join. Keys that several look-ups share are written
once, so Spark knows their size when it chooses the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import marc as M
from shelfmark.functions import marcbuild as B
from shelfmark.functions.ids import dense_index
from shelfmark.operators.joins import salted_join
from shelfmark.operators.names import initials_of
from shelfmark.session import written


def restrict(df: DataFrame, col: str, keys: DataFrame, key_col: str) -> DataFrame:
    """The rows of ``df`` whose ``col`` is among the keys."""
    return df.join(keys.select(F.col(key_col).alias(col)).distinct(), col, "left_semi")


# ---------------------------------------------------------------- ISNI

def isni_pending(names: DataFrame, isni_records: DataFrame) -> DataFrame:
    """Distinct cleaned ISNIs of name forms known neither as a stored nor as a superseded ISNI."""
    cand = names.where(F.col("isni").isNotNull() & (F.col("isni") != "")).groupBy("isni").agg(
        F.count(F.lit(1)).alias("n_forms"))
    known = isni_records.select("isni").unionByName(
        isni_records.select(F.explode("merged_isni").alias("isni"))).where(F.col("isni").isNotNull()).distinct()
    return cand.join(known, "isni", "left_anti")


# Search clauses of the two look-up services: the ISNI registry's SRU search (one
# term per id, joined with ' or ') and a Wikidata SPARQL query over P213 values.
SRU_TERM = ('pica.isn = "', '"')
SPARQL_QUERY = ('SELECT ?isni ?person WHERE { VALUES ?isni { ', ' } ?person wdt:P213 ?isni. }')


def lookup_batches(pending: DataFrame, size: int = 10, service: str = "sru") -> DataFrame:
    """Pending ids in batches of ``size`` (sorted), each with its search clause.

    ``service`` is 'sru' (ISNI registry) or 'sparql' (Wikidata by ISNI). Ids
    are numbered densely in sorted order, so batch membership is the same on
    every run and each batch groups at most ``size`` ids.
    """
    idx = dense_index(pending.select("isni"), ["isni"], "_i")
    batches = idx.groupBy((F.col("_i") / size).cast("long").alias("batch_id")).agg(
        F.array_sort(F.collect_list("isni")).alias("ids"))
    if service == "sru":
        clause = F.array_join(F.transform("ids", lambda i: F.concat(F.lit(SRU_TERM[0]), i, F.lit(SRU_TERM[1]))),
                              " or ")
    elif service == "sparql":
        values = F.array_join(F.transform("ids", lambda i: F.concat(F.lit('"'), i, F.lit('"'))), " ")
        clause = F.concat(F.lit(SPARQL_QUERY[0]), values, F.lit(SPARQL_QUERY[1]))
    else:
        raise ValueError(f"unknown service {service!r}")
    return batches.select("batch_id", "ids", F.size("ids").cast("int").alias("n"), clause.alias("clause"))


SRU_SCHEMA = (
    "records struct<record: array<struct<recordData: struct<responseRecord: struct<ISNIAssigned: struct<"
    "isniUnformatted: string, ISNIMetadata: struct<"
    "identity: struct<personOrFiction: struct<personalName: array<struct<surname: string, forename: string, "
    "numeration: string, nameTitle: string, marcDate: string, source: array<string>, "
    "subsourceIdentifier: string>>>>, "
    "sources: array<struct<codeOfSource: string, sourceIdentifier: string>>, "
    "externalInformation: array<struct<URI: string>>, reference: array<struct<URI: string>>>>>>>>>, "
    "_corrupt_record string"
)
SRU_RECORD = r"(?s)<(?:[\w.-]+:)?record>(.*?)</(?:[\w.-]+:)?record>"
MERGED_ISNI = r"<(?:[\w.-]+:)?mergedISNI>\s*([^<]*?)\s*</"
NAME_SOURCES = ("LC", "LCNACO", "NLR")


def _viaf_ids(uris: Column) -> Column:
    hits = F.filter(F.transform(F.coalesce(uris, F.array().cast("array<string>")), lambda u: M.utrim(u)),
                    lambda u: F.instr(u, "viaf.org") > 0)
    return F.transform(hits, lambda u: F.substring_index(F.regexp_replace(u, "/+$", ""), "/", -1))


def isni_extract(responses: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per SRU record: ISNI, superseded ids, preferred name parts, Wikidata id, VIAF ids, hints.

    ``carry`` names response columns (such as fetched_at) kept on each record row.
    """
    from shelfmark.sources.marcxml import parse_once
    parsed = parse_once(responses.select("request_id", *carry, "body"),
                        F.from_xml("body", SRU_SCHEMA, M.XML_OPTIONS), "_p")
    ok = parsed.where(F.col("_p._corrupt_record").isNull())
    chunks = F.regexp_extract_all(F.col("body"), F.lit(SRU_RECORD), 0)
    zipped = F.arrays_zip(F.coalesce(F.col("_p.records.record"), F.array()).alias("r"), chunks.alias("c"))
    recs = ok.select("request_id", *carry, F.posexplode(zipped).alias("i", "z")).select(
        "request_id", *carry, (F.col("i") + 1).cast("int").alias("rec_pos"),
        F.col("z.r.recordData.responseRecord.ISNIAssigned").alias("a"), F.col("z.c").alias("chunk"))
    names = F.coalesce(F.col("a.ISNIMetadata.identity.personOrFiction.personalName"), F.array())
    indexed = F.transform(names, lambda n, i: F.struct(i.alias("i"), n.alias("n")))
    chosen_i = F.try_element_at(F.filter(indexed, lambda x: F.arrays_overlap(
        F.coalesce(x["n"]["source"], F.array().cast("array<string>")), F.array(*[F.lit(s) for s in NAME_SOURCES]))),
        F.lit(1))["i"]
    recs = recs.withColumn("_ci", chosen_i).withColumn("_names", names)
    ch = F.when(F.col("_ci").isNotNull(), F.element_at(F.col("_names"), F.col("_ci") + 1))
    srcs = F.coalesce(ch["source"], F.array().cast("array<string>"))
    upto = F.when(F.col("_ci").isNotNull(), F.slice(F.col("_names"), 1, F.col("_ci") + 1)).otherwise(F.col("_names"))
    wkp = F.filter(upto, lambda n: F.array_contains(F.coalesce(n["source"], F.array().cast("array<string>")), "WKP"))
    ext = _viaf_ids(F.transform(F.coalesce(F.col("a.ISNIMetadata.externalInformation"), F.array()), lambda e: e["URI"]))
    ref = _viaf_ids(F.transform(F.coalesce(F.col("a.ISNIMetadata.reference"), F.array()), lambda e: e["URI"]))
    lcnaco = F.try_element_at(F.filter(F.coalesce(F.col("a.ISNIMetadata.sources"), F.array()),
                                       lambda s: M.utrim(s["codeOfSource"]) == "LCNACO"), F.lit(1))["sourceIdentifier"]
    parts = [F.coalesce(ch[c], F.lit("")) for c in ("surname", "forename", "numeration", "nameTitle", "marcDate")]
    name = F.when(ch.isNotNull(), M.utrim(F.concat_ws(" ", *parts)))
    merged = F.filter(F.regexp_extract_all(F.col("chunk"), F.lit(MERGED_ISNI), 1), lambda m: m != "")
    return recs.select(
        "request_id", "rec_pos", M.utrim(F.col("a.isniUnformatted")).alias("isni"), merged.alias("merged_isni"),
        name.alias("name"), ch["surname"].alias("surname"), ch["forename"].alias("forename"),
        ch["numeration"].alias("numeration"), ch["marcDate"].alias("marc_date"),
        F.try_element_at(wkp, F.lit(-1))["subsourceIdentifier"].alias("wikidata"),
        F.when(F.size(ext) > 0, ext).otherwise(ref).alias("viaf"),
        F.when(F.array_contains(srcs, "NLR"), F.lit("rus")).when(F.array_contains(srcs, "LCNACO"), F.lit("eng"))
        .otherwise(F.lit("")).alias("lang"),
        F.when(F.coalesce(ch["surname"], F.lit("")).rlike("[\\x{0400}-\\x{04FF}]"), F.lit("ca")).otherwise(F.lit("ba"))
        .alias("script"),
        lcnaco.alias("lcnaco_id"), *carry)


def isni_marc(extracted: DataFrame) -> Column:
    """MARCXML authority record (010, 035, 700) for an extracted ISNI row."""
    fore = F.coalesce(F.col("forename"), F.lit(""))
    fields = [
        B.datafield("010", " ", " ", [B.subfield("a", F.col("isni"))]),
        B.repeated_field("035", " ", " ", F.transform(F.coalesce("viaf", F.array().cast("array<string>")),
                                                      lambda v: F.concat(F.lit("(viaf)"), v)), "a"),
        B.datafield("035", " ", " ", [B.subfield("a", F.when(F.col("wikidata") != "",
                                                              F.concat(F.lit("(wikidata)"), F.col("wikidata"))))]),
        B.datafield("700", " ", F.when(fore != "", F.lit("1")).otherwise(F.lit("0")), [
            B.subfield("a", F.col("surname")), B.subfield("b", initials_of(fore)), B.subfield("g", F.col("forename")),
            B.subfield("d", F.col("numeration")), B.subfield("f", F.col("marc_date")),
            B.subfield("3", F.col("lcnaco_id")), B.subfield("7", F.col("script")), B.subfield("8", F.col("lang"))]),
    ]
    return B.record_xml(fields)


def isni_to_marc(extracted: DataFrame) -> DataFrame:
    return extracted.select("request_id", "rec_pos", "isni", isni_marc(extracted).alias("marcxml"))


ISNI_COLUMNS = ["isni", "merged_isni", "name", "wikidata", "viaf", "marcxml"]


def isni_upsert(stored: DataFrame, extracted: DataFrame) -> DataFrame:
    """Stored ISNI rows, replaced by extracted rows with the same ISNI (latest response wins).

    ``extracted`` is ``isni_extract`` output carrying ``fetched_at``.
    """
    ex = extracted.withColumn("marcxml", isni_marc(extracted))
    # Latest response wins, ties to the higher request id; a record repeated in one response ties to its last copy.
    best = ex.groupBy("isni").agg(F.max_by(F.struct(*ISNI_COLUMNS), F.struct("fetched_at", "request_id", "rec_pos"))
                                  .alias("x"))
    fresh = best.select("x.*")
    keep = stored.select(*ISNI_COLUMNS).join(fresh.select("isni"), "isni", "left_anti")
    return keep.unionByName(fresh)


# ---------------------------------------------------------------- Wikidata

P_ISNI = "wdt:P213"


def q_number(item: Column) -> Column:
    return F.regexp_extract(item, r"Q([0-9]+)", 1).try_cast("long")


def wikidata_isni_linking(isni_records: DataFrame, triples: DataFrame) -> DataFrame:
    """Fill empty Wikidata ids from P213 statements: by the ISNI, then by its superseded ISNIs."""
    p213 = triples.where(F.col("p") == P_ISNI).select(
        F.upper(F.regexp_replace("o", r"\s", "")).alias("key"), F.col("s").alias("item")).distinct()
    best = p213.groupBy("key").agg(F.min_by("item", q_number(F.col("item"))).alias("item"),
                                   F.min(q_number(F.col("item"))).alias("qn"))
    base = isni_records.select("isni", "merged_isni", "wikidata")
    need = base.where(F.col("wikidata").isNull() | (F.col("wikidata") == ""))
    direct = need.join(best.withColumnRenamed("key", "isni"), "isni").select("isni", F.col("item").alias("direct"))
    merged = need.select("isni", F.explode("merged_isni").alias("key")).join(best, "key").groupBy("isni").agg(
        F.min_by("item", "qn").alias("via_merged"))
    out = base.join(direct, "isni", "left").join(merged, "isni", "left")
    kept = F.col("wikidata").isNotNull() & (F.col("wikidata") != "")
    return out.select(
        "isni",
        F.when(kept, F.col("wikidata")).when(F.col("direct").isNotNull(), F.col("direct"))
        .when(F.col("via_merged").isNotNull(), F.col("via_merged")).otherwise(F.col("wikidata")).alias("wikidata"),
        F.when(kept, F.lit("kept")).when(F.col("direct").isNotNull(), F.lit("direct"))
        .when(F.col("via_merged").isNotNull(), F.lit("merged")).otherwise(F.lit("missing")).alias("status"))


def wikidata_pending(linked: DataFrame, stored_profiles: DataFrame | None = None) -> DataFrame:
    ids = linked.where(F.col("wikidata").isNotNull() & (F.col("wikidata") != "")).groupBy(
        F.col("wikidata").alias("wikidata_id")).agg(F.count(F.lit(1)).alias("n_isni"))
    if stored_profiles is not None:
        ids = ids.join(stored_profiles.select("wikidata_id"), "wikidata_id", "left_anti")
    return ids


LANGS = {"en": "eng", "uk": "ukr", "ru": "rus"}
SINGLE_PROPS = {"birth_date": "wdt:P569", "death_date": "wdt:P570", "isni": "wdt:P213", "viaf": "wdt:P214",
                "loc": "wdt:P244", "bnf": "wdt:P268", "nlr": "wdt:P3183", "gnd": "wdt:P227"}
HOP_PROPS = ["wdt:P103", "wdt:P27", "wdt:P21", "wdt:P735", "wdt:P734"]
PROFILE_COLUMNS = ["wikidata_id", "name_en", "name_uk", "name_ru", "alt_en", "alt_uk", "alt_ru", "birth_date",
                   "death_date", "isni", "viaf", "loc", "bnf", "nlr", "gnd", "lang_code", "country_code", "gender",
                   "first_en", "last_en", "first_uk", "last_uk", "first_ru", "last_ru", "wiki_uk", "wiki_en",
                   "wiki_ru"]


def _sorted_set(cond: Column, value: Column) -> Column:
    return F.array_sort(F.collect_set(F.when(cond, value)))


def wikidata_profiles(pending: DataFrame, triples: DataFrame, salt_threshold: int = 100_000) -> DataFrame:
    """One profile row per pending id from its statements, two-hop codes and sitelinks.

    Hop targets are shared very unevenly (one gender item or country is the
    object for a large share of people), so the hop join salts objects with
    more than ``salt_threshold`` hops.
    """
    ids = written(pending.select("wikidata_id").distinct(), "pending-profiles")
    own = restrict(triples.select("s", "p", "o", "lang"), "s", ids, "wikidata_id").distinct()
    hops = written(own.where(F.col("p").isin(*HOP_PROPS)).select(
        F.col("s").alias("wikidata_id"), F.col("p").alias("via"), F.col("o").alias("obj")), "profile-hops")
    objs = restrict(triples.select("s", "p", "o", "lang"), "s", hops, "obj").distinct()
    objs = objs.where(F.col("p").isin("wdt:P220", "wdt:P297", "rdfs:label"))
    two = salted_join(hops, objs.select(F.col("s").alias("obj"), F.col("p").alias("p2"), F.col("o").alias("o2"),
                                        F.col("lang").alias("lang2")), "obj", F.col("wikidata_id"), salt_threshold)
    links = restrict(triples.where(F.col("p") == "schema:about").select("s", "o", "lang"), "o", ids, "wikidata_id") \
        .select(F.col("o").alias("wikidata_id"), F.col("s").alias("url"), "lang").distinct()

    p, o, lang = F.col("p"), F.col("o"), F.col("lang")
    direct_aggs = []
    for short in LANGS:
        direct_aggs.append(F.min(F.when((p == "rdfs:label") & (lang == short), o)).alias(f"name_{short}"))
    for short in LANGS:
        direct_aggs.append(_sorted_set((p == "skos:altLabel") & (lang == short), o).alias(f"alt_{short}"))
    for col, prop in SINGLE_PROPS.items():
        direct_aggs.append(F.min(F.when(p == prop, o)).alias(col))
    direct = own.groupBy(F.col("s").alias("wikidata_id")).agg(*direct_aggs)

    via, p2, o2, l2 = F.col("via"), F.col("p2"), F.col("o2"), F.col("lang2")
    hop_aggs = [
        F.min(F.when((via == "wdt:P103") & (p2 == "wdt:P220"), o2)).alias("lang_code"),
        F.min(F.when((via == "wdt:P27") & (p2 == "wdt:P297"), o2)).alias("country_code"),
        F.min(F.when((via == "wdt:P21") & (p2 == "rdfs:label") & (l2 == "en"), o2)).alias("gender"),
    ]
    for short in LANGS:
        hop_aggs.append(F.min(F.when((via == "wdt:P735") & (p2 == "rdfs:label") & (l2 == short), o2))
                        .alias(f"first_{short}"))
        hop_aggs.append(F.min(F.when((via == "wdt:P734") & (p2 == "rdfs:label") & (l2 == short), o2))
                        .alias(f"last_{short}"))
    hopped = two.groupBy("wikidata_id").agg(*hop_aggs)
    wiki = links.groupBy("wikidata_id").agg(*[
        _sorted_set(F.col("lang") == short, F.col("url")).alias(f"wiki_{short}") for short in ("uk", "en", "ru")])
    return (ids.join(direct, "wikidata_id", "left").join(hopped, "wikidata_id", "left")
            .join(wiki, "wikidata_id", "left").select(*PROFILE_COLUMNS))


BINDING_SCHEMA = ("results struct<bindings: array<map<string, struct<type: string, value: string, "
                  "`xml:lang`: string, datatype: string>>>>")
BINDING_VARS = {
    "name_en": "fullNameEN", "name_uk": "fullNameUK", "name_ru": "fullNameRU",
    "birth_date": "birthDate", "death_date": "deathDate", "isni": "isni", "viaf": "viaf", "loc": "loc",
    "bnf": "bnf", "nlr": "nlr", "gnd": "gnd", "lang_code": "nativeLangCode", "country_code": "countryCode",
    "gender": "sexOrGenderLabel", "first_en": "firstNameENLabel", "last_en": "lastNameENLabel",
    "first_uk": "firstNameUKLabel", "last_uk": "lastNameUKLabel", "first_ru": "firstNameRULabel",
    "last_ru": "lastNameRULabel",
}
BINDING_LISTS = {"alt_en": "altNamesEN", "alt_uk": "altNamesUK", "alt_ru": "altNamesRU",
                 "wiki_uk": "ukWikis", "wiki_en": "enWikis", "wiki_ru": "ruWikis"}


def wikidata_bindings(responses: DataFrame) -> DataFrame:
    """Landed SPARQL JSON results: one profile row per binding, with the raw binding."""
    parsed = responses.select("request_id", F.from_json("body", BINDING_SCHEMA).alias("j"))
    rows = parsed.where(F.col("j.results.bindings").isNotNull()).select(
        "request_id", F.posexplode("j.results.bindings").alias("i", "b"))
    b = F.col("b")

    def val(var: str) -> Column:
        return F.element_at(b, F.lit(var))["value"]

    def lst(var: str) -> Column:
        return F.filter(F.split(val(var), r"\|"), lambda x: x != "")

    cols = {"wikidata_id": F.substring_index(val("item"), "/", -1)}
    cols.update({k: val(v) for k, v in BINDING_VARS.items()})
    cols.update({k: F.when(val(v).isNotNull(), lst(v)) for k, v in BINDING_LISTS.items()})
    return rows.select("request_id", (F.col("i") + 1).cast("int").alias("binding_pos"),
                       *[cols[c].alias(c) for c in PROFILE_COLUMNS], F.to_json(b).alias("raw"))


# Source codes and Wikipedia names used in the generated authority record.
ID_PREFIXES = [("viaf", "(VIAF)"), ("loc", "(US-dlc)"), ("bnf", "(FR-PaBFM)"), ("nlr", "(RU-SpRNB)"),
               ("gnd", "(DE-101)")]
WIKI_NAMES = [("uk", "Вікіпедія"), ("en", "Wikipedia"), ("ru", "Википедия")]


def _life_dates(birth: Column, death: Column) -> Column:
    b = F.coalesce(F.substring(birth, 1, 4), F.lit(""))
    d = F.coalesce(F.substring(death, 1, 4), F.lit(""))
    return F.when((b == "") & (d == ""), F.lit(None)).otherwise(F.concat(b, F.lit("-"), d))


def wikidata_marc() -> Column:
    """UNIMARC authority record for a profile row (columns as wikidata_profiles gives)."""
    c = F.col
    fields = [B.datafield("010", " ", " ", [B.subfield("a", c("isni"))])]
    for col, prefix in ID_PREFIXES:
        fields.append(B.datafield("035", " ", " ", [B.subfield("a", F.concat(F.lit(prefix), c(col)))]))
    fields.append(B.datafield("035", " ", " ", [B.subfield("a", F.concat(c("wikidata_id"), F.lit(" (Wikidata)")))]))
    fields.append(B.datafield("101", " ", " ", [B.subfield("a", c("lang_code"))]))
    fields.append(B.datafield("102", " ", " ", [B.subfield("a", c("country_code"))]))
    gender = F.when(c("gender") == "female", F.lit("aa")).when(c("gender") == "male", F.lit("ba")) \
        .when(c("gender").isNotNull() & (c("gender") != ""), F.lit("ca"))
    fields.append(B.datafield("120", " ", " ", [B.subfield("a", gender)]))
    for short, code in LANGS.items():
        fields.append(B.repeated_field("400", " ", "0", c(f"alt_{short}"), "a", [("8", F.lit(code))]))
    dates = _life_dates(c("birth_date"), c("death_date"))
    for short, code in LANGS.items():
        first, last, label = c(f"first_{short}"), c(f"last_{short}"), c(f"name_{short}")
        both = first.isNotNull() & (first != "") & last.isNotNull() & (last != "")
        with_parts = B.datafield("700", " ", "1", [B.subfield("a", last), B.subfield("g", first),
                                                  B.subfield("b", initials_of(first)), B.subfield("f", dates),
                                                  B.subfield("8", F.lit(code))])
        label_only = B.datafield("700", " ", "0", [B.subfield("a", label), B.subfield("f", dates),
                                                  B.subfield("8", F.lit(code))])
        has_label = label.isNotNull() & (label != "")
        fields.append(F.when(has_label & both, with_parts).when(has_label, label_only)
                      .otherwise(F.array().cast(f"array<{M.DATAFIELD}>")))
    for short, name in WIKI_NAMES:
        fields.append(B.repeated_field("856", "4", "0", c(f"wiki_{short}"), "u", [("2", F.lit(name))]))
    return B.record_xml(fields)


def wikidata_to_marc(profiles: DataFrame) -> DataFrame:
    return profiles.select("wikidata_id", wikidata_marc().alias("marcxml"))


def profile_records(profiles: DataFrame) -> DataFrame:
    """Stored-profile rows: names, the authority record and the profile as JSON."""
    return profiles.select("wikidata_id", "name_en", "name_uk", "name_ru", wikidata_marc().alias("marcxml"),
                           F.to_json(F.struct(*[F.col(c) for c in PROFILE_COLUMNS])).alias("json"))


# ---------------------------------------------------------------- proposals

PROFILE_NAMES = {"name_en": "eng", "name_uk": "ukr", "name_ru": "rus"}


def _holds(texts: Column, value: Column) -> Column:
    """Whether any text has the value as a whole, with other signs or nothing around it."""
    def spaced(text: Column) -> Column:
        return F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    return F.exists(texts, lambda t: F.contains(spaced(t), spaced(value)))


def authority_facts(forms: DataFrame) -> DataFrame:
    """One row per authority with an ISNI: its languages, years of life and other ids.

    ``forms`` are normalised name forms that carry ``known_ids``; the years are
    those of the first 200 field.
    """
    dates = F.min_by("dates", F.when(F.col("field") == 200, F.col("id")))
    return forms.where(F.col("isni") != "").groupBy("auth_id", "server_id", "isni").agg(
        F.collect_set("lang").alias("langs"), F.first("known_ids").alias("known_ids"),
        F.nullif(F.regexp_extract(dates, "[0-9]{4}", 0), F.lit("")).alias("birth_year"),
        F.nullif(F.regexp_extract(dates, "-([0-9]{4})", 1), F.lit("")).alias("death_year"))


def enrichment_proposals(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """What a person's profile adds to an authority, and where the two disagree.

    ``facts`` has the ``wikidata_id`` that each authority's ISNI leads to.
    """
    def item(name: str, value: Column, status: Column, stored: Column | None = None) -> Column:
        stored = F.lit(None).cast("string") if stored is None else stored
        return F.when(value.isNotNull() & (value != "") & status.isNotNull(), F.struct(
            F.lit(name).alias("item"), status.alias("status"), stored.alias("stored"), value.alias("proposed")))

    def add_unless(known: Column) -> Column:
        return F.when(~known, F.lit("add"))

    def year(name: str, date: str) -> Column:
        stored, value = F.col(name), F.substring(date, 1, 4)
        value = F.when(value.rlike("^[0-9]{4}$"), value)
        return item(name, value, F.when(stored.isNull(), F.lit("add")).when(stored != value, F.lit("conflict")), stored)

    items = [item(name, F.col(source), add_unless(_holds(F.col("known_ids"), F.col(source)))) for name, source in (("wikidata", "wikidata_id"), ("viaf", "viaf"))]
    items += [year("birth_year", "birth_date"), year("death_year", "death_date")]
    items += [item(name, F.col(name), add_unless(F.array_contains("langs", lang))) for name, lang in PROFILE_NAMES.items()]
    found = facts.join(profiles.select("wikidata_id", "viaf", "birth_date", "death_date", *PROFILE_NAMES), "wikidata_id")
    return found.select("auth_id", "server_id", "wikidata_id", F.explode(F.array_compact(F.array(*items))).alias("i")).select(
        "auth_id", "server_id", "wikidata_id", "i.*")
