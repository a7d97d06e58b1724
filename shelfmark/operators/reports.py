"""Bibliographic reports: ISBN quality and author checks.

ISBN candidates, validity and statement parsing are narrow (per record), and
report context is read in the same pass instead of being joined back. The
agency look-up joins the candidates to the range table, which is small,
fixed by the ISBN registration authority and size-checked, through a
broadcast hash join on the prefix; the offers of each candidate are reduced
to its first match map-side, so the one shuffle moves a row per candidate.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from shelfmark.functions import marc as M
from shelfmark.functions.similarity import jaro_winkler_many
from shelfmark.functions.text import nfkc

# ---------------------------------------------------------------- ISBN

def _isbn_values(rec: Column) -> Column:
    """(datafield, raw value) in report order: 010$a, 010$z, then linking-field $y split on commas."""
    def codes_of(tag_filter, code: str, split: bool) -> Column:
        def per_field(f: Column) -> Column:
            subs = F.filter(M.subfields(f), lambda s: (s["_code"] == code) & M.nonblank(s["_VALUE"]))
            label = F.concat(f["_tag"], F.lit("$" + code))
            if split:
                return F.flatten(F.transform(subs, lambda s: F.transform(
                    F.split(s["_VALUE"], ","), lambda v: F.struct(label.alias("datafield"), v.alias("value")))))
            return F.transform(subs, lambda s: F.struct(label.alias("datafield"), s["_VALUE"].alias("value")))
        return F.flatten(F.transform(F.filter(M.datafields(rec), tag_filter), per_field))

    return F.concat(
        codes_of(lambda f: f["_tag"] == "010", "a", False),
        codes_of(lambda f: f["_tag"] == "010", "z", False),
        codes_of(lambda f: f["_tag"].startswith("4"), "y", True),
    )


def isbn_extract(parsed_biblio: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    """One row per ISBN candidate, with its order and origin; duplicates stay.

    ``carry`` adds per-record columns (read from ``rec`` in the same pass).
    """
    rec = F.col("rec")
    exploded = parsed_biblio.where(rec.isNotNull()).select(
        "bib_id", *carry, F.posexplode(_isbn_values(rec)).alias("i", "v"))
    cut = M.utrim(F.substring_index(F.col("v.value"), "(", 1))
    return exploded.select(
        "bib_id", (F.col("i") + 1).cast("int").alias("ord"), F.col("v.datafield").alias("datafield"),
        F.translate(cut, "хХ", "XX").alias("candidate"), *[c for c in exploded.columns if c not in ("bib_id", "i", "v")])


def _digit(c: Column, i: Column) -> Column:
    ch = F.substr(c, i, F.lit(1))
    return F.when(ch == "X", F.lit(10)).otherwise(ch.try_cast("int"))


def _weighted_sum(c: Column, n: int, weight) -> Column:
    return F.aggregate(F.sequence(F.lit(1), F.lit(n)), F.lit(0), lambda acc, i: acc + weight(i) * _digit(c, i))


def isbn10_valid(c: Column) -> Column:
    return c.rlike("^[0-9]{9}[0-9X]$") & (_weighted_sum(c, 10, lambda i: F.lit(11) - i) % 11 == 0)


def isbn13_valid(c: Column) -> Column:
    return c.rlike("^97[89][0-9]{10}$") & (
        _weighted_sum(c, 13, lambda i: F.when(i % 2 == 1, F.lit(1)).otherwise(F.lit(3))) % 10 == 0)


def isbn10_to_13(c: Column) -> Column:
    body = F.concat(F.lit("978"), F.substring(c, 1, 9))
    s = _weighted_sum(body, 12, lambda i: F.when(i % 2 == 1, F.lit(1)).otherwise(F.lit(3)))
    return F.concat(body, ((F.lit(10) - s % 10) % 10).cast("string"))


def isbn_validate(candidates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Canonical form, ISBN-13 and validity class of each candidate (plus the ``keep`` columns)."""
    cand = F.col("candidate")
    canonical = F.upper(F.regexp_replace(cand, "[^0-9Xx]", ""))
    out = candidates.withColumn("canonical", canonical)
    c = F.col("canonical")
    v10 = (F.length(c) == 10) & isbn10_valid(c)
    v13 = (F.length(c) == 13) & isbn13_valid(c)
    validity = (F.when(cand.rlike("[^0-9Xx \\-]"), F.lit("Invalid characters"))
                .when(~F.length(c).isin(10, 13), F.lit("Incorrect length"))
                .when(v10 | v13, F.lit("Valid"))
                .otherwise(F.lit("Invalid checksum")))
    out = out.withColumn("validity", validity)
    isbn13 = (F.when((F.col("validity") == "Valid") & (F.length(c) == 10), isbn10_to_13(c))
              .when(F.col("validity") == "Valid", c).otherwise(F.lit("")))
    return out.select("bib_id", "ord", "candidate", "canonical", isbn13.alias("isbn13"), "validity", *keep)


RANGE_GROUP_SCHEMA = "Prefix string, Agency string, Rules struct<Rule: array<struct<Range: string, Length: string>>>"


def isbn_ranges(groups: DataFrame) -> DataFrame:
    """Range message groups to one row per (prefix, range); a repeat keeps the last group's agency."""
    parsed = groups.select("group_seq", F.from_xml("body", RANGE_GROUP_SCHEMA, {"mode": "PERMISSIVE"}).alias("g"))
    rules = parsed.where(F.col("g.Prefix").isNotNull() & F.col("g.Agency").isNotNull()).select(
        "group_seq", F.col("g.Prefix").alias("prefix"), F.col("g.Agency").alias("agency"),
        F.posexplode(F.col("g.Rules.Rule")).alias("i", "r"))
    rows = rules.where(F.col("r.Range").isNotNull()).select(
        "group_seq", (F.col("i") + 1).cast("int").alias("rule_pos"), "prefix",
        F.regexp_replace("prefix", "-", "").alias("prefix_digits"),
        F.substring_index("r.Range", "-", 1).try_cast("int").alias("lo"),
        F.substring_index("r.Range", "-", -1).try_cast("int").alias("hi"),
        F.col("r.Length").try_cast("int").alias("length"),
        F.col("r.Range").alias("range_text"), "agency")
    # The range message is small (one row per registration range); the
    # last-group-wins choice is a max_by per (prefix, range).
    last = rows.groupBy("prefix", "range_text").agg(F.max_by(F.struct(*rows.columns), F.col("group_seq")).alias("x"))
    return last.select("x.*").select("group_seq", "rule_pos", "prefix", "prefix_digits", "lo", "hi", "length",
                                     "range_text", "agency")


MAX_PREFIX_DIGITS = 12
RULES = ("array<struct<group_seq:int,rule_pos:int,lo:int,hi:int,prefix:string,plen:int,length:int,range_text:string,"
         "agency:string>>")


def _fitting(rules: Column, plen: int) -> Column:
    """The rules whose range holds the seven digits after a prefix of ``plen`` digits."""
    window = F.rpad(F.substring("isbn13", plen + 1, 7), 7, "0").try_cast("int")
    return F.filter(rules, lambda r: window.between(r["lo"], r["hi"]))


def _with_agency(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Adds ``masked``, ``agency``, ``range_text`` and ``registrant`` to validated candidates.

    A valid ISBN looks up its first digits once for each prefix length that
    the range table has; a prefix is one row with all its rules, so rows are
    neither multiplied nor regrouped and their context stays in place. The
    seven-digit window after the prefix (right-padded with zeros) must fall in
    the range. The first match by (group_seq, rule_pos) wins.
    """
    valid = F.col("validity") == "Valid"
    plen = F.length("prefix_digits")
    usable = ranges.where(plen.between(1, MAX_PREFIX_DIGITS))
    by_prefix = usable.groupBy("prefix_digits").agg(F.collect_list(F.struct(
        "group_seq", "rule_pos", "lo", "hi", "prefix", plen.alias("plen"), "length", "range_text", "agency")).cast(RULES).alias("rules"))
    matches = [F.array().cast(RULES)]
    joined = rows
    for n in sorted(r.n for r in usable.select(plen.alias("n")).distinct().collect()):  # at most one row a length
        rules = by_prefix.where(plen == n).select(F.col("prefix_digits").alias(f"_prefix{n}"), F.col("rules").alias(f"_rules{n}"))
        joined = joined.join(rules, F.when(valid, F.substring("isbn13", 1, n)) == F.col(f"_prefix{n}"), "left")
        matches.append(F.coalesce(_fitting(F.col(f"_rules{n}"), n), F.array().cast(RULES)))
    joined = joined.select(*rows.columns, F.array_min(F.concat(*matches)).alias("m"))
    others = [c for c in rows.columns if c not in ("bib_id", "ord")]
    m = F.col("m")
    c13 = F.col("isbn13")
    reg = F.substr(c13, m["plen"] + 1, m["length"])
    pub = F.substr(c13, m["plen"] + 1 + m["length"], F.lit(12) - m["plen"] - m["length"])
    is10 = F.length("canonical") == 10
    head = F.when(is10, F.regexp_replace(m["prefix"], "^978-", "")).otherwise(m["prefix"])
    check = F.when(is10, F.substring("canonical", 10, 1)).otherwise(F.substring(c13, 13, 1))
    masked = F.when(m.isNull(), F.col("canonical")).otherwise(F.concat_ws("-", head, reg, pub, check))
    return joined.select("bib_id", "ord", *others, masked.alias("masked"),
                         m["agency"].alias("agency"), m["range_text"].alias("range_text"),
                         F.when(m["length"] > 0, F.concat_ws("-", m["prefix"], reg)).alias("registrant"))


def isbn_agency_join(validated: DataFrame, ranges: DataFrame) -> DataFrame:
    """Registration agency, range and hyphenated form of each valid ISBN."""
    valid = validated.where(F.col("validity") == "Valid").select("bib_id", "ord", "canonical", "isbn13", "validity")
    return _with_agency(valid, ranges).select(
        "bib_id", "ord", "isbn13", "masked",
        F.coalesce("agency", F.lit("Unknown Agency")).alias("agency"),
        F.coalesce("range_text", F.lit("Unknown Range")).alias("range_text"))


def isbn_report(parsed_biblio: DataFrame, ranges: DataFrame, context: Sequence[tuple[str, Column]]) -> DataFrame:
    """The ISBN report: candidate, origin, masked and canonical forms, context, validity and agency.

    One pass: the record is parsed once, its context columns are read in the
    same projection that explodes the candidates, and the agency look-up joins
    the small range table.
    """
    names = [n for n, _ in context]
    carry = [c.alias(n) for n, c in context if n != "bib_id"]
    candidates = isbn_extract(parsed_biblio, carry)
    validated = isbn_validate(candidates, keep=["datafield", *[n for n in names if n != "bib_id"]])
    rows = _with_agency(validated, ranges)
    return rows.select(
        F.col("candidate").alias("Original ISBN"), F.col("datafield").alias("Datafield"),
        F.coalesce("masked", "canonical").alias("Masked ISBN"), F.col("isbn13").alias("Canonical ISBN"),
        *names,
        F.col("validity").alias("Validity"),
        F.when(F.col("validity") == "Valid", F.coalesce("agency", F.lit("Unknown Agency")))
        .otherwise(F.lit("Unknown")).alias("Agency"),
        F.when(F.col("validity") == "Valid", F.coalesce("range_text", F.lit("Unknown Range")))
        .otherwise(F.lit("Unknown")).alias("Range"))


def publisher_register(parsed_biblio: DataFrame, ranges: DataFrame) -> DataFrame:
    """A row per ISBN registrant and agency: its usual name, all its names, its ISBNs and records.

    Names are counted before they meet in one row, so a publisher with very many
    records is no large group.
    """
    live = parsed_biblio.where(~F.col("deleted"))
    candidates = isbn_extract(live, [M.read_first(F.col("rec"), "210", ["c"]).alias("publisher")])
    valid = isbn_validate(candidates, keep=["datafield", "publisher"]).where((F.col("validity") == "Valid") & (F.col("datafield") == "010$a"))
    found = _with_agency(valid, ranges).where(F.col("registrant").isNotNull() & F.col("agency").isNotNull())
    key = ["registrant", "agency"]
    records = found.select(*key, "bib_id", "publisher", "isbn13").distinct()
    names = records.select(*key, "bib_id", "publisher").distinct().groupBy(*key, "publisher").agg(F.count(F.lit(1)).alias("n"))
    usual = F.when(F.col("publisher").isNotNull(), F.struct(-F.col("n"), "publisher"))
    named = names.groupBy(*key).agg(F.min_by("publisher", usual).alias("publisher"), F.array_sort(F.collect_set("publisher")).alias("names"),
                                    F.sum("n").alias("n_records"))
    isbns = records.select(*key, "isbn13").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("n_isbns"))
    return named.join(isbns, key).select(*key, "publisher", "names", "n_isbns", "n_records")


def isbn_cross_server_holdings(parsed_biblio: DataFrame) -> DataFrame:
    """Per valid ISBN-13 among live records: records, libraries, mentions and the least bib_id."""
    live = parsed_biblio.where(~F.col("deleted"))
    v = isbn_validate(isbn_extract(live, [F.col("server_id")]), keep=["server_id"]).where(F.col("validity") == "Valid")
    # A record sits on one server, so after one row per (ISBN, record) the record count is a plain
    # count and only the server count stays distinct: no row expansion for two distinct counts.
    per_record = v.groupBy("isbn13", "bib_id", "server_id").agg(F.count(F.lit(1)).alias("_m"))
    return per_record.groupBy("isbn13").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("server_id").alias("n_servers"),
        F.sum("_m").alias("n_mentions"), F.min("bib_id").alias("first_bib_id"))


# ---------------------------------------------------------------- authors

# Role words of statements of responsibility, matched case-insensitively
# anywhere in the text: illustrator, ill., ill. (Russian), translator,
# transl., ed. (Ukrainian), ed., editor.
ROLE_WORDS = ["ілюстратор", "іл.", "ил.", "перекладач", "пер.", "ред.", "ed.", "редактор"]
ROLE_PATTERN = "(?iu)(" + "|".join(w.replace(".", "\\.") for w in ROLE_WORDS) + ")"
NAME_PATTERN = r"[\p{Lu}\p{Lt}]\p{Ll}+(?:[-\s][\p{Lu}\p{Lt}]\p{Ll}+)*"
INITIALS_PATTERN = r"[\p{Lu}\p{Lt}]{1,2}\."


def _statement_subjects(rec: Column) -> Column:
    """(field, text) for every 200$f and 200$g subfield, in document order."""
    per_field = F.transform(M.fields_with_tag(rec, "200"), lambda f: F.transform(
        F.filter(M.subfields(f), lambda s: s["_code"].isin("f", "g") & s["_VALUE"].isNotNull()),
        lambda s: F.struct(F.concat(F.lit("200$"), s["_code"]).alias("field"), s["_VALUE"].alias("text"))))
    return F.flatten(per_field)


def statement_authors(parsed_biblio: DataFrame) -> DataFrame:
    """One row per named person in 200$f/$g: surname-first name with initials, and the role word."""
    rec = F.col("rec")
    subjects = parsed_biblio.where(rec.isNotNull()).select(
        "bib_id", F.posexplode(_statement_subjects(rec)).alias("i", "s")).select(
        "bib_id", (F.col("i") + 1).cast("int").alias("sub_ord"), F.col("s.field").alias("field"),
        F.col("s.text").alias("field_contents"))
    return _parse_statements(subjects).select(
        "bib_id", "sub_ord", "name_ord", "field", "field_contents", "role", "name")


PERSONAL_TAGS = ("700", "701", "702")
CORPORATE_TAGS = ("710", "711", "712")
PERSONAL_CODES = ["a", "b", "c", "d", "g"]
CORPORATE_CODES = ["a", "b", "c", "d", "e", "f", "g", "h"]


def heading_list(rec: Column, corporate: bool = False) -> Column:
    """array<struct<tag, heading>>: 700, 701, 702 (then 710-712) fields with non-empty text."""
    groups = [(t, PERSONAL_CODES) for t in PERSONAL_TAGS]
    if corporate:
        groups += [(t, CORPORATE_CODES) for t in CORPORATE_TAGS]
    parts = [_tag_headings(rec, t, codes) for t, codes in groups]
    return F.filter(F.flatten(F.array(*parts)), lambda h: h["heading"] != "")


def _tag_headings(rec: Column, tag: str, codes: Sequence[str]) -> Column:
    return F.transform(M.fields_with_tag(rec, tag), lambda f: F.struct(
        f["_tag"].alias("tag"), M.field_text_document(f, codes).alias("heading")))


def access_points(parsed_biblio: DataFrame, corporate: bool = False) -> DataFrame:
    rec = F.col("rec")
    return parsed_biblio.where(rec.isNotNull()).select(
        "bib_id", F.posexplode(heading_list(rec, corporate)).alias("i", "h")).select(
        "bib_id", (F.col("i") + 1).cast("int").alias("heading_ord"), F.col("h.tag").alias("tag"),
        F.col("h.heading").alias("heading"))


def _sorted_tokens(text: str) -> str:
    return " ".join(sorted(text.lower().split()))


def first_similar(mention: pd.Series, headings: pd.Series, threshold: float) -> pd.Series:
    """Position of each mention's first heading that passes, or -1; the batch's distinct pairs are scored at once."""
    keys = {t: _sorted_tokens(t) for t in {*mention.dropna(), *(h for hs in headings if hs is not None for h in hs if h is not None)}}
    rows = [[(keys[m], keys[h]) if h is not None else None for h in hs] if m is not None and hs is not None else []
            for m, hs in zip(mention, headings)]
    pairs = sorted({p for row in rows for p in row if p})
    passing = set()
    for k in range(0, len(pairs), 4096):
        part = pairs[k:k + 4096]
        scores = jaro_winkler_many([a for a, _ in part], [b for _, b in part])
        passing.update(p for p, score in zip(part, scores) if score >= threshold)
    return pd.Series([next((k for k, p in enumerate(row) if p in passing), -1) for row in rows], dtype="int32")


MATCH_THRESHOLD = 0.85


def _first_similar_udf(threshold: float):
    @F.pandas_udf(IntegerType())
    def udf(mention: pd.Series, headings: pd.Series) -> pd.Series:
        return first_similar(mention, headings, threshold)
    return udf




def author_statement_check(parsed_biblio: DataFrame, context: Sequence[tuple[str, Column]],
                           threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Each statement name with the first same-record heading whose token-sorted Jaro-Winkler passes.

    Mentions, headings and the context columns all come from the same record,
    so the record's heading list and context ride on each mention row: no
    join, and the record is parsed once.
    """
    rec = F.col("rec")
    with_heads = parsed_biblio.where(rec.isNotNull()).withColumn("_heads", heading_list(rec))
    mentions = _mentions_with(with_heads, context)
    idx = _first_similar_udf(threshold)(F.col("name"), F.transform(F.col("_heads"), lambda h: h["heading"]))
    m = mentions.withColumn("_i", idx)
    hit = F.when(F.col("_i") >= 0, F.element_at(F.col("_heads"), F.col("_i") + 1))
    return _report(m, hit, context)


def _report(mentions: DataFrame, hit: Column, context: Sequence[tuple[str, Column]]) -> DataFrame:
    """Report columns, then bib_id and the context columns carried on each mention."""
    return mentions.select(
        F.col("name").alias("Author"), F.col("field").alias("Field"), F.col("field_contents").alias("FieldContents"),
        F.col("role").alias("Relation"), F.coalesce(hit["heading"], F.lit("")).alias("Matched7"),
        F.coalesce(hit["tag"], F.lit("")).alias("MatchedField"), "bib_id",
        *[F.col(f"_ctx_{n}").alias(n) for n, _ in context if n != "bib_id"])


def _mentions_with(parsed_with_heads: DataFrame, context: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """statement_authors rows that keep the record's heading list and context.

    The context has ``author`` beside the report's ``Author``, and Spark
    resolves names case-insensitively, so context columns travel under
    private names until the final projection.
    """
    ctx = [c.alias(f"_ctx_{n}") for n, c in context if n != "bib_id"]
    ctx_names = [f"_ctx_{n}" for n, _ in context if n != "bib_id"]
    base = parsed_with_heads.select("bib_id", "rec", "_heads", *ctx)
    rec = F.col("rec")
    subjects = base.select("bib_id", "_heads", *ctx_names, F.posexplode(_statement_subjects(rec)).alias("i", "s")).select(
        "bib_id", "_heads", *ctx_names, (F.col("i") + 1).cast("int").alias("sub_ord"), F.col("s.field").alias("field"),
        F.col("s.text").alias("field_contents"))
    return _parse_statements(subjects)


def _parse_statements(subjects: DataFrame) -> DataFrame:
    keep = [c for c in subjects.columns]
    text = M.utrim(F.replace(nfkc(F.col("field_contents")), F.lit(" "), F.lit(" ")))
    s = subjects.withColumn("_t", text)
    role = F.regexp_extract(F.col("_t"), ROLE_PATTERN, 1)
    stripped = M.utrim(F.regexp_replace(F.col("_t"), ROLE_PATTERN, ""))
    named = F.filter(
        F.transform(F.split(stripped, "[;,]"), lambda p: F.struct(
            F.regexp_extract(p, NAME_PATTERN, 0).alias("nm"),
            F.regexp_extract_all(p, F.lit(INITIALS_PATTERN), 0).alias("ini"))),
        lambda x: x["nm"] != "")
    out = s.select(*keep, role.alias("role"), F.posexplode(named).alias("j", "n"))
    name = M.utrim(F.concat_ws(" ", M.utrim(F.col("n.nm")), F.array_join(F.col("n.ini"), " ")))
    return out.select(*keep, (F.col("j") + 1).cast("int").alias("name_ord"), "role", name.alias("name"))


INITIALS_70X = ["a", "b", "d", "g", "c", "f"]
INITIALS_71X = ["a", "b", "c", "d", "e", "f", "g", "h"]


def _first_mode_headings(rec: Column) -> Column:
    groups = [(t, INITIALS_70X) for t in PERSONAL_TAGS] + [(t, INITIALS_71X) for t in CORPORATE_TAGS]
    parts = [F.transform(M.fields_with_tag(rec, t), _first_mode_field(codes)) for t, codes in groups]
    return F.filter(F.flatten(F.array(*parts)), lambda h: h["heading"] != "")


def _first_mode_field(codes):
    return lambda f: F.struct(f["_tag"].alias("tag"), M.field_text_first(f, codes).alias("heading"))


def _tokens(c: Column) -> Column:
    return F.filter(F.split(F.lower(c), r"(?U)\s+"), lambda t: t != "")


def _initials_agree(a: Column, b: Column) -> Column:
    n = F.least(F.size(a), F.size(b))
    return F.forall(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                    lambda i: (i > n) | (F.substr(F.element_at(a, i), F.lit(1), F.lit(1))
                                         == F.substr(F.element_at(b, i), F.lit(1), F.lit(1))))


def author_match_initials(parsed_biblio: DataFrame, context: Sequence[tuple[str, Column]]) -> DataFrame:
    """Each statement name with the first heading whose words agree by first letter, position by position."""
    rec = F.col("rec")
    with_heads = parsed_biblio.where(rec.isNotNull()).withColumn("_heads", _first_mode_headings(rec))
    mentions = _mentions_with(with_heads, context)
    toks = _tokens(F.col("name"))
    hit = F.try_element_at(F.filter(F.col("_heads"), lambda h: _initials_agree(toks, _tokens(h["heading"]))), F.lit(1))
    return _report(mentions, hit, context)
