"""Personal-name normalisation of authority records.

name_forms → clean_names → complete_names → clean_dates_ids → assign_language
are all narrow: one input record yields its own name forms, so the whole
chain runs in the scan stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import marc as M
from shelfmark.functions import text as TX
from shelfmark.operators.catalog import auth_type

NAME_TAGS = ("200", "400", "700")
SUBFIELD_CODES = ("a", "b", "c", "d", "f", "g", "8")
FORM_COLUMNS = ["auth_id", "server_id", "field_pos", "field", "sub_a", "sub_b", "sub_c", "sub_d", "sub_f",
                "sub_g", "sub_8", "isni_raw", "f100"]

# Servers whose given names repeat the surname at the start.
PREFIX_SERVERS = (7,)

# Fields per record are bounded by the MARC record length (five digits), so
# auth_id * FORM_ID_BASE + field_pos is unique and stable across runs.
FORM_ID_BASE = 100000

# Letters that mark a Cyrillic surname as Ukrainian, and as Russian.
UKRAINIAN_LETTERS = "ІіЇїЄє"
RUSSIAN_LETTERS = "ЪъЭэЫыЁё"
LATIN_KEEP_LANGS = ("eng", "pol", "fra")
CYRILLIC_KEEP_LANGS = ("ukr", "rus")


def _first_field_last_a(rec: Column, tag: str) -> Column:
    first = F.try_element_at(M.fields_with_tag(rec, tag), F.lit(1))
    return M.last_of_code(first, "a")


def name_forms(parsed_auth: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per 200, 400 and 700 field of personal authority records (type 200).

    ``carry`` names record columns (such as source_authid) passed through to
    every form of the record, so later steps need no join back.
    """
    rec = F.col("rec")
    personal = parsed_auth.where(rec.isNotNull()).where(auth_type(rec) == "200").select(
        "auth_id", "server_id", *carry,
        _first_field_last_a(rec, "010").alias("isni_raw"),
        _first_field_last_a(rec, "100").alias("f100"),
        F.posexplode(M.datafields(rec)).alias("i", "f"),
    )
    f = F.col("f")
    return personal.where(f["_tag"].isin(*NAME_TAGS)).select(
        "auth_id", "server_id",
        (F.col("i") + 1).cast("int").alias("field_pos"),
        f["_tag"].cast("int").alias("field"),
        *[M.last_of_code(f, c).alias(f"sub_{c}") for c in SUBFIELD_CODES],
        "isni_raw", "f100", *carry,
    )


def clean_names(forms: DataFrame, fold: bool = False) -> DataFrame:
    """Clean sub_a, sub_g, sub_b and sub_d (NULL gives ''); other columns unchanged."""
    clean = TX.clean_text_folded if fold else TX.clean_text
    return forms.withColumns({c: clean(F.col(c)) for c in ("sub_a", "sub_g", "sub_b", "sub_d")})


def initials_of(given: Column) -> Column:
    """'Jean-Paul' → 'J.-P.'; 'Jean Paul' → 'J. P.'; empty parts are skipped."""
    words = F.split(given, r"(?U)\s+")
    per_word = F.transform(
        words,
        lambda w: F.array_join(
            F.transform(F.filter(F.split(w, "-"), lambda p: p != ""), lambda p: F.concat(F.substring(p, 1, 1), F.lit("."))),
            "-"),
    )
    return F.array_join(F.filter(per_word, lambda w: w != ""), " ")


def full_name(entry: Column, given: Column, initials: Column) -> Column:
    return F.concat(entry, F.lit(" "), F.when(given != "", given).otherwise(initials))


def complete_names(cleaned: DataFrame, prefix_servers: Sequence[int] = PREFIX_SERVERS) -> DataFrame:
    """Repair given names and derive initials and a provisional full name."""
    entry = F.col("sub_a")
    g = F.col("sub_g")
    if prefix_servers:
        strip = F.col("server_id").isin(*prefix_servers) & g.startswith(entry)
        g = F.when(strip, F.regexp_replace(F.substr(g, F.length(entry) + 1), r"(?U)^,?\s*", "")).otherwise(g)
    g = F.regexp_replace(g, r"(?U)\.(?![\s\-]|$)", ". ")
    g = F.regexp_replace(g, r"[,\\\-]+$", "")
    out = cleaned.withColumn("entryname", entry).withColumn("given_name", g)
    out = out.withColumn(
        "initials", F.when(F.col("given_name") != "", initials_of(F.col("given_name"))).otherwise(F.col("sub_b")))
    return out.withColumn("full_name", full_name(F.col("entryname"), F.col("given_name"), F.col("initials")))


def clean_dates(f: Column) -> Column:
    """Life dates: keep YYYY, YYYY- and YYYY-YYYY; YYYY? loses its mark; else ''."""
    kept = F.regexp_replace(F.coalesce(f, F.lit("")), r"[^0-9?\-]", "")
    return (F.when(kept.rlike(r"^[0-9]{4}(-[0-9]{4})?$") | kept.rlike(r"^[0-9]{4}-$"), kept)
            .when(kept.rlike(r"^[0-9]{4}\?$"), F.substring(kept, 1, 4))
            .otherwise(F.lit("")))


def clean_isni(raw: Column) -> Column:
    """Digits, X and x only; kept if 15 digits and a digit or capital X, else ''."""
    kept = F.regexp_replace(TX.clean_text(raw), r"[^0-9Xx]", "")
    return F.when(kept.rlike(r"^[0-9]{15}[0-9X]$"), kept).otherwise(F.lit(""))


def clean_dates_ids(forms: DataFrame) -> DataFrame:
    """(auth_id, field_pos, dates, isni, roman) per raw name form."""
    return forms.select("auth_id", "field_pos", *[v.alias(k) for k, v in dates_ids_columns().items()])


def declared_language(sub_8: Column, f100: Column, field: Column) -> Column:
    return (F.when(F.length(sub_8) == 3, sub_8)
            .when(field.isin(200, 400) & (F.length(f100) > 12), F.substring(f100, 10, 3)))


def assign_language(completed: DataFrame) -> DataFrame:
    """Language from the declared code corrected by script; Latin look-alikes mapped where Latin occurs.

    ``completed`` carries complete_names' columns plus sub_8, f100 and field.
    """
    entry, ini, given = F.col("entryname"), F.col("initials"), F.col("given_name")
    declared = declared_language(F.col("sub_8"), F.col("f100"), F.col("field"))
    latin = TX.has_ascii_letter(entry) | TX.has_ascii_letter(ini) | TX.has_ascii_letter(given)
    cyr_rule = TX.has_cyrillic(entry) & ~F.coalesce(declared.isin(*CYRILLIC_KEEP_LANGS), F.lit(False))
    lang = (
        F.when(latin, F.when(F.coalesce(declared.isin(*LATIN_KEEP_LANGS), F.lit(False)), declared).otherwise(F.lit("eng")))
        .when(cyr_rule, F.when(entry.rlike(f"[{UKRAINIAN_LETTERS}]"), F.lit("ukr"))
              .when(entry.rlike(f"[{RUSSIAN_LETTERS}]"), F.lit("rus")).otherwise(F.lit("")))
        .otherwise(declared)
    )
    mapped = {c: F.when(latin, TX.to_latin_lookalikes(F.col(c))).otherwise(F.col(c))
              for c in ("entryname", "initials", "given_name")}
    out = completed.withColumn("lang", lang).withColumns(mapped)
    return out.withColumn("full_name", full_name(F.col("entryname"), F.col("given_name"), F.col("initials")))


NORMALIZED_COLUMNS = ["id", "auth_id", "server_id", "isni", "field", "lang", "entryname", "initials",
                      "given_name", "dates", "roman", "full_name"]


def normalize_forms(forms: DataFrame, fold: bool = False, prefix_servers: Sequence[int] = PREFIX_SERVERS,
                    carry: Sequence[str] = ()) -> DataFrame:
    """The whole chain over raw name forms, giving the normalised name-form table.

    Dates, ISNI and numeral come from the raw subfields of the same row, so
    they are computed side by side rather than joined back.
    """
    with_ids = forms.withColumns({f"_{k}": v for k, v in dates_ids_columns().items()})
    completed = complete_names(clean_names(with_ids, fold=fold), prefix_servers)
    languaged = assign_language(completed)
    return languaged.select(
        (F.col("auth_id") * F.lit(FORM_ID_BASE) + F.col("field_pos")).alias("id"),
        "auth_id", "server_id", F.col("_isni").alias("isni"), "field", "lang", "entryname", "initials",
        "given_name", F.col("_dates").alias("dates"), F.col("_roman").alias("roman"), "full_name", *carry,
    )


def dates_ids_columns() -> dict[str, Column]:
    return {
        "dates": clean_dates(F.col("sub_f")),
        "isni": clean_isni(F.col("isni_raw")),
        "roman": TX.clean_text(F.col("sub_d")),
    }


def replace_name_forms(stored: DataFrame, fresh: DataFrame, processed_auth_ids: DataFrame) -> DataFrame:
    """Stored forms of authorities not reprocessed, plus all fresh forms.

    A reprocessed authority with no fresh forms ends with none. The anti join
    is on the distinct reprocessed ids, a narrow key set.
    """
    keep = stored.join(processed_auth_ids.select("auth_id").distinct(), "auth_id", "left_anti")
    return keep.select(*NORMALIZED_COLUMNS).unionByName(fresh.select(*NORMALIZED_COLUMNS))


# Words: maximal runs of letters, with apostrophes allowed between letters.
WORD_PATTERN = r"\p{L}+(?:['’]\p{L}+)*"
# Lossless tokens: a word, or any single character outside a word.
TOKEN_PATTERN = WORD_PATTERN + r"|(?s:.)"


def _is_mixed(word: Column) -> Column:
    return word.rlike(r"\p{IsCyrillic}") & word.rlike(r"\p{IsLatin}")


def _strip_to(word: Column, letters: str) -> Column:
    return F.regexp_replace(word, f"[^{letters}]", "")


def mixed_script_audit(completed: DataFrame, cols: Sequence[str] = ("entryname", "given_name")) -> DataFrame:
    """Words mixing Cyrillic and Latin letters, with the look-alikes found on each side."""
    texts = completed.select("auth_id", "field_pos", F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"), F.col(c).alias("text")) for c in cols])).alias("t")).select(
        "auth_id", "field_pos", "t.col", "t.text")
    words = texts.select("auth_id", "field_pos", "col",
                         F.posexplode(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0))
                         .alias("i", "word"))
    return words.where(_is_mixed(F.col("word"))).select(
        "auth_id", "field_pos", "col", (F.col("i") + 1).cast("int").alias("word_ord"), "word",
        _strip_to(F.col("word"), TX.CYRILLIC_LOOKALIKES).alias("cyr_lookalikes"),
        _strip_to(F.col("word"), TX.LATIN_LOOKALIKES).alias("lat_lookalikes"))


def _repair_token(tok: Column) -> Column:
    """Move a mixed word to the script of its unambiguous letters; other tokens unchanged."""
    unamb_cyr = tok.rlike(f"(?=[^{TX.CYRILLIC_LOOKALIKES}])\\p{{IsCyrillic}}")
    unamb_lat = tok.rlike(f"(?=[^{TX.LATIN_LOOKALIKES}])\\p{{IsLatin}}")
    mixed = _is_mixed(tok)
    return (F.when(mixed & unamb_cyr & ~unamb_lat, TX.to_cyrillic_lookalikes(tok))
            .when(mixed & unamb_lat & ~unamb_cyr, TX.to_latin_lookalikes(tok))
            .otherwise(tok))


def repair_text(text: Column) -> tuple[Column, Column]:
    """(repaired text, number of words changed) for one text column."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    pairs = F.transform(tokens, lambda t: F.struct(t.alias("old"), _repair_token(t).alias("new")))
    repaired = F.array_join(F.transform(pairs, lambda p: p["new"]), "")
    changed = F.size(F.filter(pairs, lambda p: p["old"] != p["new"]))
    return F.when(text.isNull(), text).otherwise(repaired), changed


def homoglyph_repair(completed: DataFrame, cols: Sequence[str] = ("entryname", "given_name")) -> DataFrame:
    """Repair look-alike letters in name columns; all other text stays byte for byte."""
    out = completed.select("auth_id", "field_pos", *cols)
    counts = []
    for c in cols:
        fixed, n = repair_text(F.col(c))
        out = out.withColumn(f"_n_{c}", n).withColumn(c, fixed)
        counts.append(F.col(f"_n_{c}"))
    total = counts[0]
    for n in counts[1:]:
        total = total + n
    return out.select("auth_id", "field_pos", *cols, total.cast("int").alias("n_repaired"))
