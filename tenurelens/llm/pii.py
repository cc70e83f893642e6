"""Personal data in texts: patterns propose spans, checksums confirm, context scores them.

Everything is a Spark SQL expression.  Positions come from cutting the text at
the matches: the lengths of the pieces and of the matches add up to each start, and a
match's context is the end of the piece before it and the start of the one after.
Patterns only start where a run of their characters starts and never give
characters back, so time grows with the text's length and its matches, not their square.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurelens.llm.arrays import cut, once, running, text_parts
from tenurelens.llm.spans import count_kind, spans_text


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, its score alone, and words that make it likelier."""

    name: str
    pattern: str
    hint: str
    score: float
    context: str


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
         0.6, "address|host|server|client|login| ip"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "",
         0.8, "card|visa|credit|debit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+",
         0.7, "phone|tel|call|fax|mobile"),
    # Only the country and the check digits: the country tells how much of what follows belongs to the number.
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=((?:\x20?[A-Z0-9]){11,30}[A-Za-z0-9]?))", "",
         0.9, "iban|account|bank|transfer"),
)
# Kinds whose confirmed spans always count; the others need MIN_SCORE.
ALWAYS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.8
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.1

# Characters of an account number by country, without spaces.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD FK", 19: "MK SI", 20: "AT BA EE KZ LT LU XK MN",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV LY MZ PT ST GW", 26: "IR IS TR DZ", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}


_SPAN = "struct<start:int,end:int,value:string,around:string>"


def _luhn(digits: Column) -> Column:
    """The Luhn checksum of up to 19 digits holds."""
    plain = F.lpad(digits, 19, "0")
    doubled = F.translate(plain, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.lit(19)), F.lit(0), lambda acc, i: acc + F.when(
        i % 2 == 0, F.substr(doubled, i, F.lit(1))).otherwise(F.substr(plain, i, F.lit(1))).cast("int"))
    return total % 10 == 0


def _mod97(value: Column) -> Column:
    """The check digits of an account number hold: moved to its end, it leaves 1 modulo 97."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))
    rest = F.aggregate(F.split(moved, "(?<=.)(?=.)"), F.lit(0), lambda acc, c: F.when(
        c.between("0", "9"), (acc * 10 + (F.ascii(c) - 48)) % 97).otherwise((acc * 100 + (F.ascii(c) - 55)) % 97))
    return rest == 1


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3)
                        & (F.coalesce(F.right(p, F.lit(3)).cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return _mod97(value)
    return F.lit(True)


def _positions(found: Column, pieces: Column) -> Column:
    """Start, end and context of every match, from the pieces of text before and after each one."""
    def placed(before: Column) -> Column:
        sizes = F.zip_with(F.slice(before, F.lit(1), F.size(found)), found, lambda piece, value: F.length(piece) + F.length(value))
        return once(running(sizes, lambda a, b: a + b), lambda ends: F.transform(found, lambda value, i: F.struct(
            (F.get(ends, i) - F.length(value)).alias("start"), F.get(ends, i).alias("end"), value.alias("value"), F.concat(
                F.right(F.get(before, i), F.lit(CONTEXT_CHARS)), value, F.left(F.get(before, i + 1), F.lit(CONTEXT_CHARS))).alias("around"))))
    return once(pieces, placed)


def _account_numbers(heads: Column, following: Column) -> Column:
    """Extend each country code with check digits to the whole number, from the characters after it.

    A country without a known length takes all capitals and digits that follow.
    """
    lengths = F.create_map(*[F.lit(x) for n, names in IBAN_LENGTHS.items() for c in names.split() for x in (c, n)])

    def whole(s: Column, rest: Column) -> Column:
        size = F.try_element_at(lengths, F.left(s["value"], F.lit(2)))
        known = F.concat(F.lit(r"^(?:\x20?[A-Z0-9]){"), size.cast("string"), F.lit("}"))
        value = F.regexp_substr(F.concat(s["value"], rest), F.coalesce(known, F.lit(r"^[A-Z0-9]{4}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])")))
        return F.struct(s["start"].alias("start"), (s["start"] + F.length(value)).alias("end"), value.alias("value"), s["around"].alias("around"))
    return F.filter(F.zip_with(heads, following, whole), lambda s: s["value"].isNotNull())


def find_pii(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add `pii`, an array of (kind, start, end, value, score), to every row.

    Offsets count characters from 0, end exclusive.  Spans may overlap, those of the
    checksum-confirmed kinds only with spans of another kind.  A null or empty text has no spans.
    Existing columns, whatever their names, are kept; one called `pii` is replaced.
    """
    own = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    none = F.array().cast("array<string>")
    rows = documents.drop("pii").select(F.struct("*").alias("row"), *[
        F.when(F.contains(own, F.lit(k.hint)) if k.hint else F.lit(True),
               F.regexp_extract_all(own, F.lit(k.pattern), F.lit(0))).otherwise(none).alias(k.name) for k in KINDS])
    own = F.coalesce(F.col("row")[text], F.lit(""))

    def placed(k: Kind) -> Column:
        spans = _positions(F.col(k.name), F.split(own, k.pattern, -1))
        return _account_numbers(spans, F.regexp_extract_all(own, F.lit(k.pattern), F.lit(1))) if k.name == "iban" else spans
    located = rows.select("row", *[F.when(F.size(k.name) > 0, placed(k)).otherwise(
        F.array().cast(f"array<{_SPAN}>")).alias(k.name) for k in KINDS])

    def scored(k: Kind) -> Column:
        def one(s: Column) -> Column:
            score = F.lit(k.score) + F.when(F.lower(s["around"]).rlike(k.context), CONTEXT_BONUS).otherwise(0.0)
            return F.struct(F.lit(k.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                            s["value"].alias("value"), score.alias("score"))
        confirmed = F.filter(F.col(k.name), lambda s: _confirmed(k.name, s["value"]))
        spans = F.transform(confirmed, one)
        return spans if k.name in ALWAYS else F.filter(spans, lambda s: s["score"] >= MIN_SCORE)
    return located.select("row", F.concat(*[scored(k) for k in KINDS]).alias("pii")).select("row.*", "pii")


def redact_pii(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace every found span by its kind in brackets, such as `[EMAIL]`.

    Overlapping spans are replaced together, under the kind of the first.  A null
    text stays null, and a text without findings is unchanged.
    """
    found = find_pii(documents.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text")))
    own = F.col("text")
    ordered = F.array_sort(F.transform("pii", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def joined(parts: Column, spans: Column, ends: Column) -> Column:
        def replaced(s: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            return F.when(s["start"] >= done, F.concat(cut(parts, done, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        rest = cut(parts, F.element_at(ends, -1), F.length(own))
        return F.concat(F.array_join(F.transform(spans, replaced), ""), rest)
    clean = once(text_parts(own), lambda p: once(ordered, lambda spans: once(
        running(F.transform(spans, lambda s: s["end"]), F.greatest), lambda ends: joined(p, spans, ends))))
    return found.select(*[(F.when(F.size("pii") > 0, clean).otherwise(own) if c == text else F.col(f"row.`{c}`")).alias(c)
                          for c in documents.columns])


def pii_digest(documents: DataFrame) -> DataFrame:
    """Per row: counts of the checksum-confirmed kinds, a digest of their spans, and all spans as text."""
    found = find_pii(documents.select("doc_id", "text"))
    names = [k.name for k in KINDS]
    base = F.filter("pii", lambda s: s["kind"].isin(*ALWAYS))
    return found.select(
        "doc_id", *[count_kind(F.col("pii"), k).alias(f"n_{k}") for k in ALWAYS],
        F.sha2(spans_text(base, names), 256).alias("base_sha256"), spans_text(F.col("pii"), names).alias("spans"),
        F.transform("pii", lambda s: F.struct(s["kind"].alias("kind"), F.round(s["score"], 2).alias("score"))).alias("scores"))
