"""Personal data in text: patterns propose spans, checksums confirm them, context scores them.

Everything is a built-in column expression.  A text is split at a pattern's
matches; the lengths of the pieces give the matches' places in code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive quantifiers and look-behinds give the plain patterns' leftmost
# matches, but in linear time and without deep recursion on very long runs.
_LOCAL = r"[A-Za-z0-9._%+-]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Characters of an international account number by country, check digits and country included.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_ACCOUNT = "|".join(rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                    for length, countries in IBAN_LENGTHS.items())
# Only the country is consumed, so a number can start inside a candidate that its checksum rejects.
IBAN = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({_ACCOUNT})(?![A-Za-z0-9]))[A-Z]{{2}}"

MIN_SCORE = 0.5
SLICE = 256   # pieces of a text whose spans are gathered together
CONTEXT_CHARS = 40

SPANS = "array<struct<kind:string,start:long,end:long,text:string,score:double>>"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(hit: Column, least: int, most: int) -> Column:
    digits = _digits(hit)
    return F.length(digits).between(least, most) & F.call_function("luhn_check", digits)


def _mod97(hit: Column) -> Column:
    """The international account-number check: country and check digits last, letters as 10 to 35."""
    plain = F.replace(hit, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    chars = F.transform(F.sequence(F.lit(1), F.length(turned)), lambda i: F.substr(turned, i, F.lit(1)))
    return F.aggregate(chars, F.lit(0), step) == 1


# kind: pattern, a text every match contains, confirmation, score alone, words that raise it
KINDS = {
    "email": (EMAIL, "@", lambda h: F.lit(True), 0.9, "mail|contact|write"),
    "ip": (IP, ".", lambda h: h.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.6, "ip|host|server|address"),
    "card": (CARD, "", lambda h: _luhn(h, 16, 19), 0.7, "card|visa|master|pay"),
    "phone": (PHONE, "+", lambda h: F.length(_digits(h)).between(8, 15), 0.6, "phone|tel|call|mobile|fax"),
    "iban": (IBAN, "", _mod97, 0.7, "iban|account|bank|konto"),
    "short_card": (CARD, "", lambda h: _luhn(h, 13, 15), 0.3, "card|visa|amex|diners"),
}
BASE_KINDS = ("email", "ip", "card", "phone")


def _folded(pieces: Column, step) -> Column:
    """All spans of a text's pieces, from left to right.

    Adding a span copies the spans before it.  So they are gathered in slices
    of pieces, and the time grows with the number of pieces, not its square.
    """
    slices = F.transform(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / SLICE).cast("int")),
                         lambda i: F.slice(pieces, i * SLICE + 1, F.lit(SLICE)))

    def add(done: Column, part: Column) -> Column:
        at = F.coalesce(F.try_element_at(done, F.lit(-1))["at"], F.lit(0).cast("long"))
        return F.concat(done, F.array(F.aggregate(part, F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans")), step)))
    gathered = F.aggregate(slices, F.array().cast(f"array<struct<at:bigint,spans:{SPANS}>>"), add)
    return F.flatten(F.transform(gathered, lambda s: s["spans"]))


def _find(text: Column, kind: str) -> Column:
    pattern, needed, confirmed, alone, words = KINDS[kind]
    ahead = pattern == IBAN  # the hit is looked ahead at, and two characters of it are consumed
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(int(ahead))).alias("hit"))
    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["hit"]), F.lit(0))
        near = F.lower(F.right(piece["gap"], F.lit(CONTEXT_CHARS))).rlike(rf"\b(?:{words})")
        score = F.when(near, alone + 0.25).otherwise(alone)
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"),
                        piece["hit"].alias("text"), score.alias("score"))
        keep = piece["hit"].isNotNull() & confirmed(piece["hit"]) & (score >= MIN_SCORE)
        return F.struct((begin + 2 if ahead else end).cast("long").alias("at"),
                        F.when(F.coalesce(keep, F.lit(False)), F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).cast(SPANS).alias("spans"))

    found = F.get(F.transform(F.array(pieces), lambda p: _folded(p, step)), F.lit(0))
    return F.when(F.contains(text, F.lit(needed)), found).otherwise(F.array().cast(SPANS)) if needed else found


def find_private_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``found``: every span with its kind, place in code points (end exclusive), text and score.

    Spans stand by kind (email, ip, card, phone, iban, short_card), then by
    start.  A null or empty text has none.  Each row is searched by itself, whole
    however long it is, so rows that repeat agree.  An empty table gives no rows.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return text.select("doc_id", F.concat(*[_find(F.col("text"), k) for k in KINDS]).alias("found"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
