"""Private-data spans against the plain patterns applied one document at a time."""

import hashlib
import re

from pyspark.sql import functions as F

from ratinglab.llm.private_data import find_private_data
from ratinglab.llm.queries import private_data_spans

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def confirmed(kind, hit):
    digits = re.sub(r"[^0-9]", "", hit)
    return {"email": True, "ip": all(int(p) <= 255 for p in hit.split(".")) if kind == "ip" else True,
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if confirmed(k, m[0])]


# Invented for the test; none of these is a real person's.
TEXTS = [None, "", "write to a.b@c.de or x@y.z.w_d@e.fg!", "@@a@b a@b.c@d.e", "host 010.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8",
         "card 4111 1111 1111 1111, no 4111 1111 1111 1112; 4111-1111-1111-1111-1", "+49 (30) 1234567 and +1 2 +123",
         "😀 漢字 mail me: jo@ex.org", "9" * 50_000, "1 " * 50_000, "a" * 100_000 + "@b.c", "+" * 5000 + "1" * 9,
         "a.b" * 20_000, "IBAN DE89 3704 0044 0532 0130 00 ok", "Amex card 378282246310005", "id 378282246310005"]


def test_plain_kinds_and_additions(documents):
    found = {r["doc_id"]: [tuple(s) for s in r["found"]] for r in find_private_data(documents(list(enumerate(TEXTS)))).collect()}
    for i, text in enumerate(TEXTS):
        assert [s[:3] for s in found[i] if s[0] in PLAIN] == plain_spans(text), text and text[:80]
        assert all((text[s[1]:s[2]] == s[3]) and 0.5 <= s[4] <= 1.2 for s in found[i])
    extra = [[s[0] for s in found[i] if s[0] not in PLAIN] for i in range(len(TEXTS))]
    assert extra[-3:] == [["iban"], ["short_card"], []] and not any(extra[:-3])


def test_account_numbers_end_where_their_country_says(documents):
    # Published example numbers in invented sentences.
    german, spaced, norwegian = "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"
    texts = {f"{german} The next": [german], f"{spaced} BIC COBADEFF": [spaced], f"{german} 2024 bill": [german],
             f"pay {norwegian} 12 or {german} {spaced} A": [norwegian, german, spaced], f"ES12 {spaced} X": [spaced],
             f"{german}1 and {german[:-1]} 1x, {german[:-1]}1 No": []}
    rows = find_private_data(documents(list(enumerate(texts)))).collect()
    for row in rows:
        text = list(texts)[row["doc_id"]]
        spans = [s for s in row["found"] if s["kind"] == "iban"]
        assert [s["text"] for s in spans] == texts[text] == [text[s["start"]:s["end"]] for s in spans]


def test_corpus(spark, corpus):
    got = {r["doc_id"]: r for r in private_data_spans(spark, corpus[0]).collect()}
    for doc, text in corpus[1]:
        spans = plain_spans(text)
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert got[doc]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [got[doc][f"n_{k}"] for k in PLAIN] == [sum(s[0] == k for s in spans) for k in PLAIN]


def test_very_many_matches_in_one_text(documents):
    text = "to a.b@c.de, " * 40_000  # invented
    row = find_private_data(documents([(1, text)])).select(F.size("found").alias("n"), F.col("found")[39_999].alias("last")).first()
    assert row["n"] == 40_000 and (row["last"]["start"], row["last"]["end"]) == (13 * 39_999 + 3, 13 * 39_999 + 11)


def test_empty_table(documents):
    assert find_private_data(documents([])).count() == 0
