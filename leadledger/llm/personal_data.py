"""Finding personal data with weak supervision.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers. Looser ones add
candidates: keys and passwords, and numbers that may belong to a person, such as national telephone,
social security and passport numbers. Three labelers vote on
every span: its form, a gazetteer of words before it, and the characters around it. Expectation
maximisation over all votes of the corpus estimates how reliable each labeler is, and the
resulting probabilities train a logistic classifier that decides on the looser candidates.
Spans of the strict patterns always stay.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.llm.tables import settle, text_groups
from leadledger.llm.weak_labels import estimate_labels, fit_logistic, parse_votes

#: Kinds of spans in the order of results; the first four come from strict patterns.
KINDS = ("email", "ip", "card", "phone", "secret", "number")
STRICT = 4
EMAIL, IP, CARD, PHONE, SECRET, NUMBER = range(6)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_KEY = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_/+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGITS = re.compile(r"[0-9](?:[\x20.-]?[0-9])*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A date; and what national telephone and social security numbers look like.
_DATE = (r"(?:(?:19|20)[0-9]{2}[.-][01]?[0-9][.-][0-3]?[0-9]|[0-3]?[0-9][.-][0-3]?[0-9][.-](?:19|20)[0-9]{2})"
         r"(?![0-9])")
_FORMED = (r"(?:(?:\+?[0-9]{1,3}[\x20.-]?)?\([0-9]{2,5}\)[\x20.-]?[0-9]{2,8}(?:[\x20.-][0-9]{2,5}){0,3}"
           r"|(?:\+?[0-9]{1,3}[\x20.-])?[0-9]{3}[\x20.-][0-9]{3}[\x20.-][0-9]{4}"
           r"|0[0-9](?:[\x20.-][0-9]{2}){4}|0[0-9]{2,4}[\x20-][0-9]{3,4}[\x20-]?[0-9]{3,4}"
           r"|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])")
_IS_DATE, _IS_FORMED = re.compile(_DATE), re.compile(_FORMED)
# Neighbouring numbers are kept apart where one of them has such a form.
_NUMBER = re.compile(rf"(?=[0-9+(])(?:{_DATE}|{_FORMED}|\+?[0-9](?:(?!\x20(?:{_DATE}|{_FORMED}))"
                     r"[\x20().-]{0,2}[0-9])*+)")
_DIGIT_GROUP = re.compile(r"[0-9]++")
_WORDLIKE = re.compile(r"[a-z]{5}")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Words that announce personal data, looked for before a span, by language.
ANNOUNCING = {
    "en": "account api auth bearer call card contact credential fax iban id key login mail mobile passport passwd "
          "password phone pin pwd secret ssn tel telephone token user",
    "de": "anruf ausweis benutzer handy karte kartennummer kennwort konto kontonummer kontakt mobil passwort "
          "personalausweis reisepass rufnummer schlüssel telefon telefonnummer",
    "fr": "appel appeler appelez carte clé compte courriel identifiant passe passeport portable secret téléphone utilisateur",
    "es": "clave contacto contraseña correo cuenta dni llamada llame móvil nif pasaporte tarjeta teléfono usuario",
}
GAZETTEER = re.compile(rf"\b(?:{'|'.join(sorted({w for words in ANNOUNCING.values() for w in words.split()}))})\b",
                       re.IGNORECASE)
_REACH = 24  # characters before a span in which gazetteer words count
_LEAST_KEY, _LEAST_CODE = 16, 8  # characters
_LEAST_NUMBER = 7  # digits, as in local telephone numbers

Span = tuple[int, int, int, str]
SPANS = "array<struct<kind: int, start: int, end: int, votes: string>>"


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield EMAIL, start, domain.end()
            done = domain.end()
        # A text without address before the sign has none that starts there later.
        done = max(done, at + 1)
        at = text.find("@", done)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end (exclusive) of the strict patterns' matches, leftmost first per kind."""
    found = list(_emails(text))
    for run in _DIGITS.finditer(text):
        start, end = run.span()
        if end - start < 7:
            continue
        for m in _IP.finditer(text, start, end):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
                   for part in m[0].split(".")):
                found.append((IP, *m.span()))
        for m in _CARD.finditer(text, start, end):
            digits = _NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((CARD, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((PHONE, *m.span()))
    return sorted(found)


def _outside(start: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a span that lie outside the spans ``taken``, which are in order."""
    for a, b in taken[bisect.bisect_left(taken, start, key=lambda t: t[1]):]:
        if a >= end:
            break
        if start < a:
            yield start, a
        start = max(start, b)
    if start < end:
        yield start, end


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _codes(text: str) -> Iterator[tuple[int, int, int]]:
    """Mixed runs of key characters: long ones, and short ones in capitals as on passports."""
    seen = 0
    for group in _DIGIT_GROUP.finditer(text):
        left, right = group.span()
        if left < seen:
            continue
        while left > seen and text[left - 1] in _KEY:
            left -= 1
        while right < len(text) and text[right] in _KEY:
            right += 1
        seen, word = right, text[left:right]
        if right - left >= _LEAST_KEY and any(c.isalpha() for c in word):
            yield SECRET, left, right
        elif (right - left >= _LEAST_CODE and word.isupper() and word.isalnum()
              and 2 * sum(c.isdigit() for c in word) >= len(word)):
            yield NUMBER, left, right


def _loose_spans(text: str, strict: list[tuple[int, int, int]]) -> Iterator[Span]:
    """Candidates with votes: codes and numbers, as far as they lie outside ``strict`` spans."""
    taken = _merged((start, end) for _, start, end in strict)
    closed = list(taken)
    for kind, start, end in _codes(text):
        votes = _votes(text, kind, start, end)
        yield from ((kind, a, b, votes) for a, b in _outside(start, end, taken))
        if kind == NUMBER or not _WORDLIKE.search(text, start, end):
            closed.append((start, end))  # paths and addresses may hold numbers of their own
    for a, b in _outside(0, len(text), _merged(closed)):
        for m in _NUMBER.finditer(text, a, b):
            if sum(map(str.isdigit, m[0])) >= _LEAST_NUMBER:
                yield NUMBER, *m.span(), _votes(text, NUMBER, *m.span())


def _votes(text: str, kind: int, start: int, end: int) -> str:
    """The labelers' votes on a span (1 personal, 0 not, - no opinion) and its length class."""
    before, after = text[max(0, start - _REACH):start], text[end:end + 1]
    body = text[start:end]
    if kind < STRICT:
        form = "1"
    elif kind == SECRET:
        # Names, paths and addresses have words in them; generated keys seldom do.
        form = "0" if _WORDLIKE.search(body) else "1"
    else:
        form = ("0" if _IS_DATE.fullmatch(body) else "1" if body[0] == "+" or _IS_FORMED.fullmatch(body)
                else "0" if "." in body else "-")
    # A number with a form of its own often stands without announcement.
    known = "1" if GAZETTEER.search(before) else "0" if kind == NUMBER and form != "1" else "-"
    lead = before.rstrip(" ")[-1:]
    if lead and lead in "=:\"'<(#" or after and after in "\"'>":
        around = "1"
    elif before[-1:].isalnum() or after.isalnum():
        around = "0"
    else:
        around = "-"
    return form + known + around + str(min(9, (end - start) // 8))


def find_spans(text: str) -> list[Span]:
    """All spans of a text with the votes on them; looser ones are cut where strict ones lie."""
    strict = strict_spans(text)
    return sorted([*((*span, _votes(text, *span)) for span in strict), *_loose_spans(text, strict)])


def candidate_spans(text: Column) -> Column:
    """Column: :func:`find_spans` of ``text`` (null: none)."""

    @F.arrow_udf(SPANS)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("votes", pa.string())]))
        for batch in batches:
            yield pa.array([[dict(zip(("kind", "start", "end", "votes"), s)) for s in find_spans(t)]
                            for texts in text_groups(batch) for t in texts], kind)

    return found(text)


def _features(kind: int, votes: str) -> np.ndarray:
    """One-hot kind, votes and length class of a span."""
    row = np.zeros(len(KINDS) + 9 + 10)
    row[kind] = 1
    for k, vote in enumerate(votes[:3]):
        row[len(KINDS) + 3 * k + "01-".index(vote)] = 1
    row[len(KINDS) + 9 + int(votes[3])] = 1
    return row


def train_span_classifier(patterns: list[tuple[int, str, int]]) -> dict[tuple[int, str], float]:
    """Probability of personal data for each (kind, votes) pattern, given how often each occurs.

    A logistic classifier over the features of a span is trained on the labels that
    :func:`estimate_labels` finds for the looser candidates, and on the strict patterns' spans as
    sure examples of personal data.
    """
    if not patterns:
        return {}
    counts = np.array([p[2] for p in patterns], float)
    labels = np.ones(len(patterns))
    loose = np.array([p[0] >= STRICT for p in patterns])
    if loose.any():
        votes = parse_votes([p[1][:3] for p in patterns])
        labels[loose] = estimate_labels(votes[loose], counts[loose])
    rows = np.array([_features(kind, v) for kind, v, _ in patterns])
    weights = fit_logistic(rows, labels, np.sqrt(counts))  # the root lets rare patterns keep a say
    return dict(zip([(kind, v) for kind, v, _ in patterns], 1 / (1 + np.exp(-rows @ weights))))


def personal_patterns(spans: DataFrame, threshold: float = 0.5) -> list[str]:
    """The looser patterns (``kind:votes``) that count as personal data in this corpus.

    ``spans`` has a column ``spans`` as :func:`candidate_spans` makes it. Only the count of each
    pattern reaches the driver; there are at most 6 x 270 patterns.
    """
    counts = (spans.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").count()
              .orderBy("kind", "votes").collect())
    scores = train_span_classifier([tuple(row) for row in counts])
    return [f"{kind}:{votes}" for (kind, votes), p in scores.items() if kind >= STRICT and p >= threshold]


def _is_personal(span: Column, accepted: list[str]) -> Column:
    loose = F.concat_ws(":", span["kind"].cast("string"), span["votes"])
    return (span["kind"] < STRICT) | loose.isin(accepted)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` (kind, start, end, votes) of personal data in every whole text.

    Offsets are code points, the end exclusive; spans are in order of kind and start. Null and
    empty texts have none; repeated rows stay; an empty table gives an empty one; other columns
    are not read.
    """
    found = settle(docs.select(F.col(id_col), candidate_spans(F.col(text_col)).alias("spans")))
    accepted = personal_patterns(found)
    return found.select(id_col, F.filter("spans", lambda s: _is_personal(s, accepted)).alias("spans"))


def span_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts and texts of the spans that :func:`find_personal_data` returns."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        id_col, *[count(i).alias(f"n_{KINDS[i]}") for i in range(STRICT)],
        F.sha2(written(F.filter("spans", lambda s: s["kind"] < STRICT)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"), *[count(i).alias(f"n_{KINDS[i]}") for i in (SECRET, NUMBER)])


def mask_text(text: str, accepted: frozenset[str]) -> str:
    """``text`` with each span of personal data replaced by its kind in angle brackets."""
    out, at = [], 0
    for kind, start, end, votes in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at and (kind < STRICT or f"{kind}:{votes}" in accepted):
            out += [text[at:start], f"<{KINDS[kind]}>"]
            at = end
        elif start < at < end and (kind < STRICT or f"{kind}:{votes}" in accepted):
            at = end  # the rest of a span that overlaps the one before
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` masked; every row and column stays, null too.

    Texts are read twice: once to learn which patterns are personal, once to mask them.
    """
    accepted = frozenset(personal_patterns(docs.select(candidate_spans(F.col(text_col)).alias("spans"))))

    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [mask_text(t, accepted) for group in text_groups(batch) for t in group]
            yield pa.array(texts, pa.string(), mask=batch.is_null().to_numpy(zero_copy_only=False))

    return docs.withColumn(text_col, masked(F.col(text_col)))
