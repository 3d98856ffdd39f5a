"""Personal data in texts, also where it is disguised, with exact source offsets.

Plain identifiers are found by their patterns. Then transducers write the text
as it is meant: look-alike characters become ASCII, invisible ones go, spelled digits become
digits, ``(at)``, ``[dot]`` and the like become ``@`` and ``.``. Each output
character keeps the stretch of source text it came from, so an identifier
found in the rewritten text maps back to a span of the original.

Offsets are code points, ends exclusive. A null or empty text has no spans.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from hashlib import sha256
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.lookalikes import LETTERS
from ledgerflow.llm.top_level_domains import TOP_LEVEL_DOMAINS

KINDS = ("email", "ip", "card", "phone")
RESULT_SCHEMA = (
    "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
)
Span = tuple[int, int]

_TEXTS_AT_ONCE = 500
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Characters that look like the ASCII character before the colon.
_LOOKALIKES = LETTERS | {"@": "﹫", ".": "。․﹒｡", "-": "‐‑‒–—−", " ": "   　"}
_DIGIT_ZEROS = (0x0660, 0x06F0, 0x0966, 0x1D7CE, 0x1D7D8, 0x1D7E2, 0x1D7EC, 0x1D7F6)  # digits of other scripts and styles
_FULL_WIDTH = range(0xFF01, 0xFF5F)  # "!" to "~"
_STYLED = (*range(0x2100, 0x2190), *range(0x24B6, 0x24EA), *range(0x1D400, 0x1D800))  # bold, script, circled and other letters


def _unstyled() -> dict[int, str]:
    """The ASCII letter for every styled letter that is one or looks like one."""
    alike = {c: plain for plain, own in LETTERS.items() for c in own}
    simple = {c: normalize("NFKC", chr(c)) for c in _STYLED}
    found = {c: alike.get(letter, letter) for c, letter in simple.items()}
    return {c: letter for c, letter in found.items() if len(letter) == 1 and letter.isascii() and letter.isalpha()}


_PLAIN = (
    {ord(c): plain for plain, alike in _LOOKALIKES.items() for c in alike}
    | _unstyled()
    | {zero + d: str(d) for zero in _DIGIT_ZEROS for d in range(10)}
    | {c: chr(c - 0xFEE0) for c in _FULL_WIDTH}
)
# All characters beyond U+FFFF count, as a search for single ones of them is slow.
_UNPLAIN = re.compile(f"[{''.join(chr(c) for c in _PLAIN if c < 0x10000)}\U00010000-\U0010ffff]")
# Characters without width: soft hyphen, joiners, direction marks, variation selectors.
_INVISIBLE = re.compile("[\u00ad\u034f\u061c\u180e\u200b-\u200f\u202a-\u202e\u2060-\u2064\u2066-\u206f\ufe00-\ufe0f\ufeff]")

_DIGIT_WORDS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789", strict=True))
_WORD = f"(?:{'|'.join(_DIGIT_WORDS)})"
_DOT = r"(?: \ ? [\[({<] \ ? dot \ ? [\])}>] \ ? | \ dot\  | \. )"
_DOT_BETWEEN = re.compile(_DOT, re.VERBOSE | re.IGNORECASE)
# "at the dot in the middle" and "have a look at example.com" are prose, though they end like addresses.
_NO_DOMAINS = frozenset("a an the this that each every one my your his her its our their which".split())
# Before a domain with plain dots, "at" mostly leads to a web site. A name such as "jane.doe" or one of these words before it tells an address.
_NAME = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_ADDRESSING = re.compile(r"(?:\b(?:e-?mail|mail|contact|write|reach|address|message|cc|send)(?: to| is)?[ :]{1,2}|[:<] ?)\Z", re.IGNORECASE)
_PRONOUNS = frozenset("us me him her them it you one".split())
_DISGUISES = re.compile(
    rf"""
      (?P<digits> (?<![a-z]) {_WORD} (?: [\ -]{{1,2}} {_WORD} ){{2,}} (?![a-z]) )
    | (?P<at> \ ? [\[({{<] \ ? at \ ? [\])}}>] \ ? | \ at\ (?= (?P<domain> [a-z0-9-]+ (?: {_DOT} [a-z0-9-]+ )+ ) ) )
    | (?P<dot> \ ? [\[({{<] \ ? dot \ ? [\])}}>] \ ? | (?<=[a-z0-9]) \ dot\ (?=[a-z0-9]) )
    | (?P<plus> (?<![a-z]) plus\ (?= [0-9] | {_WORD}\ {_WORD} ) )
    """,
    re.VERBOSE | re.IGNORECASE,
)
# Any disguise has one of these, found much faster than the whole pattern.
_HINT = re.compile(rf"[\[({{<] ?(?:at|dot)\b| dot | at [a-z0-9-]+\.[a-z0-9]|{_WORD}[ -]{{1,2}}{_WORD}[ -]|plus [0-9]", re.IGNORECASE)


def _is_domain(spelled: str, before: str) -> bool:
    """Whether what follows a plain "at" starts with a domain; ``before`` is the text up to the "at"."""
    parts = _DOT_BETWEEN.split(spelled)
    if parts[0].lower() in _NO_DOMAINS or not any(map(str.isalpha, parts[0])):
        return False
    if "." not in spelled:
        return any(part.lower() in TOP_LEVEL_DOMAINS for part in parts[1:])
    # A capital after a full stop starts a sentence.
    if not any(part.lower() in TOP_LEVEL_DOMAINS and not part.istitle() for part in parts[1:]):
        return False
    name = _NAME.search(before)[0]
    if re.search(r"[A-Za-z]", name) and re.search(r"[A-Za-z0-9][._+][A-Za-z0-9]|[0-9]", name):
        return True
    return bool(name) and name.lower() not in _PRONOUNS and bool(_ADDRESSING.search(before[: -len(name)]))


def _emails(text: str) -> Iterator[Span]:
    """Every leftmost address, found from its ``@`` so that long runs of letters take linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at):
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                yield start, end
        at = text.find("@", at + 1)


def _ips(text: str) -> Iterator[Span]:
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield m.span()


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _cards(text: str) -> Iterator[Span]:
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and _luhn(digits):
            yield m.span()


def _phones(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            yield m.span()


_FINDERS: dict[str, Callable[[str], Iterator[Span]]] = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones}


def plain_spans(text: str) -> dict[str, list[Span]]:
    """The undisguised identifiers of each kind, leftmost first, without overlaps."""
    return {kind: list(find(text)) for kind, find in _FINDERS.items()}


def undisguise(text: str) -> tuple[str, Callable[[Span], Span]] | None:
    """The text as meant and a function from its spans to source spans; None if nothing is disguised."""
    if text.isascii() or not _INVISIBLE.search(text):
        return _rewritten(text)
    places = [i for i, c in enumerate(text) if not _INVISIBLE.match(c)]
    visible = _INVISIBLE.sub("", text)
    meant, to_visible = _rewritten(visible) or (visible, lambda span: span)

    def to_source(span: Span) -> Span:
        start, end = to_visible(span)
        return places[start], places[end - 1] + 1

    return meant, to_source


def _rewritten(text: str) -> tuple[str, Callable[[Span], Span]] | None:
    """As ``undisguise``, for a text without invisible characters."""
    plain = text.translate(_PLAIN) if not text.isascii() and _UNPLAIN.search(text) else text
    if not _HINT.search(plain):
        return None if plain is text else (plain, lambda span: span)
    out: list[str] = []
    # Stretches of the output: where each starts, there and in the source, and the source's end if it was rewritten.
    starts, sources, ends = [], [], []
    written = copied = 0

    def add(piece: str, source: int, end: int | None) -> None:
        nonlocal written
        if piece:
            out.append(piece)
            starts.append(written)
            sources.append(source)
            ends.append(end)
            written += len(piece)

    for m in _DISGUISES.finditer(plain):
        if m["domain"] and not _is_domain(m["domain"], plain[max(0, m.start() - 64) : m.start()]):
            continue
        add(plain[copied : m.start()], copied, None)
        if m["digits"]:
            for word in re.finditer(_WORD, m[0], re.IGNORECASE):
                add(_DIGIT_WORDS[word[0].lower()], m.start() + word.start(), m.start() + word.end())
        else:
            add("@" if m["at"] else "." if m["dot"] else "+", m.start(), m.end())
        copied = m.end()
    add(plain[copied:], copied, None)

    def to_source(span: Span) -> Span:
        first, last = (bisect_right(starts, at) - 1 for at in (span[0], span[1] - 1))
        start = sources[first] + (span[0] - starts[first] if ends[first] is None else 0)
        end = ends[last] if ends[last] is not None else sources[last] + span[1] - starts[last]
        return start, end

    return "".join(out), to_source


def disguised_spans(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Identifiers that only the rewritten text shows; one that overlaps a plain one of its kind counts if it is longer."""
    meant = undisguise(text)
    if meant is None:
        return {}
    found = {}
    for kind, find in _FINDERS.items():
        known, at, found[kind] = plain[kind], 0, []
        for a, b in map(meant[1], find(meant[0])):  # both lists are in order, so one pass compares them
            while at < len(known) and known[at][1] <= a:
                at += 1
            end = at
            while end < len(known) and known[end][0] < b:
                end += 1
            if all(b - a > d - c for c, d in known[at:end]):
                found[kind].append((a, b))
    return found


def _written(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(spans.get(kind, [])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns a row per row: the number of plain identifiers of each kind, the
    SHA-256 of their list, and ``spans``, the list with the disguised ones
    added. A list is ``kind:start:end``, by kind and start, joined by commas.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch["text"]:
                text = value.as_py() or ""
                plain = plain_spans(text)
                more = disguised_spans(text, plain)
                both = {kind: plain[kind] + more.get(kind, []) for kind in KINDS}
                digest = sha256(_written(plain).encode()).hexdigest()
                rows.append((*(len(plain[kind]) for kind in KINDS), digest, _written(both)))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, RESULT_SCHEMA)


def masked(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind, such as ``<EMAIL>``; overlaps become one mask."""
    if not text:
        return text
    plain = plain_spans(text)
    more = disguised_spans(text, plain)
    spans = sorted((a, b, kind) for kind in KINDS for a, b in plain[kind] + more.get(kind, []))
    out, done = [], 0
    for a, b, kind in spans:
        if a >= done:
            out += [text[done:a], f"<{kind.upper()}>"]
        done = max(done, b)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier in ``text`` masked; all rows and other columns stay.

    A null text stays null. ``n_chars``, if the column exists, becomes the new length of a text.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        # Few texts at once are Python strings, which take more room than Arrow's.
        slices = [texts.slice(at, _TEXTS_AT_ONCE) for at in range(0, len(texts), _TEXTS_AT_ONCE)] or [texts]
        return pa.concat_arrays([pa.array([masked(text.as_py()) for text in few], pa.string()) for few in slices])

    # Places instead of names, as the other columns may be called anything.
    place = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    out = docs.toDF(*place.values()).withColumn(place["text"], mask(place["text"]))
    if "n_chars" in place:
        out = out.withColumn(place["n_chars"], F.coalesce(F.length(place["text"]), place["n_chars"]).cast(docs.schema["n_chars"].dataType))
    return out.toDF(*docs.columns)
