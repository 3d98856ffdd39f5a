"""Statement parsing and loading, on made-up files and against a plain-Python
parser over the sf0.01 landing tables."""

import datetime as dt
import os
import re
from decimal import Decimal
from ledgers import D, day

from ledgerflow import schemas
from ledgerflow.sources import statements

T0 = dt.datetime(2024, 3, 5, 8, 0, 0)


def landing(spark, rows):
    return spark.createDataFrame(rows, schemas.TAB_FILES)


# ---------------------------------------------------------------- made-up files

# Two made-up TAB statements: the second repeats the first line and has a bad amount.
GOOD_TAB = (
    "100000001\tEUR\t20240305\t500,00\t497,00\t20240305\t-3,00\tCoffee\r\n"
    "100000001\tEUR\t20240305\t497,00\t494,00\t20240305\t-3,00\tCoffee\r\n"
    "\r\n"
    "100000001\tEUR\t20240306\t494,00\t494,00\t20240306\t0,00\t"
)
BAD_TAB = (
    "100000001\tEUR\t20240305\t500,00\t497,00\t20240305\t-3,00\tCoffee\n"
    "100000001\tEUR\t20240307\t494,00\t481,70\t20240307\t12,3x\tTea\n"
)


def test_tab_lines(spark):
    files = landing(
        spark,
        [
            ("in/a.TAB", T0, GOOD_TAB),
            ("in/b.TAB", T0, BAD_TAB),
            ("in/c.TAB", T0, ""),
            ("in/a.TAB.success", T0, GOOD_TAB),
            ("in/a.tab", T0, GOOD_TAB),
        ],
    )
    lines = statements.parse_tab_statements(files).orderBy("file_path", "line_no").collect()
    assert [(r.file_path, r.line_no, r.ok) for r in lines] == [
        ("in/a.TAB", 1, True), ("in/a.TAB", 2, True), ("in/a.TAB", 4, True),
        ("in/b.TAB", 1, True), ("in/b.TAB", 2, False),
    ]
    first = lines[0]
    assert (first.account, first.tx_date, first.start_balance, first.end_balance, first.tx_amount, first.description) == (
        "100000001", day("2024-03-05"), D("500.00"), D("497.00"), D("-3.00"), "Coffee"
    )
    assert lines[2].description is None
    assert lines[4].tx_amount is None
    parsed = statements.tab_files_parsed(files)
    status = {r.file_path: (r.entries, r.file_ok) for r in parsed.collect()}
    assert status == {"in/a.TAB": (3, True), "in/b.TAB": (2, False), "in/c.TAB": (0, True)}


# A made-up MT940 statement in CRLF with a two-line :86: text.
MT940 = (
    ":20:REF1\r\n:25:NL00TEST0000000001\r\n:28C:1\r\n:60F:C240301EUR100,00\r\n"
    ":61:2403020303D12,50NTRFNONREF\r\n:86:Kiosk\r\n"
    ":61:2403040304C5,00NTRFNONREF\r\n:86:Refund\r\nsecond line\r\n"
    ":62F:C240304EUR92,50\r\n"
)


def _record(amount, date="2024-03-01", foreign="", currency="", rate="", card="XXXX 1"):
    return (card, amount, "NLD", date, ["SHOP"], rate, foreign, currency)


# ---------------------------------------------------------------- plain-Python parser

AMOUNT = re.compile(r"^-?[0-9]+,[0-9]{2}$")


def _amount(text):
    return Decimal(text.replace(",", ".")) if text is not None and AMOUNT.match(text) else None


def _date(text):
    if text is None or not re.match(r"^[0-9]{8}$", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


def python_tab_lines(rows):
    out = []
    for path, _, content in rows:
        if not re.match(r"^.*\.TAB$", path.rsplit("/", 1)[-1]):
            continue
        for i, line in enumerate(content.replace("\r\n", "\n").split("\n")):
            if not line.strip():
                continue
            f = line.split("\t")
            get = lambda k: f[k] if k < len(f) else None
            ok = len(f) == 8 and _date(get(2)) is not None and all(_amount(get(k)) is not None for k in (3, 4, 6))
            out.append((path, i + 1, get(0), get(1), _date(get(2)), _amount(get(3)), _amount(get(4)),
                        _amount(get(6)), get(7) or None, ok))
    return out


def test_mt940_odd_layouts(spark):
    # Made-up statements: a debit opening balance, an entry without :86:, an
    # entry date without the optional entry part, whole-euro amounts, and a
    # :61: amount with three decimals (unreadable).
    files = landing(
        spark,
        [
            ("in/d.sta", T0, ":20:R9\n:25:NL00Z\n:28C:2\n:60F:D240301EUR10,00\n"
                             ":61:240302D5,NTRF\n:61:2403040305C20,5NTRF//B1\n:86:\n:62F:C240305EUR5,50\n"),
            ("in/x.sta", T0, ":20:R9\n:25:NL00Z\n:60F:C240301EUR10,00\n:61:2403020302D5,005NTRF\n:86:a\n:62F:C240302EUR5,00\n"),
        ],
    )
    parsed = statements.mt940_files_parsed(files)
    entries = statements.mt940_entries(parsed).orderBy("entry_no").collect()
    assert [(r.tx_date, r.tx_amount, r.start_balance, r.end_balance, r.description) for r in entries] == [
        (day("2024-03-02"), D("-5.00"), D("-10.00"), D("-15.00"), None),
        (day("2024-03-05"), D("20.50"), D("-15.00"), D("5.50"), None),
    ]
    rec = {r.file_path: r.ok for r in statements.reconcile(parsed).collect()}
    assert rec == {"in/d.sta": True}


TAG = re.compile(r"^:([0-9]{2}[A-Z]?):")
ENTRY = re.compile(r"^([0-9]{6})([0-9]{4})?([CD])([A-Z]?)([0-9]+),([0-9]{0,2})(?![0-9])")
BALANCE = re.compile(r"^([CD])([0-9]{6})([A-Z]{3})([0-9]+),([0-9]{0,2})$")


def _money(mark, whole, cents):
    value = Decimal(f"{whole}.{cents.ljust(2, '0')}")
    return -value if mark.endswith("D") else value


def _nearest(value_date, mmdd):
    best = None
    for year in (value_date.year, value_date.year - 1, value_date.year + 1):
        try:
            cand = dt.date(year, int(mmdd[:2]), int(mmdd[2:]))
        except ValueError:
            continue
        if best is None or abs((cand - value_date).days) < abs((best - value_date).days):
            best = cand
    return best


def python_mt940(path, content):
    """Entries and balances of one statement, or None when it does not parse."""
    blocks = re.split(r"\n(?=:[0-9]{2}[A-Z]?:)", content.replace("\r\n", "\n"))
    tags = []
    for block in blocks:
        m = TAG.match(block)
        tags.append((m.group(1) if m else "", re.sub(r"\n+$", "", TAG.sub("", block, count=1))))
    first = {}
    for tag, value in tags:
        first.setdefault(tag, value)
    opening = BALANCE.match(first.get("60F", "") or "")
    closing = BALANCE.match(first.get("62F", "") or "")
    if "20" not in first or "25" not in first or not opening or not closing:
        return None
    start = _money(opening.group(1), opening.group(4), opening.group(5))
    entries = []
    for i, (tag, value) in enumerate(tags):
        if tag != "61":
            continue
        m = ENTRY.match(value.split("\n")[0])
        if not m:
            return None
        try:
            value_date = dt.datetime.strptime(m.group(1), "%y%m%d").date()
        except ValueError:
            return None
        tx_date = _nearest(value_date, m.group(2)) if m.group(2) else value_date
        if tx_date is None:
            return None
        details = tags[i + 1][1] if i + 1 < len(tags) and tags[i + 1][0] == "86" else None
        entries.append((value_date, tx_date, _money(m.group(3), m.group(5), m.group(6)), details or None))
    return first, start, _money(closing.group(1), closing.group(4), closing.group(5)), entries


def test_raw_statement_files(spark, scratch):
    from ledgerflow.sources.landing import read_statement_files

    # Made-up raw statement files in two delivery folders, plus a leftover.
    for folder, name, text in [
        ("2024-03-05", "a.TAB", GOOD_TAB),
        ("2024-03-06", "b.TAB", BAD_TAB),
        ("2024-03-06", "a.TAB.success", GOOD_TAB),
        ("2024-03-07", "s.sta", MT940),
        ("2024-03-08", "my file+1.TAB", GOOD_TAB),
    ]:
        path = f"{scratch}/landing/{folder}"
        os.makedirs(path, exist_ok=True)
        with open(f"{path}/{name}", "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    tab = read_statement_files(spark, f"{scratch}/landing", "*.TAB")
    assert sorted(r.file_path.rsplit("/", 1)[-1] for r in tab.collect()) == ["a.TAB", "b.TAB", "my file+1.TAB"]
    parsed = {r.file_path.rsplit("/", 1)[-1]: (r.entries, r.file_ok) for r in statements.tab_files_parsed(tab).collect()}
    assert parsed == {"a.TAB": (3, True), "b.TAB": (2, False), "my file+1.TAB": (3, True)}
    sta = read_statement_files(spark, f"{scratch}/landing", "*.sta")
    assert [r.ok for r in statements.reconcile(statements.mt940_files_parsed(sta)).collect()] == [True]
