"""Statement landing data: find the files of each format and parse them.

Landing items are rows of ``(file_path, delivered_at, content)`` for TAB and
MT940 statements, and ``(statement_file_name, delivered_at, transactions)`` for
records already extracted from card statements. Files are parsed *inside their
row* with higher-order array functions (``split``, ``transform``, ``filter``,
``aggregate``): a statement is one account's month, so its lines fit one row,
file order is array order, and no shuffle is needed to number lines, pair MT940
tags or run balances. Only then are lines exploded into rows.

No parse aborts the job: a field that does not fit its pattern becomes NULL and
flags its line, and the loaders reject the whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import COMMA_AMOUNT, comma_amount, float_value, point_amount, strict_date
from ledgerflow.functions.text import base_name, matches_glob
from ledgerflow.schemas import MONEY, MONEY_SUM

TAB_GLOB = "*.TAB"
MT940_GLOB = "*.sta"
CARD_GLOB = "Statement-*.pdf"


# ---------------------------------------------------------------- scan


def tab_items(tab_files: DataFrame, glob: str = TAB_GLOB) -> DataFrame:
    return tab_files.filter(matches_glob(base_name(F.col("file_path")), glob))


def mt940_items(mt940_files: DataFrame, glob: str = MT940_GLOB) -> DataFrame:
    return mt940_files.filter(matches_glob(base_name(F.col("file_path")), glob))


def card_items(card_records: DataFrame, glob: str = CARD_GLOB) -> DataFrame:
    """Card deliveries whose name matches, exact repeats counted once."""
    return card_records.filter(
        matches_glob(base_name(F.col("statement_file_name")), glob)
    ).dropDuplicates()


def statement_scan(tab_files: DataFrame, mt940_files: DataFrame, card_records: DataFrame) -> DataFrame:
    """Every landing item of a known format with its base name and delivery time."""

    def scan(df: DataFrame, fmt: str, path: str) -> DataFrame:
        return df.select(
            F.lit(fmt).alias("format"),
            F.col(path).alias("file_path"),
            base_name(F.col(path)).alias("file_name"),
            "delivered_at",
        )

    return (
        scan(tab_items(tab_files), "tab", "file_path")
        .unionByName(scan(mt940_items(mt940_files), "mt940", "file_path"))
        .unionByName(scan(card_items(card_records), "card", "statement_file_name"))
    )


# ---------------------------------------------------------------- TAB


def _lines(content: Column) -> Column:
    """The file's lines, a CR before each LF dropped; blank lines kept."""
    return F.split(F.regexp_replace(content, "\r\n", "\n"), "\n", -1)


def _tab_line(line: Column) -> Column:
    """A struct with the typed fields of one TAB line and its ``ok`` flag."""
    fields = F.split(line, "\t", -1)

    def field(i: int) -> Column:
        return F.try_element_at(fields, F.lit(i + 1))

    date = strict_date(field(2), "yyyyMMdd", r"^[0-9]{8}\z")
    ok = (
        (F.size(fields) == 8)
        & date.isNotNull()
        & comma_amount(field(3)).isNotNull()
        & comma_amount(field(4)).isNotNull()
        & comma_amount(field(6)).isNotNull()
    )
    return F.struct(
        field(0).alias("account"),
        field(1).alias("currency"),
        date.alias("tx_date"),
        comma_amount(field(3)).alias("start_balance"),
        comma_amount(field(4)).alias("end_balance"),
        comma_amount(field(6)).alias("tx_amount"),
        F.nullif(field(7), F.lit("")).alias("description"),
        ok.alias("ok"),
    )


def _blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def tab_files_parsed(tab_files: DataFrame, glob: str = TAB_GLOB) -> DataFrame:
    """One row per matched TAB file with its parsed lines as an array of
    ``(line_no, fields...)`` structs (blank lines left out) and file-level
    ``entries`` and ``file_ok``."""
    items = tab_items(tab_files, glob)
    lines = F.transform(
        _lines(F.col("content")),
        lambda line, i: F.struct((i + 1).cast("long").alias("line_no"), line.alias("text")),
    )
    kept = F.filter(lines, lambda x: ~_blank(x["text"]))
    parsed = F.transform(
        kept,
        lambda x: F.struct(x["line_no"].alias("line_no"), _tab_line(x["text"]).alias("f")),
    )
    return items.select(
        "file_path",
        "delivered_at",
        parsed.alias("lines"),
    ).select(
        "file_path",
        "delivered_at",
        "lines",
        F.size("lines").cast("long").alias("entries"),
        F.forall("lines", lambda x: x["f"]["ok"]).alias("file_ok"),
    )


def parse_tab_statements(tab_files: DataFrame, glob: str = TAB_GLOB) -> DataFrame:
    """One row per non-blank line of each matched TAB file."""
    files = tab_files_parsed(tab_files, glob)
    return files.select("file_path", "delivered_at", "file_ok", F.explode("lines").alias("l")).select(
        "file_path",
        F.col("l.line_no").alias("line_no"),
        F.col("l.f.account").alias("account"),
        F.col("l.f.currency").alias("currency"),
        F.col("l.f.tx_date").alias("tx_date"),
        F.col("l.f.start_balance").alias("start_balance"),
        F.col("l.f.end_balance").alias("end_balance"),
        F.col("l.f.tx_amount").alias("tx_amount"),
        F.col("l.f.description").alias("description"),
        F.col("l.f.ok").alias("ok"),
        "delivered_at",
        "file_ok",
    )


# ---------------------------------------------------------------- MT940

_TAG = r"^:([0-9]{2}[A-Z]?):"
_BALANCE = r"^([CD])([0-9]{6})([A-Z]{3})([0-9]+),([0-9]{0,2})\z"
# Reversals (marks RC and RD) are not read, so a statement with one is rejected.
_ENTRY = r"^([0-9]{6})([0-9]{4})?([CD])([A-Z]?)([0-9]+),([0-9]{0,2})(?![0-9])(.*)$"


def _signed_amount(mark: Column, whole: Column, cents: Column) -> Column:
    value = F.concat(whole, F.lit("."), F.rpad(cents, 2, "0")).try_cast(MONEY)
    return F.when(mark.endswith("D"), -value).otherwise(value)


def _balance(value: Column) -> Column:
    """``C240301EUR100,00`` to a struct of signed amount, date and currency."""
    return F.struct(
        F.when(
            value.rlike(_BALANCE),
            _signed_amount(
                F.regexp_extract(value, _BALANCE, 1),
                F.regexp_extract(value, _BALANCE, 4),
                F.regexp_extract(value, _BALANCE, 5),
            ),
        ).alias("amount"),
        F.when(value.rlike(_BALANCE), F.regexp_extract(value, _BALANCE, 3)).alias("currency"),
    )


def _nearest_year(value_date: Column, mmdd: Column) -> Column:
    """The entry date ``MMdd`` in the year that puts it nearest ``value_date``."""
    year = F.year(value_date)
    candidates = [F.try_to_date(F.concat((year + k).cast("string"), mmdd), "yyyyMMdd") for k in (0, -1, 1)]
    best = candidates[0]
    best_gap = F.abs(F.datediff(candidates[0], value_date))
    for cand in candidates[1:]:
        gap = F.abs(F.datediff(cand, value_date))
        better = gap.isNotNull() & (best_gap.isNull() | (gap < best_gap))
        best = F.when(better, cand).otherwise(best)
        best_gap = F.when(better, gap).otherwise(best_gap)
    return best


def _entry_parts(value: Column, details: Column) -> Column:
    """The raw text parts of one ``:61:`` line and its ``:86:`` text."""
    first_line = F.regexp_extract(value, r"^([^\n]*)", 1)

    def part(i: int) -> Column:
        return F.regexp_extract(first_line, _ENTRY, i)

    return F.struct(
        first_line.rlike(_ENTRY).alias("matched"),
        part(1).alias("value_date"),
        part(2).alias("entry_mmdd"),
        part(3).alias("mark"),
        part(5).alias("whole"),
        part(6).alias("cents"),
        part(7).alias("rest"),
        F.nullif(details, F.lit("")).alias("description"),
    )


def _entry_dates(p: Column) -> Column:
    """Value date and amount of one entry from its raw parts."""
    return F.struct(
        p.alias("p"),
        F.when(p["matched"], strict_date(p["value_date"], "yyMMdd", r"^[0-9]{6}\z")).alias("value_date"),
        F.when(p["matched"], _signed_amount(p["mark"], p["whole"], p["cents"])).alias("tx_amount"),
    )


def _entry(d: Column) -> Column:
    """One typed entry with ``ok``, from its parts, value date and amount."""
    p = d["p"]
    mmdd = F.nullif(p["entry_mmdd"], F.lit(""))
    tx_date = F.when(mmdd.isNull(), d["value_date"]).otherwise(_nearest_year(d["value_date"], mmdd))
    return F.struct(
        d["value_date"].alias("value_date"),
        tx_date.alias("tx_date"),
        d["tx_amount"].alias("tx_amount"),
        p["mark"].alias("mark"),
        F.substring(p["rest"], 1, 4).alias("transaction_type"),
        F.regexp_extract(p["rest"], r"^.{0,4}([^/]*)", 1).alias("customer_reference"),
        F.nullif(F.regexp_extract(p["rest"], r"//(.*)$", 1), F.lit("")).alias("bank_reference"),
        p["description"].alias("description"),
        (
            p["matched"] & d["value_date"].isNotNull() & tx_date.isNotNull() & d["tx_amount"].isNotNull()
        ).alias("ok"),
    )


def mt940_files_parsed(mt940_files: DataFrame, glob: str = MT940_GLOB) -> DataFrame:
    """One row per matched MT940 file: header fields, the entries as an array of
    structs and ``parsed`` (every tag and amount read).

    Each step maps one array to the next, so every lambda sees only its own
    element and a statement is parsed in time linear in its length.
    """
    items = mt940_items(mt940_files, glob)
    # A line with only "-" may close a statement.
    text = F.regexp_replace(F.regexp_replace(F.col("content"), "\r\n", "\n"), r"\n-\s*\z", "\n")
    blocks = items.select(
        "file_path", "delivered_at", F.split(text, r"\n(?=:[0-9]{2}[A-Z]?:)", -1).alias("blocks")
    )
    following = F.slice(F.concat(F.col("blocks"), F.array(F.lit(None).cast("string"))), 2, F.size("blocks"))

    def tag(b: Column) -> Column:
        return F.regexp_extract(b, _TAG, 1)

    def body(b: Column) -> Column:
        return F.regexp_replace(F.regexp_replace(b, _TAG, ""), r"\n+$", "")

    tagged = blocks.select(
        "file_path",
        "delivered_at",
        F.transform(
            F.arrays_zip(F.col("blocks").alias("b"), following.alias("n")),
            lambda z: F.struct(
                tag(z["b"]).alias("tag"),
                body(z["b"]).alias("value"),
                F.when(tag(z["n"]) == "86", body(z["n"])).alias("details"),
            ),
        ).alias("tags"),
    )

    def first_value(name: str) -> Column:
        return F.try_element_at(F.filter("tags", lambda t: t["tag"] == name), F.lit(1))["value"]

    raw = F.transform(
        F.filter("tags", lambda t: t["tag"] == "61"), lambda t: _entry_parts(t["value"], t["details"])
    )
    header = tagged.select(
        "file_path",
        "delivered_at",
        first_value("20").alias("reference"),
        first_value("25").alias("account_id"),
        _balance(first_value("60F")).alias("_open"),
        _balance(first_value("62F")).alias("_close"),
        F.transform(F.transform(raw, _entry_dates), _entry).alias("_entries"),
    )
    moved = F.aggregate(
        "_entries", F.lit(0).cast(MONEY_SUM), lambda total, e: (total + e["tx_amount"]).cast(MONEY_SUM)
    )
    parsed_ok = (
        F.col("reference").isNotNull()
        & F.col("account_id").isNotNull()
        & F.col("_open.amount").isNotNull()
        & F.col("_close.amount").isNotNull()
        & F.forall("_entries", lambda e: e["ok"])
    )
    return header.select(
        "file_path",
        "delivered_at",
        F.concat(F.col("account_id"), F.lit(":"), F.col("reference")).alias("account"),
        "reference",
        F.col("_open.currency").alias("currency"),
        F.col("_open.amount").alias("opening"),
        F.col("_close.amount").alias("declared_closing"),
        F.col("_entries").alias("entries"),
        F.size("_entries").cast("long").alias("entries_count"),
        moved.cast(MONEY_SUM).alias("_moved"),
        F.coalesce(parsed_ok, F.lit(False)).alias("parsed"),
    )


# Rows of readable files are picked by exploding an array that is NULL for the
# others, not by a filter: Spark would push such a filter below the parse and
# evaluate the whole parse a second time inside it.


def mt940_entries(files: DataFrame) -> DataFrame:
    """One row per entry of the parsed files, numbered from 1 in file order, with
    the balances before and after it, a running sum from the opening balance."""
    earlier = Window.partitionBy("file_path", "delivered_at").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("opening") + F.sum("x.tx_amount").over(earlier)
    return files.select(
        "file_path",
        "delivered_at",
        "account",
        "reference",
        "currency",
        "opening",
        F.posexplode(F.when(F.col("parsed"), F.col("entries"))).alias("pos", "x"),
    ).select(
        "file_path",
        "delivered_at",
        (F.col("pos") + 1).cast("long").alias("entry_no"),
        "account",
        "reference",
        "currency",
        F.col("x.value_date").alias("value_date"),
        F.col("x.tx_date").alias("tx_date"),
        F.col("x.tx_amount").alias("tx_amount"),
        (end - F.col("x.tx_amount")).cast(MONEY).alias("start_balance"),
        end.cast(MONEY).alias("end_balance"),
        F.col("x.description").alias("description"),
        F.col("x.mark").alias("mark"),
        F.col("x.transaction_type").alias("transaction_type"),
        F.col("x.customer_reference").alias("customer_reference"),
        F.col("x.bank_reference").alias("bank_reference"),
    )


def reconcile(files: DataFrame) -> DataFrame:
    """Per parsed file: entry count, opening, computed and declared closing, ok."""
    computed = F.when(F.col("entries_count") > 0, (F.col("opening") + F.col("_moved")).cast(MONEY_SUM))
    row = F.struct(
        F.col("file_path").alias("file_path"),
        F.col("delivered_at").alias("delivered_at"),
        F.col("entries_count").alias("entries"),
        F.col("opening").alias("opening"),
        computed.alias("computed_closing"),
        F.col("declared_closing").alias("declared_closing"),
        F.coalesce((F.col("entries_count") > 0) & (computed == F.col("declared_closing")), F.lit(False)).alias("ok"),
    )
    return files.select(F.inline(F.when(F.col("parsed"), F.array(row))))


# ---------------------------------------------------------------- cards


def _card_element(t: Column) -> Column:
    """Typed card row fields and ``ok`` from one extracted record."""

    def optional(text: Column) -> Column:
        return F.nullif(text, F.lit(""))

    amount = point_amount(t["amount"])
    foreign_text = optional(t["foreign_amount"])
    foreign = point_amount(foreign_text)
    rate_text = optional(t["exchange_rate"])
    rate = float_value(rate_text)
    date = strict_date(t["date"], "yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    ok = (
        amount.isNotNull()
        & date.isNotNull()
        & (foreign_text.isNull() | foreign.isNotNull())
        & (rate_text.isNull() | rate.isNotNull())
    )
    return F.struct(
        t["card_number"].alias("card_number"),
        amount.alias("tx_amount"),
        t["country_code"].alias("country_code"),
        date.alias("tx_date"),
        t["descriptions"].alias("descriptions"),
        rate.alias("exchange_rate"),
        foreign.alias("foreign_amount"),
        optional(t["foreign_currency"]).alias("foreign_currency"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def card_deliveries_parsed(card_records: DataFrame, glob: str = CARD_GLOB) -> DataFrame:
    """One row per matched delivery with typed records, ``entries`` and
    ``file_ok`` (every field of every record cast)."""
    items = card_items(card_records, glob)
    rows = F.transform(F.coalesce(F.col("transactions"), F.array()), _card_element)
    return items.select(
        "statement_file_name",
        "delivered_at",
        rows.alias("rows"),
    ).select(
        "statement_file_name",
        "delivered_at",
        "rows",
        F.size("rows").cast("long").alias("entries"),
        F.forall("rows", lambda r: r["ok"]).alias("file_ok"),
    )


def parse_card_records(card_records: DataFrame, glob: str = CARD_GLOB) -> DataFrame:
    """One row per extracted record with its 0-based position in the statement."""
    deliveries = card_deliveries_parsed(card_records, glob)
    return deliveries.select(
        "statement_file_name", "delivered_at", "file_ok", F.posexplode("rows").alias("pos", "r")
    ).select(
        "statement_file_name",
        "delivered_at",
        F.col("pos").cast("long").alias("statement_id_in_file"),
        "r.card_number",
        "r.tx_amount",
        "r.country_code",
        "r.tx_date",
        "r.descriptions",
        "r.exchange_rate",
        "r.foreign_amount",
        "r.foreign_currency",
        "r.ok",
        "file_ok",
    )
