"""Request outcomes at sf0.01 against plain-Python implementations of the rules
(accepted or not, and which accepted edit wins; reason codes are not compared)."""

from collections import defaultdict

from ledgerflow.plans import edit_jobs
from ledgerflow.sources.tables import read_table


def rows(spark, folder, name):
    return [r.asDict() for r in read_table(spark, folder, name).collect()]


def test_annotation_outcomes_match_python(spark, sf001):
    debits = {r["id"] for r in rows(spark, sf001, "debit_transactions")}
    manual = {r["id"] for r in rows(spark, sf001, "manual_transactions")}
    cards = {(r["statement_file_name"], r["statement_id_in_file"]) for r in rows(spark, sf001, "credit_card_transactions")}
    categories = {r["id"] for r in rows(spark, sf001, "tx_categories")}
    requests = {tuple(sorted(r.items())): r for r in rows(spark, sf001, "annotation_requests")}.values()
    expected, accepted = {}, defaultdict(list)
    for r in requests:
        ledger, field = r["ledger"], r["field"]
        target = {
            "debit": ("debit", r["debit_id"]) if r["debit_id"] in debits else None,
            "manual": ("manual", r["manual_id"]) if r["manual_id"] in manual else None,
            "card": ("card", (r["statement_file_name"], r["statement_id_in_file"]))
            if (r["statement_file_name"], r["statement_id_in_file"]) in cards else None,
        }.get(ledger)
        valid = {
            "tx_category": r["category_id"] in categories,
            "remarks": True,
            "recurrence": r["text_value"] in (None, "Monthly", "Yearly"),
        }.get(field, False)
        if target is None or not valid:
            expected[r["request_id"]] = "rejected"
        else:
            accepted[(target, field)].append(r["request_id"])
    for ids in accepted.values():
        for request_id in ids:
            expected[request_id] = "applied" if request_id == max(ids) else "superseded"
    got = {r.request_id: r.outcome for r in edit_jobs.apply_annotation_requests(spark, sf001).collect()}
    assert got == expected


def test_entry_outcomes_match_python(spark, sf001):
    debits = {r["id"]: r for r in rows(spark, sf001, "debit_transactions")}
    ids = {
        "delete_manual": ({r["id"] for r in rows(spark, sf001, "manual_transactions")}, "manual_id"),
        "delete_loan": ({r["id"] for r in rows(spark, sf001, "loans")}, "loan_id"),
        "delete_category": ({r["id"] for r in rows(spark, sf001, "tx_categories")}, "category_id"),
    }
    expected = {}
    for r in rows(spark, sf001, "entry_requests"):
        action = r["action"]
        if action == "add_manual":
            ok = all(r[c] is not None for c in ("tx_amount", "tx_date", "remarks", "description"))
        elif action == "split_debit":
            d = debits.get(r["debit_id"])
            ok = d is not None and all(
                v is not None
                for v in (
                    r["tx_amount"] if r["tx_amount"] is not None else d["tx_amount"],
                    r["tx_date"] if r["tx_date"] is not None else d["tx_date"],
                    r["remarks"] if r["remarks"] is not None else d["remarks"],
                    r["description"] if r["description"] is not None else d["desc_json"],
                )
            )
        elif action == "add_loan":
            ok = all(r[c] is not None for c in ("tx_amount", "counterparty", "remarks"))
        elif action == "add_category":
            ok = r["category"] is not None and r["subcategory"] is not None
        elif action in ids:
            known, column = ids[action]
            ok = r[column] in known
        else:
            ok = False
        expected[r["request_id"]] = ok
    got = {r.request_id: r.accepted for r in edit_jobs.apply_entry_requests(spark, sf001).collect()}
    assert got == expected
