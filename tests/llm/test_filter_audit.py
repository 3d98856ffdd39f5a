"""The filter audit against filters that are really run, one after another, on small made-up documents."""

import random
import re
from itertools import permutations

from ledgerflow.llm.filter_audit import audit_filters


def made_up_documents():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(400)]
    rows = []
    for i in range(60):
        text = " ".join(rng.sample(words, rng.choice([60, 150])) + rng.choices(words[:20], k=rng.choice([0, 90])))
        text = rng.choice([text, text, text.upper(), text + " | #1"])
        rows.append((i, text, rng.choice(["en", "de", None])))
    rows += [(100 + i, rows[i % 7][1], "en") for i in range(12)]
    return [*rows, (200, None, "fr"), (201, "", "fr"), (202, "a\x1fb c d", "fr"), (203, "É" * 5 + "AB", None)]


def failures(docs):
    first = {}
    for doc_id, text, _ in sorted(docs, key=lambda row: row[0]):
        first.setdefault(text or "", doc_id)
    out = {}
    for doc_id, text, _ in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text or "")) > 10 * len(text or ""),
            "D": bool(re.search("[#$%&*|]", text or "")),
            "E": first[text or ""] < doc_id,
        }
        out[doc_id] = {name for name, yes in failed.items() if yes}
    return out


def test_audit_equals_running_the_filters(spark, texts):
    docs = made_up_documents()
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 110, 3)}
    table = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(999, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): r.asDict() for r in audit_filters(texts(docs), table).collect()}
    assert len(got) == 4 * 120 * 5
    fails = failures(docs)
    for part in ("en", "de", "fr", ""):
        own, total = [i for i, _, lang in docs if (lang or "") == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                row = got[part, order, step]
                left -= gone
                total[name] += len(gone)
                assert (row["kept"], row["removed"]) == (len(left), len(gone))
                assert row["redundant"] == sum(name in fails[i] for i in own) - len(gone)
                assert row["unique_fails"] == sum(fails[i] == {name} for i in own)
                assert row["good_lost"] == sum(labels.get(i, (0, 0))[0] for i in gone)
                assert row["toxic_lost"] == sum(labels.get(i, (0, 0))[1] for i in gone)
        assert all(row["shapley"] == total[order[step - 1]] for (p, order, step), row in got.items() if p == part)


def test_empty_and_repeated_rows(spark, texts):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(texts([]), none).count() == 0
    twice = audit_filters(texts([(1, "same", "en"), (1, "same", "en"), (None, "same", "en")]), none)
    row = twice.where("filter_order = 'EABCD' and step = 1").first()
    assert (row["kept"], row["removed"]) == (2, 1)
