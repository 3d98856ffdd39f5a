"""Spelling variants against a comparison of all words with each other, on small made-up texts."""

import random
import re
from collections import Counter

from ledgerflow.llm.spelling_variants import group_spellings, near_pairs


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_pairs_equal_brute_force():
    rng = random.Random(1)
    for letters, longest in (("ab", 5), ("abc", 7), ("abcdefgé", 4)):
        for size in (1, 2, 40, 90):
            words = sorted({"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(size)})
            wanted = {(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit(words[i], words[j])}
            found = list(near_pairs(words))
            assert len(found) == len(set(found)) and set(found) == wanted


def test_groups_equal_brute_force(texts):
    rng = random.Random(4)
    stems = ["".join(rng.choices("abé", k=8)) for _ in range(12)]
    rows = []
    for i in range(60):
        words = rng.choices(stems, weights=[3**k for k in range(12)], k=40)
        spoiled = [w[:k] + rng.choice("abc") * rng.randint(0, 2) + w[k + 1 :] for w in words if (k := rng.randrange(8)) < 3]
        rows.append((i, " 1".join(words + spoiled).title() + "É", "en"))
    rows += [(90, None, None), (91, "", None), (92, "a" * 5000 + " short", "en"), rows[0]]
    counts = Counter(w for _, text, _ in rows for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    wanted = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        wanted[w] = (n, len(near), best if best and counts[best] >= 10 * n else None)
    got = group_spellings(texts(rows)).collect()
    assert {r["word"]: (r["n"], r["n_near"], r["form"]) for r in got} == wanted and len(got) == len(wanted)
    chained = 0
    for r in got:
        end = r["word"]
        while wanted[end][2]:
            end = wanted[end][2]
        chained += end not in (r["word"], r["form"])
        assert (r["root"], r["form_n"]) == (end, counts[r["form"]] if r["form"] else None)
    assert chained
    assert group_spellings(texts([])).count() == 0
