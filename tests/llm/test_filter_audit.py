import random
import re
from itertools import permutations

import numpy as np
from rows import ODD, sentence

from tablescope.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(text: str, copy: bool) -> set[str]:
    words = WORD.findall(text)
    checks = {
        "A": len(words) < 200,
        "B": 2 * len(set(words)) < len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search("[#$%&*|]", text) is not None,
        "E": copy,
    }
    return {name for name, fails in checks.items() if fails}


def replay(docs, labels):
    """Plain version: apply every order of the filters to every document."""
    seen, judged = set(), []
    for i, text, lang in sorted(docs, key=lambda d: d[0]):
        judged.append((lang or "", failures(text or "", (text or "") in seen), *labels.get(i, (0, 0))))
        seen.add(text or "")
    rows = {}
    for part in {j[0] for j in judged}:
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [j for j in judged if j[0] == part]
            for step, name in enumerate(order, 1):
                gone = [j for j in left if name in j[1]]
                left = [j for j in left if name not in j[1]]
                fails = [j for j in judged if j[0] == part and name in j[1]]
                alone = sum(j[1] == {name} for j in fails)
                removed_by[name] += len(gone)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), len(fails) - len(gone), alone, sum(j[2] for j in gone), sum(j[3] for j in gone)
                )
        for (p, order, step), counts in rows.items():
            if p == part:
                rows[p, order, step] = (*counts[:6], removed_by[order[step - 1]])
    return rows


def test_matches_replay_of_all_orders(spark):
    rng = random.Random(8)
    texts = [*ODD, *ODD]
    for _ in range(150):
        text = sentence(rng, rng.choice([20, 230]))
        texts += [rng.choice([text, text.upper(), text + " #", text])] * rng.choice([1, 1, 3])
    docs = [(i, text, rng.choice(["a", "b", None])) for i, text in enumerate(texts)]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, len(docs), 2)}
    rng.shuffle(docs)
    cells = filter_audit.count_cells(
        spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(4),
        spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id long, quality int, toxic int"),
        filter_audit.fails_cheap_filters(filter_audit.F.coalesce("text", filter_audit.F.lit(""))),
    )
    found = {(r[0], r[1], r[2]): tuple(r[3:]) for r in filter_audit.audit_orders(cells, "ABCDE").collect()}
    assert found == replay(docs, labels)


def test_repeated_ids_and_no_documents(spark):
    rows = [(1, "x", "a"), (1, "x", "a"), (2, "x", "b"), (None, "y", "a"), (5, "y", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, None), (1, None, 1)], "doc_id long, quality int, toxic int")
    cells = filter_audit.count_cells(docs, labels, {}).where("docs > 0")
    assert sorted(map(tuple, cells.collect())) == [("a", 0, 3, 2, 2), ("a", 1, 1, 0, 0), ("b", 1, 1, 0, 0)]
    assert filter_audit.audit_orders(filter_audit.count_cells(docs.where("false"), labels, {}), "E").count() == 0


def test_walk_matches_direct_sums():
    cells = np.random.default_rng(1).integers(0, 99, (16, 3))
    direct = [cells[[m for m in range(16) if not m & active]].sum(axis=0) for active in range(16)]
    assert (filter_audit.survivors(cells) == np.array(direct)).all()
