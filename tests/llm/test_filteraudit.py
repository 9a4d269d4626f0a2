"""Filter interactions against running the filters one after the other. All texts are made up for the tests."""

import random
import re
from itertools import permutations

from caretrail.llm.filteraudit import filter_interactions

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def plain_failures(doc, docs):
    text = doc["text"] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier = doc["id"] is not None and any(
        other["id"] is not None and other["id"] < doc["id"] and (other["text"] or "") == text for other in docs)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier}


def plain_counts(docs, labels):
    failures = [plain_failures(doc, docs) for doc in docs]
    good, toxic = ({i for i, *values in labels if values[k] == 1} for k in (0, 1))
    rows, credit = {}, {}
    for part in {doc["lang"] or "" for doc in docs}:
        own = [(doc["id"], fails) for doc, fails in zip(docs, failures) if (doc["lang"] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, fails in left if fails[name]]
                before = len([1 for _, fails in own if fails[name]]) - len(gone)
                left = [(i, fails) for i, fails in left if not fails[name]]
                alone = sum(fails[name] and sum(fails.values()) == 1 for _, fails in own)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), before, alone, sum(i in good for i in gone), sum(i in toxic for i in gone))
                credit[part, name] = credit.get((part, name), 0) + len(gone)
    return {key: values + (credit[key[0], key[1][key[2] - 1]],) for key, values in rows.items()}


def test_every_order_removes_what_the_filters_remove_one_by_one(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "short", "é" * 10]
    for _ in range(60):
        size = rng.choice((20, 500))
        words = [f"w{rng.randrange(size)}" for _ in range(rng.choice((50, 199, 200, 260)))]
        texts.append(" ".join(w.upper() if rng.random() < rng.choice((0, 0.2)) else w for w in words) + rng.choice(("", "", " #1")))
    docs = [{"id": i, "text": rng.choice(texts), "lang": rng.choice(["en", "de", None, ""]), "quality": "kept"} for i in range(150)]
    docs += docs[:5] + [{**docs[9], "id": None}]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)] + [(0, 1, 1)]
    frame = spark.createDataFrame([tuple(d.values()) for d in docs], "doc_id long, text string, lang string, quality string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_interactions(frame, known)
    assert {(r[0], r[1], r[2]): tuple(r)[3:] for r in found.collect()} == plain_counts(docs, labels)
    assert found.columns == ["part", "filter_order", "step", *COUNTS, "shapley"]
    assert filter_interactions(frame.limit(0), known).count() == 0
    assert filter_interactions(frame, known.limit(0)).where("good_lost > 0 or toxic_lost > 0").count() == 0
