import random
import re

from tidewater.llm.license_scan import NOTICES, find_notices


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_matches_containment_in_whole_texts(spark):
    # Made-up texts around notices, some of them changed or cut short.
    rng = random.Random(4)
    rows = []
    for n in range(400):
        words = [rng.choice(["under", "the", "licensed", "work", "version", "é", "of"]) for _ in range(rng.randint(0, 120))]
        for notice in rng.sample(list(NOTICES.values()), rng.choice([0, 1, 2])):
            part = notice.upper().split() if rng.random() < 0.3 else notice.split()
            part = part[:-3] if rng.random() < 0.2 else part
            at = rng.randint(0, len(words))
            words[at:at] = part
        rows.append((n, " ".join(words), "x"))
    rows += [(400, None, None), (400, "", None), (401, "Released under the MIT License.\n" * 3000, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, license string")
    found = {(r.doc_id, r.license) for r in find_notices(documents, spark.createDataFrame(
        list(NOTICES.items()), "license string, text string")).collect()}
    expected = {(n, name) for n, text, _ in rows for name, notice in NOTICES.items()
                if len(shingles(text) & shingles(notice)) >= 0.8 * len(shingles(notice))}
    assert found <= expected and len(found) >= 0.99 * len(expected) > 100


def test_no_documents_or_notices(spark):
    documents = spark.createDataFrame([(None, NOTICES["MIT"])], "doc_id bigint, text string")
    notices = spark.createDataFrame([("MIT", NOTICES["MIT"]), ("none", None)], "license string, text string")
    assert find_notices(documents, notices).collect()[0][:2] == (None, "MIT")
    assert find_notices(documents.limit(0), notices).count() == 0
    assert find_notices(documents, notices.limit(0)).count() == 0
