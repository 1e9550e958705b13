import base64
import math
import random
import re

from pyspark.sql import functions as F

from tidewater.llm.secret_scan import redact_secrets, secret_spans

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def by_form(text):
    """Spans of the three forms, found with Python's regular expressions."""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def least_bits(window):
    if re.fullmatch("[0-9a-fA-F]+", window):
        return 2.7
    digit, lower, upper = (re.search(kind, window) for kind in ("[0-9]", "[a-z]", "[A-Z]"))
    if digit and window.isalnum() and not (lower and upper):
        return 3.2
    return 3.48 if digit and lower and upper else 3.8


def random_part(s):
    """What windows of 20 characters with enough entropy cover, counted afresh each time, up to the next separators."""
    hits = [i for i in range(len(s) - 19)
            if -sum(p * math.log2(p) for c in set(s[i:i + 20]) for p in [s[i:i + 20].count(c) / 20])
            >= least_bits(s[i:i + 20]) - 1e-12]
    if not hits:
        return None
    start, end = hits[0], hits[-1] + 20
    return start - len(re.split("[/_-]", s[:start])[-1]), end + len(re.split("[/_-]", s[end:])[0])


def scan(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    return [[tuple(s) for s in r.s] for r in rows.select("n", secret_spans(F.col("text")).alias("s")).orderBy("n").collect()]


def test_forms_match_python(spark):
    # Made-up credentials between words, some too short, some in a row.
    rng = random.Random(2)
    parts = ["password=", "Token : '", 'api_key"="', "secret", "PASSWD= ", "abc", "é𝒳 ", "\n", "AKIA", "ABCDEFGH23456789",
             "0123456789abcdef", "deadbeefdeadbeef", " ", "=", ":", "x.y", "zz!"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(300)]
    texts += ["secret: token: abcdef", "a" * 200_000, "token=abcdef " * 500]
    found = [[s for s in spans if s[3] != "random"] for spans in scan(spark, texts)]
    assert found == [by_form(t) for t in texts]


def test_random_strings(spark):
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    # Made-up keys: fully random, random in part, and hardly random.
    keys = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(30)]
    keys += ["x1" * 15 + k[:24] + "y2" * 15 for k in keys[:10]] + ["DEADBEEF01" * 3, "x1" * 20]
    keys += ["x1" * 15 + "/" + k[:24] + "-" + "y2" * 15 for k in keys[:10]]
    for key, spans in zip(keys, scan(spark, [f"see {key} here" for key in keys])):
        part = random_part(key) if re.search("[0-9]", key) else None
        assert spans == ([(4 + part[0], 3, 4 + part[1], "random")] if part else [])


def test_random_strings_of_every_kind_are_found_whole(spark):
    rng = random.Random(6)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    # Made-up keys of one case with digits, of both cases with digits, and hexadecimal in capitals.
    keys = ["".join(rng.choice(kind) for _ in range(n)) for n in (20, 24, 32) for _ in range(60)
            for kind in (lower + digits, lower.upper() + digits, lower + lower.upper() + digits, "ABCDEF" + digits)]
    keys = [key for key in keys if re.search("[0-9]", key) and re.search("[A-Za-z]", key)]
    whole = [spans == [(4, 3, 4 + len(key), "random")] for key, spans in zip(keys, scan(spark, [f"see {k} here" for k in keys]))]
    assert sum(whole) >= 0.99 * len(keys)


def test_allow_list_and_odd_texts(spark):
    texts = [None, "", "f81d4fae-7dec-11d0-a765-00a0c91e6bf6", "Rechtsschutzversicherungsgesellschaften",
             "sha256-aZ3kQ9xW7bN5mC1vR8tY2uP", "EXAMPLEaZ3kQ9xW7bN5mC1vR8tY2uP"]
    assert scan(spark, texts) == [[]] * len(texts)


def test_redaction(spark):
    # Made-up credentials; the second hides a hexadecimal number in an assigned value.
    rows = [(1, "user bob password=hunter22 ok", 5), (2, f'token = "{"0af1" * 10}" é', None), (3, None, 1), (4, "clean", 1)]
    found = redact_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, spans int"))
    assert sorted(map(tuple, found.collect())) == [
        (1, "user bob [SECRET] ok", 5), (2, '[SECRET]" é', None), (3, None, 1), (4, "clean", 1)]


def test_one_long_random_run_is_found_whole(spark):
    # made-up binary data, as an image embedded in a page would be
    run = base64.b64encode(random.Random(1).randbytes(30_000)).decode()
    docs = spark.createDataFrame([(f"<img src='data:{run}'>",)], "text string")
    spans = docs.select(secret_spans(F.col("text")).alias("spans")).first()["spans"]
    assert [(s["kind"], s["start"], s["end"]) for s in spans] == [("random", 15, 15 + len(run))]
