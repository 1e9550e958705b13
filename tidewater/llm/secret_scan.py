"""Secrets in text: known credential forms, and strings too random to be words.

Three patterns find credentials by form: a value assigned to a name such as
``password``, an access key, and a long hexadecimal number.  Beyond them, runs
of letters, digits and a few signs are candidates if they mix letters and
digits.  A window slides over each candidate and the Shannon entropy of the
characters in it is kept up to date from their counts, which change by one
character that enters and one that leaves.  The limit depends on the kinds of
characters in the window, as random strings of fewer kinds have less entropy.
A candidate is reported from its first to its last window over the limit, and on
to the next separator on either side, unless
it overlaps a credential found by form or matches the allow-list.

Positions count code points from 0, ends are exclusive.  Null texts count as
empty.  Rows are scanned one by one, whatever other columns they have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.columns import given
from tidewater.sources.tables import table_path

# Forms of credentials: the pattern, the group that has to be long enough, and its shortest length.
FORMS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = [*FORMS, "random"]

ALPHABET = "0123456789abcdefABCDEFghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_-"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
BLOCK = 256  # matches gathered together
# Entropy that 999 of 1,000 random windows reach, by the pattern of the window; the first that fits counts.
MIN_BITS = {
    r"^[0-9a-fA-F]+$": 2.7,
    r"^(?=.*[0-9])([a-z0-9]+|[A-Z0-9]+)$": 3.2,
    r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])": 3.48,
}
WORD_BITS = 3.8  # for all other windows, which are mostly words with separators

# Strings that look random but are public by nature, or stand in for a secret.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"^sha(256|384|512)-",
    r"(?i)example|placeholder|changeme|0123456789|abcdefgh",
)


def _matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """Start and end of the pattern's matches, left to right, whose ``group`` has ``least`` characters or more.

    A text can have very many.  They are gathered in blocks, as adding to a list copies it.
    """
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    none = F.expr("cast(array() as array<struct<start: int, end: int>>)")

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + part["gap"]
        end = start + F.length(part["hit"])
        found = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.array_append(seen["found"], found))
                        .otherwise(seen["found"]).alias("found"))

    def placed(blocks: Column) -> Column:
        def size(block: Column) -> Column:
            return F.aggregate(block, F.lit(0), lambda total, p: total + p["gap"] + F.length(p["hit"]))

        def of_block(sizes: Column) -> Column:
            def found(block: Column, number: Column) -> Column:
                before = F.aggregate(F.slice(sizes, 1, number), F.lit(0), lambda total, n: total + n)
                return F.aggregate(block, F.struct(before.alias("at"), none.alias("found")), add, lambda seen: seen["found"])

            return F.flatten(F.transform(blocks, found))

        return given(F.transform(blocks, size), of_block)

    def in_blocks(hits: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(hits) - 1) / BLOCK).cast("int")),
                           lambda n: F.slice(hits, n * BLOCK + 1, BLOCK))

    hits = F.filter(parts, lambda p: p["hit"].isNotNull())
    return F.when(text.rlike(pattern), given(given(hits, in_blocks), placed)).otherwise(none)


def _random_part(candidate: Column) -> Column:
    """Start and end of the part of a candidate that its windows find random; null if there is none.

    What is carried from character to character is small, so time grows with the candidate's length only.
    """
    letters = F.split(candidate, "")
    weights = F.expr(f"transform(sequence(0, {WINDOW}), n -> if(n = 0, 0d, n * log2(n)))")
    none = F.lit(None).cast("int")

    def limit(window: Column) -> Column:
        return F.coalesce(*(F.when(window.rlike(pattern), bits) for pattern, bits in MIN_BITS.items()), F.lit(WORD_BITS))

    def slid(letters: Column, codes: Column, weight: Column) -> Column:
        def slide(s: Column, i: Column) -> Column:
            enters, leaves = codes[i], F.when(i >= WINDOW, F.get(codes, i - WINDOW)).otherwise(-1)
            left = F.when(leaves < 0, s["sum"]).otherwise(
                s["sum"] - weight[F.get(s["counts"], leaves)] + weight[F.get(s["counts"], leaves) - 1])
            before = s["counts"][enters] - (enters == leaves).cast("int")
            total = left - weight[before] + weight[before + 1]
            counts = F.transform(s["counts"], lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int"))
            bits = F.log2(F.lit(WINDOW)) - total / WINDOW
            window = F.array_join(F.slice(letters, i - WINDOW + 2, WINDOW), "")
            found = (i >= WINDOW - 1) & (bits >= min(MIN_BITS.values())) & (bits >= limit(window))
            return F.struct(counts.alias("counts"), total.alias("sum"),
                            F.when(found, F.coalesce(s["start"], i - WINDOW + 1)).otherwise(s["start"]).alias("start"),
                            F.when(found, i + 1).otherwise(s["end"]).alias("end"))

        state = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("sum"),
                         none.alias("start"), none.alias("end"))
        return F.aggregate(F.sequence(F.lit(0), F.length(candidate) - 1), state, slide, widened)

    def widened(s: Column) -> Column:
        before = F.regexp_extract(F.substring(candidate, F.lit(1), s["start"]), "[^/_-]*$", 0)
        after = F.regexp_extract(F.substring(candidate, s["end"] + 1, F.length(candidate)), "^[^/_-]*", 0)
        return F.when(s["start"].isNotNull(), F.struct((s["start"] - F.length(before)).alias("start"),
                                                       (s["end"] + F.length(after)).alias("end")))

    def coded(letters: Column) -> Column:
        codes = F.transform(letters, lambda c: F.instr(F.lit(ALPHABET), c) - 1)
        return given(codes, lambda codes: given(weights, lambda weight: slid(letters, codes, weight)))

    return given(letters, coded)


def _random_strings(text: Column, allowed: tuple[str, ...]) -> Column:
    def part(at: Column) -> Column:
        def within(candidate: Column) -> Column:
            suspect = candidate.rlike("[0-9]") & candidate.rlike("[A-Za-z]") & ~candidate.rlike("|".join(allowed))
            return F.when(suspect, _random_part(candidate))

        found = given(F.substring(text, at["start"] + 1, at["end"] - at["start"]), within)
        return given(found, lambda f: F.when(f.isNotNull(), F.struct(
            (at["start"] + f["start"]).alias("start"), (at["start"] + f["end"]).alias("end"))))

    return F.filter(F.transform(_matches(text, CANDIDATE, 0, WINDOW), part), F.isnotnull)


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """``start``, ``rank``, ``end`` and ``kind`` of every secret in a text, in order; ``rank`` orders the kinds."""
    text = F.coalesce(text, F.lit(""))

    def labelled(found: Column, kind: str) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                                     s["end"].alias("end"), F.lit(kind).alias("kind")))

    by_form = F.concat(*(labelled(_matches(text, *form), kind) for kind, form in FORMS.items()))
    def with_random(found: Column) -> Column:
        apart = F.filter(_random_strings(text, allowed), lambda r: ~F.exists(
            found, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
        return F.array_sort(F.concat(found, labelled(apart, "random")))

    return given(by_form, with_random)


def redact_secrets(documents: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with each secret, or run of overlapping secrets, replaced by ``mark``."""
    rows = documents.select(F.struct(*documents.columns).alias("document"))
    whole = F.col("document")[text]
    rows = rows.select("document", secret_spans(whole).alias("spans"))

    def cut(done: Column, s: Column) -> Column:
        between = F.substring(whole, done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(
            (s["start"] >= done["at"]), F.array_append(done["parts"], F.concat(between, F.lit(mark))))
            .otherwise(done["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    redacted = F.aggregate("spans", start, cut, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(whole, done["at"] + 1, F.length(whole))))
    redacted = F.when(F.size("spans") > 0, redacted).otherwise(whole)
    return rows.select(*(redacted.alias(c) if c == text else F.col("document")[c].alias(c) for c in documents.columns))


def secrets_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document; places read ``kind:start:end``."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    found = documents.select("doc_id", secret_spans(F.col("text")).alias("found"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in FORMS),
        F.sha2(places(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        places(F.col("found")).alias("spans"), count("random").alias("n_random"))
