"""Secrets in texts: assignments, access keys, hex strings and strings of high entropy.

Everything here is a column expression, so the scan runs inside the JVM.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketbars.llm.common import read_documents, texts

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
#: A run is tried from its first character only, so long words are read once.
HEX = "(?<![0-9a-f])[0-9a-f]{16,}+"
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
#: Least entropy in bits per character that marks a window, by character class.
HEX_BITS, MIXED_BITS = 3.0, 3.8
#: Identifiers and placeholders that are no secrets however random they look.
ALLOWED = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|example|placeholder|^sha(1|256|512)-|^[a-z_/-]++[0-9]*+$"
#: A path or URL: a slash first or a double slash, and nothing but segments made of words and numbers. Base64 has slashes too.
PART = "(?:(?:[A-Z]?[a-z]{2,}+(?:[A-Z][a-z]{2,}+)*+|[A-Z]{2,}+|[a-z])[0-9]*+|[0-9]++)"
PATH = f"^(?=/|.*//)(?:[/_=-]*+{PART})(?:[/_=-]++{PART})*+[/_=-]*+$"


def matches(text: Column, pattern: str, kind: str, order: int, value_group: int = 0) -> Column:
    """Spans of all leftmost non-overlapping matches, in code points, with the group's text."""
    gaps = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else whole
    rows = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["gap"])
        end = start + F.length(F.coalesce(row["whole"], F.lit("")))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), row["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(row["whole"].isNull(), state["spans"])
                        .otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    return F.when(F.size(whole) == 0, none).otherwise(
        F.aggregate(rows, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"]))


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy of any ``window`` consecutive characters.

    One character enters and one leaves per step; only their two counts change
    the sum of c*log2(c), from which the entropy follows.
    """
    growth = F.array(*[F.lit((c + 1) * log2(c + 1) - (c * log2(c) if c else 0.0)) for c in range(window)])
    start = F.struct(F.lit("").alias("held"), F.lit(0.0).alias("mass"), F.lit(0.0).alias("peak"))

    def gain(held: Column, character: Column) -> Column:
        return F.get(growth, F.length(held) - F.length(F.replace(held, character, F.lit(""))))

    def step(state: Column, entering: Column) -> Column:
        full = F.length(state["held"]) == window
        staying = F.when(full, F.substring(state["held"], 2, window)).otherwise(state["held"])
        mass = state["mass"] + gain(staying, entering) - F.when(full, gain(staying, F.substring(state["held"], 1, 1))).otherwise(0.0)
        entropy = F.when(F.length(staying) == window - 1, log2(window) - mass / window).otherwise(0.0)
        return F.struct(F.concat(staying, entering).alias("held"), mass.alias("mass"), F.greatest(state["peak"], entropy).alias("peak"))

    return F.aggregate(F.split(value, ""), start, step, lambda s: s["peak"])


def random_strings(text: Column) -> Column:
    """Spans of candidate strings with letters and digits, a window of high entropy and no allow-list match."""
    likely = F.filter(matches(text, CANDIDATE, "entropy", 3), lambda m: m["value"].rlike("[0-9]")
                      & m["value"].rlike("[A-Za-z]") & ~m["value"].rlike(ALLOWED) & ~m["value"].rlike(PATH))
    least = lambda m: F.when(m["value"].rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(MIXED_BITS)
    return F.filter(likely, lambda m: peak_entropy(m["value"]) >= least(m))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` columns ``doc_id`` and ``text`` with ``base`` and ``extra`` span arrays, each sorted by start.

    A null or empty text has no spans. The four kinds may overlap.
    """
    text = F.col("text")
    found = texts(docs).select(
        "doc_id", "text",
        F.filter(matches(text, ASSIGNMENT, "assign", 0, 2), lambda m: F.length(m["value"]) >= 12).alias("assign"),
        matches(text, ACCESS_KEY, "access", 1).alias("access"),
        matches(text, HEX, "hex", 2).alias("hex"), random_strings(text).alias("extra"))
    return found.withColumn("base", F.array_sort(F.concat("assign", "access", "hex")))


def redacted(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every stretch covered by the sorted ``spans`` replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        parts = F.concat(state["parts"], F.array(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mask)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, parts).otherwise(state["parts"]).alias("parts"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` masked; other columns, rows and null texts stay."""
    text = F.col("text")
    spans = F.array_sort(F.concat(F.filter(matches(text, ASSIGNMENT, "assign", 0, 2), lambda m: F.length(m["value"]) >= 12),
                                  matches(text, ACCESS_KEY, "access", 1), matches(text, HEX, "hex", 2), random_strings(text)))
    return docs.withColumn("_spans", spans).withColumn("text", redacted(text, F.col("_spans"))).select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans (code points, end exclusive) of the secrets in every document."""
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id", F.size("assign").cast("long").alias("n_assign"), F.size("access").cast("long").alias("n_access"),
        F.size("hex").cast("long").alias("n_hex"), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", "extra"))).alias("spans"))
