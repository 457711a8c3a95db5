"""Find credentials in texts, scanning every distinct text once per version of the rules.

Texts are addressed by their SHA-256.  A ledger keeps the findings of every
text that was scanned, so later runs scan only texts they have not seen, or
all of them again once the rules change.  Everything is built from column
expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.cluster import cut
from paymart.sources.warehouse import Warehouse


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("forge_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
#: Results gathered at a time, and characters of a text cut off at a time.
RUN = 128
BLOCK = 4_096
#: Goes up with every change of ``RULES``.
RULES_VERSION = 1

_SPAN = "array<struct<start: int, rule: int, kind: string, end: int>>"
LEDGER = f"blob string, rules int, spans {_SPAN}"
#: Where a warehouse keeps the stored ledger.
SCANNED = "scanned_texts"


def find_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The matches of all rules in ``text``, by start and then by the rules' order.

    Each rule takes its leftmost matches that do not overlap.  Starts and
    ends count characters from 0, ends exclusive; spans of different rules
    may overlap.
    """
    return F.array_sort(F.concat(*[_rule_spans(text, i, rule) for i, rule in enumerate(rules)]))


def _rule_spans(text: Column, number: int, rule: Rule) -> Column:
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    kept = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    between = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(hits))
    matches = F.arrays_zip(between.alias("gap"), hits.alias("hit"), kept.alias("kept"))

    def add(at: Column, match: Column, _: Column) -> tuple[Column, Column]:
        start = at + F.length(match["gap"])
        end = start + F.length(match["hit"])
        return end, F.struct(start.alias("start"), F.lit(number).alias("rule"), F.lit(rule.kind).alias("kind"), end.alias("end"), (F.length(match["kept"]) >= rule.least).alias("kept"))

    spans = F.filter(_running(matches, add, f"{_SPAN[:-2]}, kept: boolean>>"), lambda s: s["kept"])
    spans = F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rule", "kind", "end")]))
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(_SPAN))


def _running(items: Column, step: Callable[[Column, Column, Column], tuple[Column, Column]], kind: str, given: Column | None = None) -> Column:
    """The results of ``step``, which takes a running position, an item and ``given`` and returns the next position and a result.

    Appending to an array copies it, so results are gathered in short arrays
    and those in a long one.
    """

    def outer(done: Column, number: Column) -> Column:
        def inner(run: Column, item: Column) -> Column:
            at, result = step(run["at"], item, done["given"])
            return F.struct(at.alias("at"), F.concat(run["out"], F.array(result)).alias("out"))

        some = F.slice(done["items"], number * RUN + 1, F.lit(RUN))
        run = F.aggregate(some, F.struct(done["at"].alias("at"), F.array().cast(kind).alias("out")), inner)
        return F.struct(run["at"].alias("at"), F.concat(done["out"], F.array(run["out"])).alias("out"), done["items"].alias("items"), done["given"].alias("given"))

    # What the steps read travels in the running value: named inside them, it would be computed in each.
    given = F.lit(0) if given is None else given
    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("out"), items.alias("items"), given.alias("given"))
    return F.flatten(F.aggregate(F.sequence(F.lit(0), F.floor(F.size(items) / RUN).cast("int")), first, outer)["out"])


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The ledger entries (blob, rules, spans) that ``docs`` (text) need and ``ledger`` lacks.

    There is one entry per distinct text, also for texts without findings; a
    null text counts as empty.  Append the result to the stored ledger.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    blobs = docs.select(text.alias("text")).groupBy(F.sha2("text", 256).alias("blob")).agg(F.first("text").alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules") == RULES_VERSION).select("blob"), "blob", "left_anti")
    return blobs.select("blob", F.lit(RULES_VERSION).alias("rules"), find_spans(F.col("text")).alias("spans"))


def stored_ledger(store: Warehouse) -> DataFrame | None:
    """All entries that runs have stored in ``store``; None before the first."""
    if not store.has_folder(SCANNED):
        return None
    return store.spark.read.schema(LEDGER).option("recursiveFileLookup", True).parquet(f"{store.root}/{SCANNED}")


def findings(docs: DataFrame, store: Warehouse | None = None) -> DataFrame:
    """Every row of ``docs``, with all columns and the spans found in its text.

    With a ``store``, texts in its ledger are not scanned again, and new
    entries are added to it.  Each entry holds for its text alone, so those of
    a run that stopped count too, and runs side by side only do some work
    twice.  A column of ``docs`` named ``spans`` is replaced.
    """
    if store is None:
        entries = cut(scan_unseen(docs))
    else:
        scan_unseen(docs, stored_ledger(store)).write.parquet(store.new_folder(SCANNED))
        entries = stored_ledger(store).where(F.col("rules") == RULES_VERSION)
    found = entries.where(F.size("spans") > 0).dropDuplicates(["blob"]).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
    blob = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)
    return (
        docs.drop("spans")
        .withColumn("_blob", blob)
        .join(found, "_blob", "left")
        .withColumn("spans", F.coalesce("_spans", F.array().cast(_SPAN)))
        .drop("_blob", "_spans")
    )


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def without_secrets(docs: DataFrame, mark: str = "[secret]", store: Warehouse | None = None) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mark``; no row is dropped.

    ``store`` may hold a ledger of texts scanned before, see :func:`findings`.
    """
    text = F.col("text")

    # Every look for a place counts characters from the start, so long texts are cut into blocks first.
    block = F.greatest(F.lit(BLOCK), F.ceil(F.length(text) / 256)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / block).cast("int")), lambda i: text.substr(i * block + 1, block))

    def uncovered(at: Column, span: Column, given: Column) -> tuple[Column, Column]:
        first, last = (F.floor(x / given["size"]).cast("int") for x in (at, span["start"]))
        near = F.array_join(F.slice(given["blocks"], first + 1, F.greatest(F.lit(0), last - first + 1)), "")
        # An overlapping finding adds nothing but its end.
        before = F.when(span["start"] >= at, near.substr(at - first * given["size"] + 1, span["start"] - at))
        return F.greatest(at, span["end"]), before

    end = F.array_max(F.transform("spans", lambda s: s["end"]))
    pieces = F.concat(F.array_compact(_running(F.col("spans"), uncovered, "array<string>", F.struct(block.alias("size"), blocks.alias("blocks")))), F.array(text.substr(end + 1, F.length(text))))
    # Whole rows travel as one column, so no column of theirs can clash with the findings.
    found = findings(docs.select(F.struct("*").alias("row"), "text"), store)
    clean = F.when(F.size("spans") > 0, F.array_join(pieces, mark)).otherwise(text)
    return found.select(*[clean.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
