"""Mix sources to target shares of words by entropy balancing.

Of all ways to repeat or leave out documents that meet each source's target,
the balanced one stays closest to taking every document once (in relative
entropy).  Its rates are exponential in the document's length, with one
multiplier per source that Newton's method finds on the convex dual.
Everything is built from column expressions over counts of documents by
source and length, which grow far slower than the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.cluster import cut

#: A document is taken at most this many times.
MOST_COPIES = 3
#: Documents of one source and length that are rounded together.
ROUNDED = 256
#: What counts as a word.
WORD = r"[^\x20\x09-\x0D]+"
_STEPS = 40
_CLOSE = 1e-6


def cyclic_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """(source, weight) for the sources of ``docs`` by code point, null last, with repeating weights."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(w) for w in weights])
    return docs.select("source").distinct().select("source", F.get(cycle, number % len(weights)).alias("weight"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share all words by weight: adds ``target`` to (source, source_size, weight).

    No target exceeds ``MOST_COPIES`` times its source; what is cut off there
    goes to the other sources by their weights.  Sources are sorted by the
    share at which they reach that limit, so one pass of running sums finds
    the share of the others.
    """
    top = MOST_COPIES * F.col("source_size")
    order = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = F.sum("source_size").over(everything) - F.coalesce(F.sum(top).over(before), F.lit(0))
    share = shared / F.sum("weight").over(rest)
    return (
        sizes.withColumn("_full_at", top / F.col("weight"))
        .withColumn("_share", share)
        .withColumn("_share", F.min(F.when(F.col("_share") <= F.col("_full_at"), F.struct("_full_at", "_share"))).over(everything)["_share"])
        .withColumn("target", F.least(top.cast("double"), F.coalesce(F.col("weight") * F.col("_share"), top.cast("double"))))
        .drop("_full_at", "_share")
    )


def _same(left: DataFrame, right: DataFrame, *names: str) -> DataFrame:
    """Join on columns where null equals null, keeping the left ones; the right side has few rows."""
    renamed = right.withColumnsRenamed({n: f"_{n}" for n in names})
    on = [left[n].eqNullSafe(renamed[f"_{n}"]) for n in names]
    return left.join(renamed, on).drop(*[f"_{n}" for n in names])


def _balanced(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """Solve for each source's multiplier and add ``rate`` to its cells (source, size, n).

    Newton steps that leave the bracket around the solution are replaced by
    its middle.  A source whose target is its limit takes every document
    ``MOST_COPIES`` times.
    """
    length = F.col("size") / F.greatest(F.col("source_size") / F.col("source_rows"), F.lit(1e-9))
    rate = F.least(F.exp(F.least(F.col("multiplier") * length, F.lit(50.0))), F.lit(float(MOST_COPIES)))
    words = F.col("n") * F.col("size")
    state = sources.select("*", F.lit(0.0).alias("multiplier"), F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"))
    full = F.col("target") >= MOST_COPIES * F.col("source_size") * (1 - 1e-9)
    for _ in range(_STEPS):
        sums = (
            _same(cells, state, "source")
            .groupBy("source")
            .agg(F.sum(words * rate).alias("taken"), F.sum(F.when(rate < MOST_COPIES, words * length * rate)).alias("slope"))
        )
        over = F.col("taken") > F.col("target")
        low = F.when(over, F.col("low")).otherwise(F.col("multiplier"))
        high = F.when(over, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - (F.col("taken") - F.col("target")) / F.nullif(F.col("slope"), F.lit(0.0))
        done = full | (F.abs(F.col("taken") - F.col("target")) <= _CLOSE * F.col("target"))
        state = cut(
            _same(state, sums, "source")
            .withColumns({"low": low, "high": high, "_newton": newton, "_done": done})
            .withColumn("_newton", F.when((F.col("_newton") > F.col("low")) & (F.col("_newton") < F.col("high")), F.col("_newton")).otherwise((F.col("low") + F.col("high")) / 2))
            .withColumn("multiplier", F.when(F.col("_done"), F.col("multiplier")).otherwise(F.col("_newton")))
            .drop("taken", "slope", "_newton")
        )
        finished = state.where("not _done").isEmpty()
        state = state.drop("_done")
        if finished:
            break
    return _same(cells, state, "source").withColumn("rate", F.when(full, F.lit(float(MOST_COPIES))).otherwise(rate))


def _rounded(cells: DataFrame) -> DataFrame:
    """Turn rates into whole ``copies`` per cell whose words come close to the source's target.

    Running totals are rounded from the longest documents down; then the
    words still missing or too many are made up by cells of fitting length.
    """
    source = Window.partitionBy("source")
    running = source.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.col("rate") * F.col("n")).over(running)
    cells = cells.withColumn("_total", F.round(total).cast("long"))
    previous = F.coalesce(F.lag("_total").over(source.orderBy(F.desc("size"))), F.lit(0))
    cells = cells.withColumn("copies", F.greatest(F.lit(0), F.least(F.col("_total") - previous, MOST_COPIES * F.col("n"))))
    for _ in range(6):
        missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)
        spare = F.when(F.col("_missing") > 0, MOST_COPIES * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("_missing")) & (spare > 0)
        change = F.least(spare, F.floor(F.abs("_missing") / F.col("size"))) * F.signum("_missing").cast("long")
        cells = (
            cells.withColumn("_missing", missing)
            .withColumn("_size", F.max(F.when(fits, F.col("size"))).over(source))
            .withColumn("copies", F.when(F.col("size") == F.col("_size"), F.col("copies") + change).otherwise(F.col("copies")))
        )
    # What no whole document makes up: one more is taken where words are missing, and one is cut where they are too many.
    missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)
    spare = F.when(F.col("_missing") > 0, MOST_COPIES * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
    long_enough = (F.abs("_missing") >= 1) & (F.col("size") >= F.abs("_missing")) & (spare > 0)
    last = F.coalesce(F.col("size") == F.col("_size"), F.lit(False))
    cut_off = F.when(F.col("_missing") > 0, F.col("size") - F.floor("_missing")).otherwise(F.floor(-F.col("_missing")))
    return (
        cells.withColumn("_missing", missing)
        .withColumn("_size", F.min(F.when(long_enough, F.col("size"))).over(source))
        .withColumn("copies", F.col("copies") + F.when(last & (F.col("_missing") > 0), 1).otherwise(0))
        .withColumn("cut_off", F.when(last, cut_off).otherwise(0).cast("long"))
        .drop("_total", "_missing", "_size")
    )


def mix_sources(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Decide how often each document is taken so that sources reach their shares of words.

    ``docs`` needs doc_id, source and text; ``weights`` (source, weight over
    0) has one row per source, null included, and defaults to
    ``cyclic_weights``.  All sources together keep their number of words.
    Returns a row per row of ``docs``: doc_id, source, size (words that
    blanks end; 0 for null), source_size, target, copies (0 to
    ``MOST_COPIES``) and taken (copies * size, less what is cut off one document
    of a source to meet its target).  The outcome depends on the
    rows only, not on how they are dealt out.
    """
    sized = cut(docs.select("doc_id", "source", _words().alias("size")))
    cells = cut(sized.groupBy("source", "size").agg(F.count("*").alias("n")))
    sizes = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("source_rows"))
    sources = cut(source_targets(_same(sizes, cyclic_weights(sizes) if weights is None else weights, "source")))
    copies = cut(_rounded(_balanced(cells, sources)).select("source", "size", "n", "copies", "cut_off", "source_size", "target"))
    # Many documents of one source and length are split by a hash; each part rounds its own share.
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / ROUNDED))
    cell = Window.partitionBy("source", "size", "_part")
    extra = (F.col("copies") % F.col("n")) * F.count("*").over(cell) / F.col("n")
    shift = F.when(F.col("n") > ROUNDED, F.pmod(F.xxhash64("size", "_part"), F.lit(1000)) / 1000).otherwise(F.lit(0.5))
    rank = F.row_number().over(cell.orderBy(F.xxhash64("doc_id", "size"), "doc_id"))
    taken = F.floor(F.col("copies") / F.col("n")) + (rank <= F.floor(extra + shift)).cast("long")
    return (
        _same(sized, copies, "source", "size")
        .withColumn("_part", part)
        .withColumns({"copies": taken, "cut_off": F.when((rank == 1) & (F.col("_part") == 0) & (taken > 0), F.col("cut_off")).otherwise(0)})
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size") - F.col("cut_off")).alias("taken"))
    )


def _words() -> Column:
    return F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def mixed(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """``docs`` with each row repeated, or left out, as ``mix_sources`` decides.

    Where a document is taken in part, the last of its copies ends early.
    Rows that share doc_id, source and length are taken equally often.
    """
    keys = ["doc_id", "source", "size"]
    taken = mix_sources(docs, weights).where("copies > 0").groupBy(*keys).agg(F.max("copies").alias("copies"), F.max("taken").alias("taken"))
    # Whole rows travel as one column, so no column of theirs can clash with another.
    rows = _same(docs.select(F.struct("*").alias("row"), "doc_id", "source", _words().alias("size")), taken, *keys)
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    text = F.col("row.text")
    begun = F.array_join(F.slice(F.regexp_extract_all(text.cast("string"), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), left.cast("int")), "")
    columns = {c: F.col("row").getField(c) for c in docs.columns} | {"text": F.when(left < F.col("size"), begun).otherwise(text)}
    return rows.where((left > 0) | (F.col("size") == 0)).select(*[columns[c].alias(c) for c in docs.columns])
