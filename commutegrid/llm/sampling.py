"""Document fingerprints by consistent weighted sampling.

A document's words are weighted by how often they occur.  For each of several samples, every word gets gamma- and
uniformly distributed numbers from its hash, and the word and rounded weight with the smallest value are the sample.
Two documents share a sample with a probability equal to their generalised Jaccard similarity: the sum of the smaller
weights of all words, divided by the sum of the larger ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .rows import SPACES

# Samples of a fingerprint, and of each of its parts.  A part is sampled at once, from hashes of its own.
SAMPLES, PART = 128, 8
HALF = float(1 << 32)
# The smallest value among n words is exponentially distributed with rate n, so it exceeds FAR / n once in 10^15 samples.
FAR = 35.0


def _halves(number: Column) -> tuple[Column, Column]:
    """Two numbers above 0 and below 1 from the halves of a hash."""
    return ((F.shiftrightunsigned(number, 32) + 0.5) / HALF, (number.bitwiseAND(F.lit((1 << 32) - 1)) + 0.5) / HALF)


def sampled(words: DataFrame, by: list[str], weights: list[str], samples: int = PART) -> DataFrame:
    """For each group: an array of ``samples`` numbers in place of each weight column.

    ``words`` has a row for each word's hash (``word``) in a group, with logarithms of its weights; null leaves a word
    out.  The logarithm of a word's value in a sample is a function of the word and its rounded weight, so it stands for
    the two.  ``reach`` bounds what matters: multiplication alone shows that most words have a larger value, and these
    take no logarithms.
    """
    steps, least = [], []
    for sample in range(samples):
        (a, b), (c, d), (shift, _) = (_halves(F.xxhash64("word", F.lit(3 * sample + part))) for part in range(3))
        near = (1 - c * d) * (a * b) <= F.col("reach")
        steps += [F.when(near, value).alias(f"_{name}_{sample}")
                  for name, value in (("step", -F.ln(a * b)), ("start", F.ln(-F.ln(c * d))), ("shift", shift))]
        step, start, shift = (F.col(f"_{name}_{sample}") for name in ("step", "start", "shift"))
        least += [F.min(start - step * (F.floor(F.col(weight) / step + shift) - shift + 1)).alias(f"_{weight}_{sample}")
                  for weight in weights]
    arrays = [F.array(*(f"_{weight}_{sample}" for sample in range(samples))).alias(weight) for weight in weights]
    return words.select(*by, *weights, *steps).groupBy(*by).agg(*least).select(*by, *arrays)


def fingerprint(samples: Column, size: int = PART) -> Column:
    """A 32-bit number for each sample."""
    return F.array(*(F.shiftright(F.xxhash64(samples[at]), 32).cast("int") for at in range(size)))


def digits(parts: Column) -> Column:
    """Eight hexadecimal digits for each number in the parts of a fingerprint."""
    low = F.lit((1 << 32) - 1)
    return F.lower(F.array_join(F.transform(F.flatten(parts), lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(low)), 8, "0")), ""))


def likeness(one: Column, other: Column, size: int = PART) -> Column:
    """The share of samples that two parts of fingerprints have in common: 0 to 1."""
    return reduce(lambda a, b: a + b, ((one[at] == other[at]).cast("int") for at in range(size))) / size


def whole_likeness(one: Column, other: Column) -> Column:
    """The share of samples that two fingerprints, as arrays of their parts, have in common."""
    parts = SAMPLES // PART
    return reduce(lambda a, b: a + b, (likeness(one[at], other[at]) for at in range(parts))) / parts


def in_ranges(docs: DataFrame, key: str, ranges: int) -> DataFrame:
    """Adds ``_range``, the place of the key among cut points: all keys of a range lie below those of the next one.

    Rows without a key are in the first range.  The cut points are searched in two steps.  The range is never null, so
    that joins by it add no filter and all of them read one shuffled copy of the texts.
    """
    whole = docs.schema[key].dataType
    cuts = sorted(set(docs.approxQuantile(key, [at / ranges for at in range(1, ranges)], 0.2 / ranges)))
    width = max(1, int(len(cuts) ** 0.5))

    def below(ends: Column) -> Column:
        return F.aggregate(ends, F.lit(0), lambda count, end: count + (end <= F.col(key)).cast("int"))

    if not cuts:
        return docs.withColumn("_range", F.lit(0))
    ends, coarse = (F.array(*(F.lit(cut).cast(whole) for cut in part)) for part in (cuts, cuts[width - 1::width]))
    passed = below(coarse) * width
    fine = passed + below(F.slice(ends, passed + 1, F.lit(width)))
    return docs.withColumn("_range", F.coalesce(fine, F.lit(0)))


def with_guests(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Adds to each range a copy of the first row of the next one (``_guest``), after the last that of the first."""
    # One row for each range.
    firsts = docs.groupBy("_range").agg(F.min(F.struct(F.col(key).isNotNull().alias("named"), key)).alias("first"))
    around = Window.orderBy(F.desc("_range"))
    everything = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.lead("_range").over(around), F.max("_range").over(everything), F.lit(0))
    firsts = firsts.select(F.col("_range").alias("_of"), F.col(f"first.{key}").alias("_first"), before.alias("_before"))
    same = (F.col("_range") == F.col("_of")) & F.col(key).eqNullSafe(F.col("_first"))
    guests = (docs.join(F.broadcast(firsts), same).groupBy(F.col("_before").alias("_range"), key)
              .agg(F.min(text).alias(text)))
    return docs.withColumn("_guest", F.lit(False)).unionByName(guests.withColumn("_guest", F.lit(True)))


def compared(docs: DataFrame, ranges: int | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each document and of its edited text, and their likeness.

    In the edited text the last quarter is replaced by as many characters from the start of the next document by key;
    the first document follows the last.  Texts are moved once, to ranges of the key; words are counted and sampled
    within a range's task.  The key is a number.  A null text is an empty one.  Rows without a key come first, rows
    with one key follow each other by their texts.  All texts without words have the same fingerprint.
    """
    # Many more ranges than tasks, so that every task gets about as many.
    ranges = ranges or 16 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(key, F.coalesce(text, F.lit("")).alias(text))
    rows = with_guests(in_ranges(rows, key, ranges), key, text)
    by_key = Window.partitionBy("_range").orderBy("_guest", key, text)
    rows = rows.select("*", F.row_number().over(by_key).alias("_row"), F.lead(text, 1, "").over(by_key).alias("_next"))
    n = F.length(text)
    quarter = F.floor(n / 4).cast("int")
    rows = rows.withColumns({"_head": F.substring(text, F.lit(1), n - quarter),
                             "_tail": F.substring("_next", F.lit(1), quarter)})
    facts = rows.select("_range", "_row", key, "_guest", n.cast("long").alias("n_chars"),
                        F.sha2(F.concat("_head", "_tail").cast("binary"), 256).alias("edited_sha256"))
    # Both texts share the words that end before the cut.
    plain = F.translate("_head", SPACES, " " * len(SPACES))
    shared = F.length("_head") - F.length(F.substring_index(plain, " ", -1))

    texts = {"_both": F.substring("_head", F.lit(1), shared), "_own": F.substring(text, shared + 1, n),
             "_edited": F.concat(F.substring("_head", shared + 1, n), "_tail")}
    rows = rows.select("_range", "_row", *(F.split(words, f"[{SPACES}]+").alias(name) for name, words in texts.items()))
    # Each of the two lists may begin and end with an empty word.
    totals = [(F.size("_both") + F.size(side) - 4).alias(f"{side}_words") for side in ("_own", "_edited")]
    parts = F.array(*(F.struct(F.col(name).alias("words"), F.lit(own).alias("own"), F.lit(edited).alias("edited"))
                      for name, own, edited in (("_both", 1, 1), ("_own", 1, 0), ("_edited", 0, 1))))
    words = (rows.select("_range", "_row", *totals, F.explode(parts).alias("part"))
             .select("_range", "_row", "_own_words", "_edited_words", "part.own", "part.edited", F.explode("part.words").alias("word"))
             .where("word <> ''").groupBy("_range", "_row", F.xxhash64("word").alias("word"))
             .agg(*(F.sum(side).alias(side) for side in ("own", "edited")), *(F.max(f"_{side}_words").alias(f"_{side}_words") for side in ("own", "edited"))))
    shares = [F.when(F.col(f"_{side}_words") > 0, F.col(side) / F.col(f"_{side}_words")).otherwise(float("inf")) for side in ("own", "edited")]
    words = words.select("_range", "_row", "word", (FAR * F.greatest(*shares)).alias("reach"),
                         *(F.ln(F.nullif(side, F.lit(0))).alias(side) for side in ("own", "edited")))
    parts = SAMPLES // PART
    words = (words.select("*", F.explode(F.array(*map(F.lit, range(parts)))).alias("_part"))
             .withColumn("word", F.xxhash64("word", "_part")))
    prints = (sampled(words, ["_range", "_row", "_part"], ["own", "edited"])
              .select("_range", "_row", F.struct("_part", *(fingerprint(F.col(side)).alias(side) for side in ("own", "edited"))).alias("part"))
              .groupBy("_range", "_row").agg(F.sort_array(F.collect_list("part")).alias("parts")))
    none = F.array_repeat(fingerprint(F.array(*[F.lit(None).cast("double")] * PART)), parts)
    found = facts.join(prints, ["_range", "_row"], "left")
    found = found.select("_range", "_row", "_guest", key, "n_chars", "edited_sha256",
                         F.coalesce("parts.own", none).alias("fingerprint"),
                         F.coalesce("parts.edited", none).alias("edited_fingerprint"))
    following = F.lead("fingerprint").over(Window.partitionBy("_range").orderBy("_row"))
    return (found.withColumn("_next", following).where(~F.col("_guest"))
            .withColumn("near_edited", whole_likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
            .withColumn("near_next", whole_likeness(F.col("fingerprint"), F.col("_next")))
            .select(key, "n_chars", "edited_sha256", digits(F.col("fingerprint")).alias("fingerprint"),
                    digits(F.col("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next"))
