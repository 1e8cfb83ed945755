"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash space.

Because the threshold is fixed, a long text keeps proportionally more hashes than a short
one, fingerprints of parts merge into that of the whole, and the share of one text that
stands in another can be told between texts of very unequal length. The fraction is the whole
space unless a caller asks for less, so that texts of a few words are told as surely as long ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Consecutive words in a shingle.
SHINGLE_WORDS = 5
#: One in so many hashes is kept. Above 1, texts with few shingles may keep none that they share.
KEEP_ONE_IN = 1
_HASHES = 1 << 32


def word_hashes(text: Column) -> Column:
    """Hashes of the text's words in order: runs without white space, in lower case."""
    return F.transform(F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def shingle_hashes(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """A hash of each run of ``size`` words; of all words if they are fewer. No words have none."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, F.lit(size))).bitwiseAND(F.lit(_HASHES - 1)))
    return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<bigint>"))


def threshold(hashes: Column, one_in: int = KEEP_ONE_IN) -> Column:
    """The fingerprint of a set of hashes: those below the threshold, in order; the smallest if none is."""
    if one_in == 1:
        return F.sort_array(F.array_distinct(hashes))
    low = F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h < _HASHES // one_in)))
    return F.when((F.size(low) > 0) | (F.size(hashes) == 0), low).otherwise(F.array(F.array_min(hashes)))


def merged(a: Column, b: Column, one_in: int = KEEP_ONE_IN) -> Column:
    """The fingerprint of two texts' shingles together, from their fingerprints."""
    return threshold(F.concat(a, b), one_in)


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the smaller text's shingles that stand in the other (0 to 1).

    Two empty fingerprints are alike (1); an empty one is unlike any other (0).
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(F.greatest(F.size(a), F.size(b)) == 0, 1.0).when(smaller == 0, 0.0).otherwise(F.size(F.array_intersect(a, b)) / smaller)


def as_text(hashes: Column) -> Column:
    """A fingerprint as text: its hashes in order, eight hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 8, "0")), ""))


def with_next_row(docs: DataFrame, columns: dict[str, str], key: str = "doc_id", tie: str = "text", parts: int | None = None) -> DataFrame:
    """``docs`` with values of the next row by ``key``: ``columns`` maps new names to columns.

    The row after the last is the first. Rows are dealt into ranges of the key, each of which
    starts at a key of the table. The rows that start a range also go, as copies, to the end of
    the range before it: so every row finds its next one in its own range, and no range is the
    whole table. A null key stands before all others; rows of equal keys are in order of ``tie``.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.min(key), F.percentile_approx(key, [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()
    starts = sorted({cuts[0], *cuts[1]}) if cuts[0] is not None else [0]
    count, places = len(starts), F.array(*map(F.lit, starts))
    # Binary search for the last start that is not above the key: one step for each bit of its place.
    steps = F.array(*(F.lit(1 << b) for b in range(count.bit_length() - 1, -1, -1)))

    def step(at: Column, jump: Column) -> Column:
        return F.when((at + jump < count) & (F.get(places, at + jump) <= F.col(key)), at + jump).otherwise(at)

    ranged = docs.withColumn("_range", F.aggregate(steps, F.lit(0), step))
    starting = F.coalesce(F.col(key) == F.get(places, F.col("_range")), F.lit(True))
    before = F.pmod(F.col("_range") - 1, F.lit(count))
    own, copy = (F.struct(F.lit(c).alias("copy"), r.alias("range")) for c, r in ((False, F.col("_range")), (True, before)))
    dealt = ranged.withColumn("_at", F.explode(F.when(starting, F.array(own, copy)).otherwise(F.array(own))))
    order = Window.partitionBy("_at.range").orderBy("_at.copy", key, tie)
    return dealt.withColumns({name: F.lead(column).over(order) for name, column in columns.items()}).where("NOT _at.copy").drop("_range", "_at")


def fingerprinted(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with ``name``: the kept hashes of ``text``."""
    # Each step is a column of its own, for a lambda would compute what it refers to again and again.
    words = docs.withColumn("_words", word_hashes(F.col(text)))
    return words.withColumn("_shingles", shingle_hashes(F.col("_words"))).withColumn(name, threshold(F.col("_shingles"))).drop("_words", "_shingles")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of each document and of its text with the latter half taken from the next document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Fingerprints take more room than their texts, so the next row's is made again instead of moved.
    paired = fingerprinted(fingerprinted(with_next_row(docs, {"next_text": "text"}), "text", "kept"), "next_text", "next_kept")
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = paired.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.concat(F.col("text").substr(F.lit(1), F.char_length("text") - half), F.col("next_text").substr(F.lit(1), half)).alias("edited"),
        "kept",
        "next_kept",
    )
    return fingerprinted(edited, "edited", "edited_kept").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("kept")).alias("fingerprint"),
        as_text(F.col("edited_kept")).alias("edited_fingerprint"),
        containment(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        containment(F.col("kept"), F.col("next_kept")).alias("near_next"),
    )
