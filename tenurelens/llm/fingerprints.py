"""Document fingerprints that stay alike when texts do, and a search for alike ones.

Every word is hashed together with the next one, and each hash votes on all bits of the
fingerprint: for a bit that it has, against one that it lacks, with the words' length as
its weight.  Texts that share most of their word pairs agree on most bits, and unrelated
texts on about half of them.

Two fingerprints that differ in at most r bits agree in at least one of r + 1 blocks of
bits.  So a table per block, keyed by that block, brings all such fingerprints together.

Everything is a DataFrame or SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurelens.functions.joins import checked_broadcast
from tenurelens.llm.working import stored

HASHES = 2
DIGITS = 16 * HASHES
# Two bits that lie 32 apart are counted in the halves of one number.
_BOTH = 0x0000000100000001
# Fingerprints with near ones are broadcast up to this many; more are joined by shuffle.
BROADCAST_PRINTS = 1_000_000


def fingerprints(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns in `keep` and `fingerprint`, 32 hex digits, of every row.

    Equal texts have equal fingerprints; letter case and the kind and amount of white
    space don't matter.  A null text or one without words has only zeros.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), "")
    rows = documents.select(*keep, F.monotonically_increasing_id().alias("_row"), words.alias("_words"))
    following = F.slice("_words", F.lit(2), F.greatest(F.size("_words"), F.lit(1)))
    terms = rows.select(*keep, "_row", F.explode_outer(F.arrays_zip(F.col("_words").alias("a"), following.alias("b"))).alias("_t")).select(
        *keep, "_row", F.when(F.col("_t").isNull(), 0).otherwise(F.xxhash64("_t.a", "_t.b")).alias("_h0"),
        (F.coalesce(F.length("_t.a"), F.lit(0)) + F.coalesce(F.length("_t.b"), F.lit(0))).cast("long").alias("_weight"))
    for i in range(1, HASHES):
        terms = terms.withColumn(f"_h{i}", F.xxhash64(F.lit(i), "_h0"))
    votes = terms.groupBy("_row", *keep).agg(F.sum("_weight").alias("_all"), *[
        F.sum(F.shiftrightunsigned(f"_h{i}", b).bitwiseAND(_BOTH) * F.col("_weight")).alias(f"_v{i}_{b}")
        for i in range(HASHES) for b in range(32)])

    def word(i: int, half: int) -> Column:
        """32 bits of the fingerprint as eight digits."""
        won = [F.shiftrightunsigned(f"_v{i}_{b}", 32) if half else F.col(f"_v{i}_{b}").bitwiseAND(0xFFFFFFFF) for b in range(32)]
        total = F.lit(0).cast("long")
        for b, n in enumerate(won):
            total = total + F.when(2 * n > F.col("_all"), 1 << b).otherwise(0)
        return F.lower(F.lpad(F.hex(total), 8, "0"))
    return votes.select(*keep, F.concat(*[word(i, half) for i in range(HASHES) for half in (1, 0)]).alias("fingerprint"))


def _blocks(fingerprint: Column, count: int) -> list[Column]:
    """The fingerprint's bits as `count` numbers."""
    edges = [DIGITS * i // count for i in range(count + 1)]
    return [F.conv(F.substring(fingerprint, a + 1, b - a), 16, 10).cast("long") for a, b in zip(edges, edges[1:], strict=False)]


def _difference(left: list[Column], right: list[Column]) -> Column:
    return sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(left, right, strict=True)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of bits on which two fingerprints agree beyond chance: 1 for equal ones, 0 from half the bits down."""
    bits = 4 * DIGITS
    return F.greatest(1 - 2 * _difference(_blocks(a, 4), _blocks(b, 4)) / bits, F.lit(0.0))


def near_fingerprints(prints: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of a query and another fingerprint that differ in at most `radius` bits.

    Both tables have distinct `fingerprint`s; other columns of `prints` are kept.  Returns
    query, difference and the columns of `prints`.
    """
    if not 0 <= radius < DIGITS:
        raise ValueError(f"radius must be from 0 to {DIGITS - 1}")
    count = max(4, radius + 1)

    def tables(df: DataFrame, prefix: str) -> DataFrame:
        cut = df.select("*", *[b.alias(f"{prefix}{i}") for i, b in enumerate(_blocks(F.col("fingerprint"), count))])
        keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col(f"{prefix}{i}").alias("key")) for i in range(radius + 1)])
        return cut.select("*", F.explode(keys).alias("_k")).select("*", "_k.table", "_k.key").drop("_k")
    left = tables(queries.select("fingerprint"), "_q").withColumnRenamed("fingerprint", "query")
    mine, theirs = ([F.col(f"{p}{i}") for i in range(count)] for p in ("_q", "_p"))
    difference = _difference(mine, theirs)
    # A pair that agrees in several blocks counts in the first of them only.
    earlier = F.lit(False)
    for i in range(radius):
        earlier = earlier | ((F.col("table") > i) & (mine[i] == theirs[i]))
    return left.join(tables(prints, "_p"), ["table", "key"]).where((difference <= radius) & (F.col("query") != F.col("fingerprint")) & ~earlier) \
        .select("query", difference.alias("difference"), *prints.columns)


def near_counts(documents: DataFrame, radius: int = 3) -> DataFrame:
    """Add `n_near` to rows with a fingerprint: how many other rows differ from theirs in at most `radius` bits.

    Rows with equal fingerprints are counted before any are compared, so copies cost nothing.
    """
    prints = stored(documents.groupBy("fingerprint").agg(F.count("*").alias("_n")))
    around = near_fingerprints(prints, prints, radius).groupBy(F.col("query").alias("fingerprint")).agg(F.sum("_n").alias("_n"))
    near = stored(prints.where("_n > 1").withColumn("_n", F.col("_n") - 1).unionByName(around)
                  .groupBy("fingerprint").agg(F.sum("_n").alias("n_near")))
    return documents.join(checked_broadcast(near, BROADCAST_PRINTS), "fingerprint", "left") \
        .withColumn("n_near", F.coalesce("n_near", F.lit(0)))
