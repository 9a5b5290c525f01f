"""Document fingerprints by consistent weighted sampling.

A text is a bag of words weighted by their counts. For each of the fingerprint's
places every word draws gamma-distributed numbers from its own hash, and the word
that wins with its weight is the sample. Two texts agree in a place with a
chance that equals their generalised Jaccard similarity: the sum of the smaller
weights over the sum of the larger ones.

Everything is column expressions, so the work stays in Spark's generated code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACES = 32
#: Rows of a group of neighbouring documents, and groups at most.
GROUP_ROWS, GROUPS = 2000, 10_000


def _uniform(bits: Column, first: int, width: int) -> Column:
    """Some bits of a hash as a number between 0 and 1, both excluded."""
    part = F.shiftrightunsigned(bits, first).bitwiseAND(F.lit((1 << width) - 1))
    return (part + F.lit(0.5)) / F.lit(float(1 << width))


def _draw(word: Column, log_weight: Column, place: int) -> Column:
    """The logarithm of what a word of this weight bids for a place; the least bid wins.

    Equal bids come from the same word at the same sampled weight only. The
    logarithm of a weight of 0 is NULL, and so is the bid.
    """
    one, two = F.xxhash64(word, F.lit(2 * place)), F.xxhash64(word, F.lit(2 * place + 1))
    step = -F.log(_uniform(one, 0, 21) * _uniform(one, 21, 21))
    shift = _uniform(one, 42, 22)
    level = F.floor(log_weight / step + shift)
    return F.log(-F.log(_uniform(two, 0, 32) * _uniform(two, 32, 32))) - step * (level - shift + 1)


def sampled(counts: DataFrame, keys: list[str], word: str, weights: dict[str, str]) -> DataFrame:
    """Fingerprints of bags of words: for each key, one per weight column.

    ``counts`` has a row for each key and word with its weights; a weight of 0
    means that the bag lacks the word. ``weights`` maps each weight column to
    the name of its fingerprint, an array of ``PLACES`` numbers.
    """
    logs = counts.withColumns({f"log_{name}": F.log(F.col(weight)) for weight, name in weights.items()})
    bids = [
        F.min(_draw(F.col(word), F.col(f"log_{name}"), k)).alias(f"{name}_{k}")
        for name in weights.values()
        for k in range(PLACES)
    ]
    return logs.groupBy(*keys).agg(*bids).select(
        *keys,
        *[
            F.array(*[F.xxhash64(f"{name}_{k}").bitwiseAND(F.lit(0xFFFF)) for k in range(PLACES)]).alias(name)
            for name in weights.values()
        ],
    )


def likeness(one: str, other: str) -> Column:
    """The share of places in which two fingerprints agree."""
    same = [F.when(F.col(one)[k] == F.col(other)[k], 1.0).otherwise(0.0) for k in range(PLACES)]
    return reduce(Column.__add__, same) / F.lit(float(PLACES))


def as_text(fingerprint: str) -> Column:
    """Four hexadecimal digits for each place."""
    return F.concat(*[F.lpad(F.lower(F.hex(F.col(fingerprint)[k])), 4, "0") for k in range(PLACES)])


def words(text: Column) -> Column:
    """Words between white space; a text without any has one empty word."""
    return F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " ")


def grouped_in_order(documents: DataFrame) -> DataFrame:
    """The documents in order of doc_id, then text: group, place in it, doc_id, text.

    Groups are ranges of doc_id with about equally many rows, so no task
    orders the whole corpus. A NULL doc_id comes first, a NULL text is empty.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    groups = min(GROUPS, rows.count() // GROUP_ROWS + 1)
    shares = [k / groups for k in range(1, groups)]
    limits = rows.agg(F.percentile_approx("doc_id", shares, 10 * GROUPS)).first()[0] if shares else []
    edges = F.array(*[F.lit(x) for x in sorted(set(limits or []))]).cast("array<long>")
    group = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(edges, lambda x: x <= F.col("doc_id"))))
    order = Window.partitionBy("group").orderBy("doc_id", "text")
    return rows.withColumn("group", group).withColumn("place", F.row_number().over(order))


def with_next(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add what a column holds in the next document; after the last comes the first.

    A group's last document finds it among the groups' first ones, of which
    there are as many as groups.
    """
    groups = Window.partitionBy(F.lit(0)).orderBy("group")
    heads = rows.where("place = 1").select(
        "group", F.coalesce(F.lead(column).over(groups), F.first(column).over(groups)).alias("head")
    )
    inside = F.lead(column).over(Window.partitionBy("group").orderBy("place"))
    return rows.withColumn(name, inside).join(heads, "group").withColumn(name, F.coalesce(name, "head")).drop("head")


def compare_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited version of it, and its neighbour.

    ``documents`` has doc_id and text; other columns are ignored, a NULL text
    counts as empty, and repeated rows are documents of their own. The edited
    version has its last quarter of characters replaced by the start of the
    next document, as long or all of it.

    Returns doc_id, n_chars, edited (text), edited_sha256 (of its UTF-8
    bytes), fingerprint, edited_fingerprint and next_fingerprint. Without the
    column ``edited`` the edited texts are never shuffled.
    """
    n = F.length("text")
    tail = F.floor(n / 4).cast("int")
    rows = with_next(grouped_in_order(documents), "text", "next_text").select(
        "group", "place", "doc_id", n.cast("long").alias("n_chars"), "text", "next_text",
        F.concat(F.substring("text", F.lit(1), n - tail), F.substring("next_text", F.lit(1), tail)).alias("edited"),
    )
    digest = F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")
    versions = F.array(*[F.struct(F.lit(k).alias("version"), F.col(x).alias("text")) for k, x in enumerate(["text", "edited"])])
    bags = (
        rows.select("group", "place", F.explode(versions).alias("v"))
        .select("group", "place", "v.version", words(F.col("v.text")).alias("words"))
        .select("group", "place", "version", F.explode("words").alias("word"))
        .groupBy("group", "place", F.xxhash64("word").alias("word"))
        .agg(F.count_if(F.col("version") == 0).alias("n"), F.count_if(F.col("version") == 1).alias("n_edited"))
    )
    prints = sampled(bags, ["group", "place"], "word", {"n": "fingerprint", "n_edited": "edited_fingerprint"})
    found = rows.select("group", "place", "doc_id", "n_chars", "edited", digest).join(prints, ["group", "place"])
    return with_next(found, "fingerprint", "next_fingerprint").drop("group", "place")
