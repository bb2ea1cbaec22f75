"""Labels that may be spellings of one thing, such as ``CS`` and ``Computer Science``.

Cleaning only unites spellings that a rule names.  This report suggests the
rest.  It compares distinct labels, never rows, and only labels that meet at
a key: the same joined words, a text with one character left out, the same
initials.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from academart.operators.graph import connected_components

#: Shorter texts must be equal; one character more or less would change too much of them.
TYPO_LENGTH = 5


def words(label: str) -> Column:
    """Lower-case runs of letters and digits; a capital after a small letter begins a new one."""
    parted = F.regexp_replace(label, r"(\p{Ll})(\p{Lu})", "$1 $2")
    return F.transform(F.regexp_extract_all(parted, F.lit(r"([\p{L}\p{Nd}]+)"), 1), F.lower)


def _longer_words(text: str) -> Column:
    """A pattern for the words that ``text`` may shorten: the same first characters, the others in order.

    Every character is taken where it first comes, without going back, so
    matching takes one pass.
    """
    pieces = F.transform(
        F.split(text, " "),
        lambda word: F.concat(F.regexp_replace(word, "(?<=.)(.)", "[^ $1]*+$1"), F.lit("[^ ]*+")),
    )
    return F.concat(F.lit("^"), F.array_join(pieces, " "), F.lit("$"))


def linked_labels(labels: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``id`` from (id, place, label) rows whose labels of one place may mean the same."""
    known = labels.select("id", "place", words("label").alias("words")).select(
        "id", "place", F.array_join("words", "").alias("joined"), F.array_join("words", " ").alias("text"), F.size("words").alias("n"),
        F.array_join(F.transform("words", lambda w: F.substring(w, 1, 1)), "").alias("initials"),
    )
    a, b = (known.select("place", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "joined", "text", "n", "initials")]) for side in "ab")
    equal = a.join(b, (a["place"] == b["place"]) & (F.col("joined_a") == F.col("joined_b")))

    def spelled(side: DataFrame, name: str) -> DataFrame:
        """The text and every text with one character left out; two texts one edit apart share one of these."""
        text = F.col(f"joined_{name}")
        cut = F.transform(F.sequence(F.lit(0), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i), F.substring(text, i + 2, F.length(text))))
        return side.filter(F.length(text) >= TYPO_LENGTH).withColumn("key", F.explode(F.array_distinct(cut)))

    typo = spelled(a, "a").join(spelled(b, "b"), ["place", "key"]).filter(F.levenshtein("joined_a", "joined_b") <= 1)
    initials = a.filter("n_a > 1").join(b, (a["place"] == b["place"]) & (F.col("initials_a") == F.col("joined_b")))
    same = a.filter("n_a > 1").join(b, (a["place"] == b["place"]) & (F.col("n_a") == F.col("n_b")) & (F.col("initials_a") == F.col("initials_b")))
    shorter = same.filter(F.regexp_like("text_b", _longer_words("text_a")))
    return reduce(DataFrame.union, [x.select("id_a", "id_b") for x in (equal, typo, initials, shorter)]).filter("id_a != id_b").distinct().toDF("a", "b")


def label_variants(columns: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Suggested label for each one in a group of variants, from cleaned tables by (table, column)."""
    counted = [
        df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("label")).agg(F.count("*").alias("label_rows"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "label", "label_rows")
        for (table, column), df in columns.items()
    ]
    place = F.concat_ws(".", "table_name", "column_name")
    labels = reduce(DataFrame.union, counted).withColumn("place", place).withColumn("id", F.concat_ws(":", "place", "label"))
    groups = connected_components(linked_labels(labels), "a", "b").withColumnRenamed("node", "id")
    rows = labels.join(groups, "id")
    best = rows.groupBy("component").agg(F.min(F.struct(-F.col("label_rows"), "label"))["label"].alias("suggested"))
    return rows.join(best, "component").select("table_name", "column_name", "label", "label_rows", "suggested")
