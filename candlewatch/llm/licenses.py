"""Licence notices in texts, found by their rarest words.

The postings of a text tell where each word of the licence vocabulary stands.  A notice is looked up by those of its
words that the fewest texts hold.  Each place of such a word, less its position in the notice, is a place where the
notice may begin.  Places that these words agree on are kept, and there all other mandatory words must stand too.

Everything is built from DataFrame functions, and no text leaves its row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewatch.llm.storage import stored

#: What stands between words: all ASCII characters but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """The words of a licence notice in lower case, as they follow each other.

    A star stands for any word.  A word with a question mark may be missing or differ; it only adds to the score.
    ``is_name`` marks the plain names of licences, every occurrence of which is counted.
    """

    label: str
    text: str
    is_name: bool = False

    def words(self, optional: bool = False) -> list[tuple[int, str]]:
        """The mandatory or the optional words, each with its distance from the first mandatory one."""
        words = self.text.split()
        first = next(i for i, word in enumerate(words) if word != "*" and not word.endswith("?"))
        return [(i - first, word.rstrip("?")) for i, word in enumerate(words) if word != "*" and word.endswith("?") == optional]


NOTICES = (
    Notice("gpl", "licensed? under? * gnu general public license", is_name=True),
    Notice("apache", "licensed? under? * apache license", is_name=True),
    Notice("cc-by", "licensed? under? cc by", is_name=True),
    Notice("mit", "released? under? * mit license", is_name=True),
    Notice("agpl", "gnu affero general public license"),
    Notice("apache-2.0", "licensed? under? * apache license version 2 0"),
    Notice("bsd", "redistribution * use * source * binary forms * * * modification? * permitted?"),
    Notice("cc-by-nc", "licensed? under? cc by nc"),
    Notice("cc-by-nd", "licensed? under? cc by nd"),
    Notice("cc-by-sa", "licensed? under? cc by sa"),
    Notice("cc0", "cc0 1 0 universal?"),
    Notice("gpl-2", "licensed? under? * gnu general public license version 2"),
    Notice("gpl-3", "licensed? under? * gnu general public license version 3"),
    Notice("isc", "permission * use copy modify * * distribute * software? * * purpose?"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("mit", "permission * hereby granted free * charge * * person? obtaining?"),
    Notice("mpl-2.0", "mozilla public license * 2 0?"),
    Notice("unlicense", "free * unencumbered software released * * public domain"),
)


def with_postings(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """doc_id, n_words and ``found``: word and place (from 0) of each word of ``vocabulary`` in the text."""
    plain = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    words = docs.select("doc_id", F.array_remove(F.split(plain, BETWEEN_WORDS), "").alias("words"))
    posting = lambda word, place: F.when(word.isin(*vocabulary), F.struct(word.alias("word"), place.alias("place")))
    return words.select("doc_id", F.size("words").cast("long").alias("n_words"), F.array_compact(F.transform("words", posting)).alias("found"))


def possible_starts(position: int, word: str) -> Column:
    """Where a notice may begin that has ``word`` at ``position``."""
    return F.transform(F.filter("found", lambda f: f["word"] == word), lambda f: f["place"] - position)


def license_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """The licence notices in every text of ``docs`` (doc_id, text; further columns are ignored).

    Returns doc_id, n_words and ``notices``: label, is_name, starts (the words that it begins at, from 0) and share (of
    its words that stand in their places, optional ones included) of each notice found.  A text that is null or has no
    word has no notices.  Each input row gives one row, repeated ids included.
    """
    vocabulary = sorted({word for notice in notices for _, word in notice.words() + notice.words(optional=True)})
    posted = stored(with_postings(docs, vocabulary), "license-postings")
    held = posted.select(F.explode(F.array_distinct("found.word")).alias("word")).groupBy("word").count()
    texts_with = dict(held.collect())  # at most one row for each word of the vocabulary
    rarity = lambda placed: (texts_with.get(placed[1], 0), placed)

    def match(notice: Notice) -> Column:
        starts = reduce(F.array_intersect, [possible_starts(*placed) for placed in sorted(notice.words(), key=rarity)])
        return F.struct(F.lit(notice.label).alias("label"), F.lit(notice.is_name).alias("is_name"), starts.alias("starts"))

    def share(notice: Notice, starts: Column) -> Column:
        extra = [F.arrays_overlap(starts, possible_starts(*placed)).cast("int") for placed in notice.words(optional=True)]
        n = len(notice.words())
        return reduce(lambda a, b: a + b, extra, F.lit(n)) / (n + len(extra))

    rarest = sorted({min(notice.words(), key=rarity)[1] for notice in notices})
    worth_a_look = F.exists("found", lambda f: f["word"].isin(rarest))
    matches = F.array(*[match(notice) for notice in notices])
    looked_up = posted.withColumn("matches", F.when(worth_a_look, matches))
    scored = F.array(*[
        F.struct(F.lit(notice.label).alias("label"), F.lit(notice.is_name).alias("is_name"),
                 F.col("matches")[i]["starts"].alias("starts"), share(notice, F.col("matches")[i]["starts"]).alias("share"))
        for i, notice in enumerate(notices)
    ])
    found = F.when(F.col("matches").isNotNull(), F.filter(scored, lambda m: F.size(m["starts"]) > 0))
    return looked_up.select("doc_id", "n_words", F.coalesce(found, F.array()).alias("notices"))


def license_report(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """One row for each text: the licences that it names or whose notices it holds.

    n_base counts the places where a licence's plain name stands, first_word and last_word are the first and last of
    them, and base_labels lists these licences.  labels adds those of the other notices.  score is the largest share of
    a found notice's words that stand in their places, 0 without one: a name in passing scores less than a full notice.
    """
    listed = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    names = F.filter("notices", lambda n: n["is_name"])
    starts = F.flatten(names["starts"])
    return license_notices(docs, notices).select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        listed(names).alias("base_labels"), listed(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.share"), F.lit(0.0)).alias("score"),
    )
