"""Language identification by rank-order profiles of letter n-grams.

A profile lists the most frequent n-grams of one language by rank.  A text's
own n-grams are ranked the same way, and each n-gram counts how far its rank is
from its rank in the profile (an n-gram that the profile lacks counts the
profile's length).  The language with the smallest sum is the answer.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.texts import blocks

#: Ranked n-grams of a profile, and of a text.
PROFILE_SIZE = 300
#: Documents of each language that profiles are learned from, chosen by the hash of their id.
TRAINING_DOCUMENTS = 1000
CHOICE_PARTS = 64
UNKNOWN = "und"
_BLANK = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _ranked(texts: pa.Array, size: int | None):
    """For each text its n-grams of 1 to 3 letters with their counts, most frequent first, ``size`` at most.

    Letters are lower-cased; everything else separates words, and an n-gram may
    begin or end with the blank beside a word.
    """
    for points, offsets in blocks(pc.utf8_lower(texts)):
        chars = np.where(_letters()[points], points, _BLANK).astype(np.int64)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        before = np.concatenate(([_BLANK], chars[:-1]))
        kept = (chars != _BLANK) | (before != _BLANK)
        chars, owner = np.concatenate(([_BLANK], chars[kept])), np.concatenate(([0], owner[kept]))
        two = chars[:-1] << 21 | chars[1:]
        three = chars[:-2] << 42 | two[1:]
        letter, inner = chars != _BLANK, chars[1:-1] != _BLANK
        grams = np.concatenate((chars[letter], two, three[inner]))
        of = np.concatenate((owner[letter], owner[1:], owner[2:][inner]))
        order = np.argsort(of, kind="stable")
        grams, bounds = grams[order], np.searchsorted(of[order], np.arange(len(offsets)))
        for lo, hi in zip(bounds, bounds[1:]):
            found, counts = np.unique(grams[lo:hi], return_counts=True)
            top = np.argsort(-counts, kind="stable")[:size]
            yield found[top], counts[top]


def learn_profiles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   max_documents: int = TRAINING_DOCUMENTS, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ranked n-grams of each language among ``docs``; rows without a language are left out.

    At most ``max_documents`` ids of each language are used, those with the
    smallest hashes, so only that many texts are counted and only ``size`` n-grams
    a language reach the driver.  Repeated rows count each time; an empty table
    gives no profiles.
    """
    chosen = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).distinct().withColumn("hash", F.xxhash64("id"))
    # First in parts of a language, so that no task meets all ids of a frequent one.
    for part in (F.pmod("hash", F.lit(CHOICE_PARTS)), F.lit(0)):
        by_hash = Window.partitionBy("lang", "part").orderBy("hash", "id")
        chosen = chosen.withColumn("part", part).withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= max_documents)
    chosen = chosen.select(F.col("id").alias(id_col), F.col("lang").alias(lang_col))

    @F.arrow_udf("array<struct<gram:bigint,n:bigint>>")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([[{"gram": g, "n": n} for g, n in zip(grams.tolist(), counts.tolist())]
                         for grams, counts in _ranked(texts, None)], pa.list_(pa.struct([("gram", pa.int64()), ("n", pa.int64())])))

    sample = docs.select(id_col, lang_col, text_col).join(F.broadcast(chosen), [id_col, lang_col], "left_semi")
    totals = (sample.select(F.col(lang_col).alias("lang"), F.inline(counted(text_col))).groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in totals.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def language_column(text: Column | str, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Column:
    """Struct of ``lang`` and ``score`` for each text.

    ``score`` is 1 when all ranks agree with the profile and 0 when no n-gram is
    in it.  Texts that are null or hold no letter get ``und`` and 0, as do all
    texts when there is no profile.  Languages at equal distance: first by name.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for name in names for g in profiles[name]], dtype=np.int64))
    ranks = np.full((len(names), len(known) + 1), -1, dtype=np.int32)
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    @F.arrow_udf("struct<lang:string,score:double>")
    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for grams, _ in _ranked(texts, size):
            if not len(grams) or not names:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            at = np.searchsorted(known, grams)
            at[known[np.minimum(at, len(known) - 1)] != grams] = len(known)
            there = ranks[:, at]
            apart = np.where(there < 0, size, np.abs(there - np.arange(len(grams)))).sum(axis=1)
            best = int(apart.argmin())
            langs.append(names[best])
            scores.append(1.0 - float(apart[best]) / (size * len(grams)))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return nearest(text)
