"""Language identification by compression.

For each language a dictionary of sample text is kept. A text is compressed
with each of them; the language whose dictionary makes it smallest is the
answer. Long texts are compressed in pieces, so that the dictionary counts
over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
# ASCII characters other than letters, as spaces.
_BLANK = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def _letters(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_BLANK).split())


def learn(labelled: DataFrame, per_language: int = 200, sample_chars: int = 1500, dictionary_bytes: int = 32_000) -> dict[str, bytes]:
    """A dictionary for each language from ``labelled`` (lang, text).

    Takes the first ``sample_chars`` of each text and every such sample once,
    in the order of their hashes, until ``dictionary_bytes`` are full: by
    default about 21 long texts of a language, or up to ``per_language`` short
    ones. So what reaches the driver is bounded by the number of languages.
    Null languages and texts are left out.
    """
    samples = labelled.where("lang is not null and text is not null and text != ''").select("lang", F.substring("text", 1, sample_chars).alias("text"))
    samples = samples.withColumn("order", F.xxhash64("text"))
    by_hash = Window.partitionBy("lang").orderBy("order")
    chosen = samples.select("lang", "order").distinct().withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= per_language)
    sample = samples.join(F.broadcast(chosen), ["lang", "order"]).groupBy("lang", "rank").agg(F.min("text").alias("text"))
    texts: dict[str, list[bytes]] = {}
    for lang, text in sample.orderBy("lang", "rank").select("lang", "text").toPandas().itertuples(index=False):
        texts.setdefault(lang, []).append(_letters(text))
    return {lang: b" ".join(found)[:dictionary_bytes] for lang, found in sorted(texts.items())}


def identify(text: Column, dictionaries: dict[str, bytes], piece_bytes: int = 8192, level: int = 6, least_share: float = 0.6) -> Column:
    """The language of ``text`` as a struct of lang, score and sure.

    ``score`` is the winner's share when each language weighs half as much for
    every four bytes more that it needs; ``sure`` is whether that reaches
    ``least_share``: where it is false the margin is narrow and a caller
    should reject the answer. A text that is null or has no letter is ``und``,
    score 0; so is every text if no language was learned. Ties go to the first
    language in alphabetical order.
    """
    langs = list(dictionaries)

    @F.arrow_udf("lang string, score double, sure boolean")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coders = []
        for lang in langs:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            coders.append(zstandard.ZstdCompressor(level=level, dict_data=content, write_checksum=False, write_content_size=False, write_dict_id=False))
        for texts in batches:
            found, scores = [], []
            for text in texts.to_pylist():
                if not langs or not text or not any(map(str.isalpha, text)):
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                letters = _letters(text)
                pieces = [letters[i : i + piece_bytes] for i in range(0, len(letters), piece_bytes)]
                sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in coders])
                best = int(sizes.argmin())
                found.append(langs[best])
                scores.append(float(1 / np.exp2((sizes[best] - sizes) / 4).sum()))
            columns = [pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array([s >= least_share for s in scores], pa.bool_())]
            yield pa.StructArray.from_arrays(columns, ["lang", "score", "sure"])

    return language(text)
