"""Language identification by compression.

Each language has a dictionary of sample text.  A text is compressed with every
dictionary, and the language whose dictionary makes it smallest wins.  A text is
compressed in parts, so a long one meets the dictionaries throughout and not
only at its start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressionParameters, ZstdCompressor

from footfall.llm.textarrays import pieces

UNDETERMINED = "und"
_PLAIN_LETTER = re.compile("[A-Za-z]")


def has_letter(text: str) -> bool:
    return bool(_PLAIN_LETTER.search(text)) or any(map(str.isalpha, text))


def learn_dictionaries(labelled: DataFrame, docs_per_language: int = 400,
                       dictionary_bytes: int = 1 << 17) -> dict[str, bytes]:
    """Sample text per language from rows with ``doc_id``, ``text`` and ``lang``.

    Uses about ``docs_per_language`` documents of each language, chosen by a hash
    of their id, and of each a stretch from a place chosen likewise, with an equal
    share of ``dictionary_bytes``.  So the model stays as small however large the input.  Rows without text or language are
    ignored.
    """
    known = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = known.groupBy("lang").count()
    share = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    stretch = 4 * dictionary_bytes // docs_per_language
    place = 1 + F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - stretch + 1, F.lit(1)))
    sample = (known.join(F.broadcast(counts), "lang").where(share * F.col("count") < docs_per_language)
              .select("lang", F.substring("text", place.cast("int"), F.lit(stretch)).alias("text"))
              .orderBy("lang", F.xxhash64("text")))
    texts: dict[str, list[bytes]] = {}
    for row in sample.collect():
        texts.setdefault(row.lang, []).append(row.text.encode())
    return {lang: b"\n".join(t[:max(1, dictionary_bytes // len(found))] for t in found)
            for lang, found in texts.items()}


class LanguageModel:
    """Compressors primed with one dictionary per language."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 5, part_bytes: int = 4096) -> None:
        self._compressors, self._part = {}, part_bytes
        for lang, content in sorted(dictionaries.items()):
            settings = ZstdCompressionParameters.from_level(
                level, source_size=part_bytes, dict_size=len(content), hash_log=17, chain_log=17, min_match=3,
                write_content_size=False, write_dict_id=False)
            primed = ZstdCompressionDict(content, dict_type=DICT_TYPE_RAWCONTENT)
            primed.precompute_compress(compression_params=settings)
            self._compressors[lang] = ZstdCompressor(compression_params=settings, dict_data=primed)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The best language and how much smaller it makes the text than the second best, from 0 to 1."""
        if not text or not self._compressors or not has_letter(text):
            return UNDETERMINED, 0.0
        data = text.encode()
        parts = [data[at:at + self._part] for at in range(0, len(data), self._part)]
        sizes = sorted((sum(len(c.compress(part)) for part in parts), lang)
                       for lang, c in self._compressors.items())
        margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][1], margin


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02) -> DataFrame:
    """``doc_id``, the best language ``best``, its ``margin`` over the next, and ``lang_id``.

    ``lang_id`` is ``best`` where the margin reaches ``min_margin`` and ``und``
    where it is narrower.  Both are ``und`` with margin 0 for null texts and
    texts without a letter.  Ties go to the first language by code.  Repeated
    rows are each judged, other columns are ignored, and an empty input gives an
    empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(shared.value)
        for batch in pieces(batches):
            best, margin = zip(*map(model.predict, batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(best), pa.array(margin)],
                                             ["doc_id", "best", "margin"])

    found = docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, best string, margin double")
    return found.withColumn("lang_id", F.when(F.col("margin") >= min_margin, F.col("best"))
                            .otherwise(UNDETERMINED))
