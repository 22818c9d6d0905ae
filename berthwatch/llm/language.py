"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language gets a raw-content
zstandard dictionary made of excerpts from labelled documents; a text is encoded with every
dictionary, and the language of the smallest result is chosen.  The margin to the runner-up says
how sure that is, and narrow margins are rejected.

The whole text counts: it is compressed in pieces, each against the fresh dictionary, so that a
long text cannot become its own dictionary.
"""

from __future__ import annotations

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from berthwatch.llm.tables import arrow_pass

LEVEL = 6
PIECE_BYTES = 1500
UNDETERMINED = "und"
# Lower-case ASCII letters and all bytes of other characters stay; the rest parts words.
LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def letters_only(text: str) -> bytes:
    return b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS).split())


def learn(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    excerpts: int = 128,
    excerpt_chars: int = 500,
) -> dict[str, bytes]:
    """A dictionary per language from at most ``excerpts`` excerpts of ``excerpt_chars`` characters.

    The bound keeps the model at some 64 KB a language whatever the corpus holds.  Rows are dealt
    into ``excerpts`` buckets by a hash of their text, and each bucket gives its row with the
    smallest hash, so the choice is random but the same in every run.  Rows without a label or text
    are left out.
    """
    mixed = F.xxhash64(F.col(text_col))
    ranked = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), mixed.alias("mixed")
    )
    bucket = F.pmod(F.col("mixed"), F.lit(excerpts)).alias("bucket")
    chosen = ranked.groupBy("lang", bucket).agg(F.min("mixed").alias("mixed")).select("lang", "mixed")
    start = F.pmod(F.col("mixed"), F.greatest(F.length("text") - excerpt_chars, F.lit(1))) + 1
    found = (
        ranked.join(F.broadcast(chosen), ["lang", "mixed"])
        .select("lang", "mixed", F.substring("text", start, F.lit(excerpt_chars)).alias("excerpt"))
        .groupBy("lang", "mixed")
        .agg(F.min("excerpt").alias("excerpt"))
        .orderBy("lang", "mixed")
        .collect()
    )
    parts: dict[str, list[bytes]] = {}
    for row in found:
        parts.setdefault(row["lang"], []).append(letters_only(row["excerpt"]))
    return {lang: b" ".join(p) for lang, p in parts.items()}


class Classifier:
    """Compressed sizes of a text under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.compressors = {}
        for lang, content in sorted(dictionaries.items()):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False
            )
        self.frame = len(zstandard.ZstdCompressor(write_content_size=False).compress(b""))

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = letters_only(text)
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = sorted(
            (sum(len(c.compress(p)) - self.frame + 1 for p in pieces), lang)
            for lang, c in self.compressors.items()
        )
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], 1.0 - sizes[0][0] / max(sizes[1][0], 1)


def identify(
    docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", min_margin: float = 0.01
) -> DataFrame:
    """``docs`` with a struct column ``language``: lang, margin (0 to 1) and accepted.

    ``margin`` is the share by which the best dictionary beats the second best.  A text that is
    NULL or has no letter is ``und``, margin 0; ties go to the language first in order.
    ``accepted`` is false for ``und`` and where the margin is under ``min_margin``.  The column
    replaces one of the same name; all others stay as they are.
    """
    model = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches):
        classifier = Classifier(model.value)
        for b in batches:
            found = [classifier.predict(t) for t in b.column(1).to_pylist()]
            yield {
                "row": b.column(0),
                "language": [
                    {"lang": g, "margin": m, "accepted": g != UNDETERMINED and m >= min_margin}
                    for g, m in found
                ],
            }

    others = [c for c in docs.columns if c != "language"]
    packed = docs.select(F.struct(*others).alias("row"), F.col(text_col).cast("string").alias("text"))
    language = StructType(
        [
            StructField("lang", StringType()),
            StructField("margin", DoubleType()),
            StructField("accepted", BooleanType()),
        ]
    )
    schema = StructType([packed.schema["row"], StructField("language", language)])
    return arrow_pass(packed, run, schema).select("row.*", "language")


def held_out(id_col: str | Column, parts: int, part: int) -> Column:
    """True for the ids whose crc32, taken over their text, falls in ``part`` of ``parts``."""
    text = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % parts == part
