"""Document fingerprints that locate edits: a hash tree over sections and paragraphs.

A section ends with a blank line and a paragraph with a line break.  A paragraph's digest covers its
text, a section's the digests of its paragraphs, and the root those of the sections.  Equal roots
mean equal texts.  Where roots differ, only branches with differing digests need a look.

Below each paragraph lie the hashes and lengths of its pieces: some 32 characters each, starting anew
after every sentence.  They show how much of a changed paragraph is still the same.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cuts between characters, so that the parts joined together are the text again.
_AFTER_BLANK_LINE = r"(?<=\n\r?\n)(?![\r\n]|\z)"
_AFTER_LINE = r"(?<=\n)(?![\r\n]|\z)"
_PIECE = r"[^.!?]{1,32}[.!?]{0,31}|[.!?]{1,63}"
# A piece is one number: its hash, with its length in the lowest bits.
_LENGTH_BITS = 6


def _column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digest(parts: Column) -> Column:
    return F.md5(F.array_join(parts, " ").cast("binary"))


def tree(text: Column | str) -> Column:
    """The text's tree: root, and sections with digest and paragraphs, each with digest and pieces.

    NULL counts as the empty text, which is one section of one paragraph without pieces.  Texts are
    taken as they are, white space and case included.
    """

    def paragraph(p: Column) -> Column:
        pieces = F.regexp_extract_all(p, F.lit(_PIECE), F.lit(0))
        return F.struct(F.md5(p.cast("binary")).alias("digest"), F.transform(pieces, piece).alias("pieces"))

    def piece(text: Column) -> Column:
        return F.shiftleft(F.xxhash64(text), _LENGTH_BITS).bitwiseOR(F.char_length(text))

    def section(s: Column) -> Column:
        return F.transform(F.split(s, _AFTER_LINE), paragraph)

    def with_digest(paragraphs: Column) -> Column:
        return F.struct(_digest(paragraphs["digest"]).alias("digest"), paragraphs.alias("paragraphs"))

    def with_root(sections: Column) -> Column:
        return F.struct(_digest(sections["digest"]).alias("root"), sections.alias("sections"))

    parts = F.split(F.coalesce(_column(text), F.lit("")), _AFTER_BLANK_LINE)
    sections = F.transform(F.transform(parts, section), with_digest)
    # As the argument of a function, the sections are made only once for both of their uses.
    return F.get(F.transform(F.array(sections), with_root), F.lit(0))


def changes(tree: Column | str, other: Column | str) -> Column:
    """Where ``tree`` holds a paragraph that ``other`` lacks: (section, paragraph), counted from 1.

    Sections that the other text holds unchanged, at whatever place, are passed over whole.
    """
    tree, other = _column(tree), _column(other)
    sections = other["sections"]["digest"]
    paragraphs = F.flatten(other["sections"]["paragraphs"])["digest"]

    def in_section(section: Column, i: Column) -> Column:
        def place(p: Column, j: Column) -> Column:
            at = F.struct((i + 1).alias("section"), (j + 1).alias("paragraph"))
            return F.when(~F.array_contains(paragraphs, p["digest"]), at)

        return F.when(
            ~F.array_contains(sections, section["digest"]),
            F.filter(F.transform(section["paragraphs"], place), lambda at: at.isNotNull()),
        )

    return F.flatten(F.filter(F.transform(tree["sections"], in_section), lambda found: found.isNotNull()))


def _length(piece: Column) -> Column:
    return piece.bitwiseAND(F.lit((1 << _LENGTH_BITS) - 1))


def _total(pieces: Column) -> Column:
    return F.aggregate(pieces, F.lit(0).cast("long"), lambda total, p: total + _length(p))


def _common(one: Column, two: Column) -> Column:
    """Characters in the pieces that two lists share, each counted as often as both hold it."""
    # The lowest bit tells the lists apart, so that sorting puts equal pieces of the first one first.
    marked = F.concat(
        F.transform(one, lambda p: F.shiftleft(p, 1)), F.transform(two, lambda p: F.shiftleft(p, 1).bitwiseOR(F.lit(1)))
    )
    none = F.lit(0).cast("long")
    start = F.struct(none.alias("piece"), none.alias("spare"), none.alias("common"))

    def count(seen: Column, p: Column) -> Column:
        piece, first = F.shiftright(p, 1), p.bitwiseAND(F.lit(1)) == 0
        spare = F.when(piece == seen["piece"], seen["spare"]).otherwise(none)
        return F.struct(
            piece.alias("piece"),
            F.when(first, spare + 1).otherwise(F.greatest(spare - 1, none)).alias("spare"),
            (seen["common"] + F.when(~first & (spare > 0), _length(piece)).otherwise(none)).alias("common"),
        )

    return F.aggregate(F.sort_array(marked), start, count, lambda seen: seen["common"])


def likeness(tree: Column | str, other: Column | str) -> Column:
    """How much of two texts is the same: the characters in equal pieces, as a share of the longer text.

    From 0 to 1; equal texts give 1.  Pieces count as often as both texts hold them, wherever they
    stand.
    """
    tree, other = _column(tree), _column(other)
    one, two = (F.flatten(F.flatten(t["sections"]["paragraphs"])["pieces"]) for t in (tree, other))
    longer = F.greatest(_total(one), _total(two), F.lit(1))
    return F.when(tree["root"] == other["root"], F.lit(1.0)).otherwise(_common(one, two) / longer)
