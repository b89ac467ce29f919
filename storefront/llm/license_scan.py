"""Search whole texts for short licence notices, exact or with a few wrong letters.

A notice that may differ by k edits is cut into k + 1 seeds. Whatever the k
edits hit, at least one seed stays as it is, so looking up the seeds finds
every place that can match. Only the text around such places goes to the
``regex`` library, which finds the notice within its error bound and reports
the span and the number of edits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storefront.llm.texts import per_text, read_table


@dataclass(frozen=True)
class Notice:
    """A phrase in normal form (lower case, single spaces) and the edits it may have."""

    label: str
    phrase: str
    edits: int = 0


#: Phrases that name a licence outright. They count only where they stand word for word.
NAMES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)
#: Short notices that are also recognised with typing or scanning errors.
NOTICES = (
    Notice("mit", "released under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge to any person", 4),
    Notice("apache", "licensed under the apache license", 2),
    Notice("gpl", "licensed under the gnu general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("mpl", "subject to the terms of the mozilla public license", 3),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("cc-by-nc", "licensed under cc by nc", 1),
    Notice("cc-by", "licensed under a creative commons attribution", 3),
    Notice("unlicense", "free and unencumbered software released into the public domain", 4),
)

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
NORMAL = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def seeds(phrase: str, edits: int) -> list[tuple[int, bytes]]:
    """``phrase`` cut into ``edits`` + 1 pieces of almost equal length, with the characters before each."""
    cuts = [len(phrase) * i // (edits + 1) for i in range(edits + 2)]
    return [(start, phrase[start:end].encode()) for start, end in zip(cuts, cuts[1:])]


def places(text: bytes, piece: bytes) -> list[int]:
    """Every start of ``piece`` in ``text``, overlapping ones included."""
    found, at = [], text.find(piece)
    while at >= 0:
        found.append(at)
        at = text.find(piece, at + 1)
    return found


def word_at(text: bytes, at: int) -> int:
    """The number of the word after the space at ``at``, from 0."""
    return text.count(b" ", 0, at)


def scan_licenses(docs: DataFrame, names: tuple[Notice, ...] = NAMES, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licence notices in every row of ``docs``, from its ``text``; rows are not moved.

    A text is read as words: runs of a-z, 0-9 and non-ASCII characters after
    lower-casing A-Z. Returns ``doc_id`` and

    * ``n_words``, ``n_base``: words, and places where a name stands word for word;
    * ``first_word``, ``last_word``: smallest and largest word number at which a name starts;
    * ``base_labels``: labels of the names found; ``labels``: also those of notices
      found within their edits (both sorted and comma-joined, empty if none);
    * ``score``: the share of letters that agree in the best match, 0 without one;
    * ``spans``: the notices found, as ``label:first word:words:edits`` joined by commas.

    A null text counts as an empty one. Every row is answered, whether its
    ``doc_id`` is null or repeated; other columns are not read.
    """

    def make():
        import regex

        exact = [(n.label, f" {n.phrase} ".encode()) for n in names]
        fuzzy = [
            (n, seeds(n.phrase, n.edits), regex.compile(rf"(?b)\b(?:{regex.escape(n.phrase)}){{e<={n.edits}}}\b"))
            for n in notices
        ]

        def near(text: bytes, notice: Notice, pieces, pattern) -> list[tuple[int, int, int]]:
            """Byte start, byte end and edits of each match of a notice."""
            found, done = [], 0
            for at, start in sorted((at, start) for start, piece in pieces for at in places(text, piece)):
                if at < done:
                    continue
                # Counted in characters, as edits are: one more than they can add on each side of the seed.
                before, after = start + notice.edits + 1, len(notice.phrase) - start + notice.edits + 1
                head = text[max(done, at - 4 * before) : at].decode(errors="ignore")[-before:]
                window = head + text[at : at + 4 * after].decode(errors="ignore")[:after]
                left = at - len(head.encode())
                if match := pattern.search(window):
                    begin = left + len(window[: match.start()].encode())
                    done = begin + len(match[0].encode())
                    found.append((begin, done, sum(match.fuzzy_counts)))
            return found

        def work(texts):
            rows = []
            for text in texts:
                words = (text or b"").translate(NORMAL).split()
                text = b" " + b" ".join(words) + b" "
                base = [(at, label) for label, phrase in exact for at in places(text, phrase)]
                starts = [word_at(text, at) for at in (min(base)[0], max(base)[0])] if base else []
                spans, labels, score = [], {label for _, label in base}, float(bool(base))
                base_labels = ",".join(sorted(labels))
                for notice, pieces, pattern in fuzzy:
                    first, counted = -1, 0
                    for begin, end, edits in near(text, notice, pieces, pattern):
                        # Matches come in order, so the spaces since the one before are enough.
                        first, counted = first + text.count(b" ", counted, begin), begin
                        spans.append(f"{notice.label}:{first}:{text.count(b' ', begin, end) + 1}:{edits}")
                        labels.add(notice.label)
                        score = max(score, 1 - edits / len(notice.phrase))
                rows.append((
                    len(words), len(base), min(starts, default=None), max(starts, default=None),
                    base_labels, ",".join(sorted(labels)), score, ",".join(spans),
                ))
            return list(zip(*rows, strict=True)) if rows else [[]] * 8

        return work

    return per_text(docs, make, {
        "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
        "base_labels": "string", "labels": "string", "score": "double", "spans": "string",
    })


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """The licence notices of every document."""
    return scan_licenses(read_table(spark, source, "documents"))
