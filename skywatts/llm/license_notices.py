"""Short license notices in texts, also with small spelling errors.

A notice with at most e errors holds at least one of e + 1 pieces of its phrase
unchanged.  One pass of an automaton finds all pieces of all phrases; around
each of them, the regex library's bounded-error matching decides and reports the span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from skywatts.llm.words import ALPHANUMERIC

#: (label, phrase in lower case); an error is allowed for each full twelve characters, three at most.
NOTICES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
    ("gpl", "gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("mpl-2", "mozilla public license version 2"),
    ("cc-by", "creative commons attribution"),
    ("reserved", "all rights reserved"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-nd", "creative commons attribution noderivatives"),
    ("cc-by-sa", "creative commons attribution sharealike"),
]
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if ALPHANUMERIC[c] else 32 for c in range(256))


class _Notice(NamedTuple):
    label: str
    phrase: str
    errors: int
    near: regex.Pattern


def _automaton(notices: list[tuple[str, str]]) -> ahocorasick.Automaton:
    """All pieces of the phrases, each with its notices and its place in the phrase."""
    seeds: dict[str, list[tuple[_Notice, int]]] = {}
    for label, phrase in notices:
        errors = min(3, len(phrase) // 12)
        # Digits never replace a letter or digit: another version is another license.
        near = regex.compile(rf"(?<![^ ])(?be)(?:{regex.escape(phrase, literal_spaces=True)}){{e<={errors}:[a-z ]}}(?![^ ])")
        cuts = [len(phrase) * k // (errors + 1) for k in range(errors + 2)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            seeds.setdefault(phrase[a:b], []).append((_Notice(label, phrase, errors, near), a))
    automaton = ahocorasick.Automaton()
    for seed, uses in seeds.items():
        automaton.add_word(seed, (len(seed), uses))
    automaton.make_automaton()
    return automaton


def _search(text: str, automaton: ahocorasick.Automaton) -> list[dict]:
    """Notices in a text of lower-case words between single spaces, which also stand at both ends."""
    found: dict[tuple[str, int], tuple[int, int, str]] = {}
    for last, (size, uses) in automaton.iter(text):
        for notice, offset in uses:
            start = last - size + 1 - offset
            stop = start + len(notice.phrase)
            if start > 0 and text[start - 1] == " " and text.startswith(notice.phrase + " ", start):
                found[notice.label, start] = 0, stop, notice.phrase
            elif notice.errors:
                low = max(0, start - notice.errors - 1)
                if match := notice.near.search(text, low, stop + notice.errors + 1):
                    errors = sum(match.fuzzy_counts)
                    # Errors at the edges can add spaces.
                    a = match.start() + len(match[0]) - len(match[0].lstrip())
                    found[notice.label, a] = min(found.get((notice.label, a), (9, 0, "")), (errors, match.start() + len(match[0].rstrip()), notice.phrase))
    # A longer notice that begins in the same place replaces its own beginning.
    begun: dict[int, list[str]] = {}
    for (_, start), (*_, phrase) in found.items():
        begun.setdefault(start, []).append(phrase)
    found = {k: v for k, v in found.items() if not any(phrase.startswith(v[2] + " ") for phrase in begun[k[1]])}
    words, at, result = 0, 1, []
    for (label, start), (errors, stop, phrase) in sorted(found.items(), key=lambda x: (x[0][1], x[0][0])):
        words += text.count(" ", at, start)
        at = start
        result.append({"label": label, "phrase": phrase, "errors": errors, "word": words, "end_word": words + text.count(" ", start, stop) + 1})
    return result


_RESULT = pa.struct([
    ("n_words", pa.int64()),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.string()), ("errors", pa.int32()), ("word", pa.int64()), ("end_word", pa.int64())]))),
])


def license_notices(notices: list[tuple[str, str]] = NOTICES) -> Callable[[Column | str], Column]:
    """Column function: text to ``n_words`` and the ``notices`` in it.

    Words are runs of digits, letters and characters beyond ASCII, A-Z in lower case.
    Each notice has its ``label`` and ``phrase``, the number of ``errors`` (0: its words stand
    there consecutively), and its first ``word`` and ``end_word``, counted from 0.  All places are
    reported.  Null and empty texts have no words and no notices.
    """

    @F.arrow_udf("struct<n_words:long,notices:array<struct<label:string,phrase:string,errors:int,word:long,end_word:long>>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton(notices)
        for texts in batches:
            rows = []
            for text in texts:
                words = text.as_buffer().to_pybytes().translate(_LOWER).split() if text.is_valid else []
                rows.append({"n_words": len(words), "notices": _search(f" {b' '.join(words).decode()} ", automaton) if words else []})
            yield pa.array(rows, _RESULT)

    return scan
