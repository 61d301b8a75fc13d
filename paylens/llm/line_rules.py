"""Line-first cleaning of web text.

Every line of a text is judged by itself: does it read like prose, or is it
navigation, a table, symbols, shouting, a stuck word or boilerplate?  Failing
lines are removed.  A document that loses too much of its text is rejected."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from paylens.llm.words import utf8

MAX_LOST = 0.4
MIN_WORDS = 50
MAX_REPEATED = 0.5

SYMBOLS = re.compile(rb"[#*$%&|<>]")
ENDS_SENTENCE = re.compile(r"[.!?…:;。！？]['\"”’»)\]]*$".encode())
SEPARATOR = re.compile(r"(^|\s)(\||>|»|›|•|·|/|::)(?=\s|$)".encode())
BOILERPLATE = re.compile(
    rb"licen[sc]ed? under|all rights reserved|\bcopyright\b|terms of (use|service)|privacy policy|"
    rb"\bcookies?\b|javascript|lorem ipsum|sign (in|up)\b|\blog ?in\b|subscribe|click here|read more|share (this|on)",
    re.I,
)
LONG_LINE_WORDS = 12


def failed_rule(line: bytes, words: list[bytes]) -> str | None:
    """The first rule that a line with these words breaks, if any.

    symbols: over a twentieth of the characters are marks that prose rarely
    uses; shouting: over a third of at least five words end in "!!" or the like;
    stuck: over a third of at least five words equal the word before;
    navigation: separators stand between every few words; boilerplate: a short
    line has a stock phrase; punctuation: a long line ends without an end of
    sentence and has none within."""
    if len(SYMBOLS.findall(line)) * 20 > len(line):
        return "symbols"
    if len(words) >= 5:
        if 3 * sum(word.endswith((b"!!", b"??")) for word in words) > len(words):
            return "shouting"
        if 3 * sum(a == b for a, b in zip(words, words[1:])) > len(words):
            return "stuck"
    if 6 * len(SEPARATOR.findall(line)) > len(words):
        return "navigation"
    if len(words) <= 2 * LONG_LINE_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    if len(words) >= LONG_LINE_WORDS and not ENDS_SENTENCE.search(line.rstrip()) and b". " not in line:
        return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found more than once."""
    runs = list(zip(words, words[1:], words[2:]))
    found = Counter(runs)
    if len(found) == len(runs):
        return 0
    covered = bytearray(len(words))
    for at, run in enumerate(runs):
        if found[run] > 1:
            covered[at : at + 3] = b"\1\1\1"
    return sum(covered)


def clean_text(text: bytes) -> tuple[bytes, dict[str, int]]:
    """The text without its failing lines, and figures about it."""
    kept, lost, duplicates, seen = [], 0, 0, set()
    for line in text.split(b"\n"):
        words = line.split()
        if words:
            duplicates += line in seen
            seen.add(line)
            if failed_rule(line, words):
                lost += len(words)
                continue
        kept.append(line)
    words = text.split()
    return b"\n".join(kept), {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": len(SYMBOLS.findall(text)),
        "n_dup_lines": duplicates,
        "n_repeat_words": repeated_words(words),
        "n_lost_words": lost,
    }


def clean_lines(
    documents: DataFrame, max_lost: float = MAX_LOST, min_words: int = MIN_WORDS, max_repeated: float = MAX_REPEATED
) -> DataFrame:
    """Per document: doc_id, clean_text, word and line figures, base_failed and
    kept.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` of them in repeated runs.  ``kept``: not so, and the
    failing lines held at most ``max_lost`` of the words.  A null text counts
    as an empty one."""
    figures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [clean_text(text) for text in utf8(batch.column("text"))]
            columns = {name: [of[name] for _, of in results] for name in figures}
            failed = [
                of["n_words"] < min_words or of["n_repeat_words"] > max_repeated * of["n_words"] for _, of in results
            ]
            kept = [not bad and of["n_lost_words"] <= max_lost * of["n_words"] for bad, (_, of) in zip(failed, results)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([text for text, _ in results], pa.binary()).cast(pa.string()),
                    *(pa.array(columns[name], pa.int64()) for name in figures),
                    pa.array(failed, pa.bool_()),
                    pa.array(kept, pa.bool_()),
                ],
                ["doc_id", "clean_text", *figures, "base_failed", "kept"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, clean_text string, {', '.join(f'{n} long' for n in figures)}, base_failed boolean, kept boolean"
    return documents.select("doc_id", "text").mapInArrow(judge, schema)
