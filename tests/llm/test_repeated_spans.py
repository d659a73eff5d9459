import random
import re
from itertools import accumulate, pairwise

import pytest

from tallyhouse.llm.jobs import read_table, sentence_span_dedup
from tallyhouse.llm.repeated_spans import SpanRule, remove_repeated_spans
from tests.llm.corpus import (
    NO_BROADCASTS,
    EDGE_CASE_ROWS,
    generate_words,
    generate_text,
    table,
    split_words,
)
from tests.support import collect_multiset, settings, to_multiset


def split_sentences(text: str) -> tuple[str, list[str]]:
    """Return the leading whitespace and the sentences, each with its trailing whitespace."""
    sentences, current = [], ""
    for word, whitespace in re.findall(r"(\S+)(\s*)", text, re.ASCII):
        current += word + whitespace
        if "\n" in whitespace or re.search(r"""[.!?]["')\]]?$""", word):
            sentences, current = [*sentences, current], ""
    return re.match(r"\s*", text, re.ASCII)[0], (
        [*sentences, current] if current else sentences
    )


def chunk_sentence(sentence: str, rule: SpanRule) -> list[str]:
    words = re.findall(r"\S+\s*", sentence, re.ASCII)
    lengths = [len(word.encode()) for word in split_words(sentence)]
    candidates = range(2, len(words) - 2) if len(words) > rule.run_on_words else []
    boundaries = [
        0,
        *(i for i in candidates if lengths[i] == min(lengths[i - 2 : i + 3])),
        len(words),
    ]
    return ["".join(words[start:end]) for start, end in pairwise(boundaries)]


def find_repeated_word_positions(words: list[str], width: int, seen: set) -> set[int]:
    """Return the word positions covered by any previously seen window of `width` words, updating `seen`."""
    repeated = set()
    for start in range(len(words) - width + 1):
        if (window := tuple(words[start : start + width])) in seen:
            repeated.update(range(start, start + width))
        seen.add(window)
    return repeated


def brute_force(rows, rule: SpanRule):
    seen_spans, seen_windows = set(), set()
    for doc_id, text in sorted(rows):
        leading_whitespace, sentences = split_sentences(text)
        sentences = [
            chunk for sentence in sentences for chunk in chunk_sentence(sentence, rule)
        ]
        sentence_words = [tuple(split_words(sentence)) for sentence in sentences]

        def is_span(start, end):
            n_words = sum(map(len, sentence_words[start:end]))
            return n_words >= rule.enough_words or (
                end - start >= rule.sentences and n_words >= rule.min_words
            )

        boundaries, word_offsets = range(len(sentences) + 1), [
            0,
            *accumulate(map(len, sentence_words)),
        ]
        removed_positions = find_repeated_word_positions(
            split_words(text), rule.passage_words, seen_windows
        )
        spans = {
            next(((i, end) for end in boundaries[i:] if is_span(i, end)), None)
            for i in boundaries
        }
        spans |= {
            next(((start, i) for start in boundaries[i::-1] if is_span(start, i)), None)
            for i in boundaries
        }
        for start, end in sorted(spans - {None}):
            if tuple(sentence_words[start:end]) in seen_spans:
                removed_positions.update(range(word_offsets[start], word_offsets[end]))
            seen_spans.add(tuple(sentence_words[start:end]))
        tokens = re.findall(r"\S+\s*", text, re.ASCII)
        deduplicated_text = leading_whitespace + "".join(
            token for i, token in enumerate(tokens) if i not in removed_positions
        )
        yield doc_id, deduplicated_text, len(text.encode()) - len(
            deduplicated_text.encode()
        )


def test_removes_later_occurrences_and_preserves_other_text(spark):
    passage = generate_text(1, 6)
    long_sentence = generate_text(2, 1, length=55)
    phrase = "Thank you. Good bye. See you."
    rows = [
        (1, f"Ä start. {passage} {phrase}\n{long_sentence}"),
        (2, f"Ö! {passage.replace(' ', '  ')}\nThe end."),
        (3, f"{generate_text(3, 3)} {phrase} {generate_text(4, 3)}"),
        (4, f"Title\n{long_sentence}"),
        (5, f"{generate_text(5, 3)}\n{generate_text(5, 3)}"),
    ]
    actual = {
        row.doc_id: row for row in remove_repeated_spans(table(spark, rows)).collect()
    }
    expected = dict(rows) | {
        2: "Ö! The end.",
        4: "Title\n",
        5: f"{generate_text(5, 3)}\n",
    }
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected
    assert actual[4].removed == [(6, 6 + len(long_sentence))]


def test_removes_embedded_passage_without_sentence_boundaries(spark):
    passage = [f"{word}#" for word in generate_words(0, 51)]
    context_words = {doc_id: generate_words(doc_id, 60) for doc_id in range(1, 61)}
    rows = [
        (doc_id, " ".join(words[:doc_id] + passage + words[doc_id:]))
        for doc_id, words in context_words.items()
    ]
    actual = dict(
        remove_repeated_spans(table(spark, rows)).select("doc_id", "text").collect()
    )
    assert actual.pop(1) == rows[0][1]
    for doc_id, text in actual.items():
        assert [
            word for word in split_words(text) if word not in passage
        ] == context_words[doc_id]
        assert text.count("#") <= len(passage) - SpanRule().min_words


@pytest.mark.parametrize("size", [51, 60, 200])
def test_removes_entire_long_passage_regardless_of_alignment(spark, size):
    rows, expected = [], {}
    for i in range(60):
        original = generate_text(i, 12, length=20 + i % 30)
        context_words = generate_words(1000 + i, 10)
        passage = split_words(original)[i % 37 :][:size]
        rows += [
            (i, original),
            (100 + i, " ".join(context_words[:5] + passage + context_words[5:])),
        ]
        expected |= {i: original, 100 + i: " ".join(context_words)}
    assert (
        dict(
            remove_repeated_spans(table(spark, rows)).select("doc_id", "text").collect()
        )
        == expected
    )


def test_keeps_short_repeat_without_a_full_sentence_span(spark):
    original = generate_text(0, 2, length=45)
    rows = [
        (1, original),
        (2, " ".join(["Before", *split_words(original)[20:70], "after."])),
    ]
    assert collect_multiset(
        remove_repeated_spans(table(spark, rows)), "doc_id", "text"
    ) == to_multiset(rows)


@pytest.mark.parametrize(
    ("passage_words", "partitions"), [(1, 3), (9, 1), (9, 16), (51, 3)]
)
def test_matches_brute_force_on_overlapping_and_periodic_passages(
    spark, passage_words, partitions
):
    rng = random.Random(1)
    rule = SpanRule(passage_words=passage_words)
    source = (
        split_words(generate_text(0, 20, length=30))
        + ["é."] * 70
        + ["tick", "tock!"] * 40
        + rng.choices("ab", k=200)
    )
    excerpts = [
        source[rng.randrange(len(source)) :][: rng.randrange(3 * passage_words)]
        for _ in range(180)
    ]
    rows = [
        (doc_id, rng.choice([" ", " \t"]).join(sum(excerpts[doc_id::60], [])))
        for doc_id in range(60)
    ]
    with settings(spark, NO_BROADCASTS):
        actual_df = remove_repeated_spans(
            table(spark, rows * 2, partitions=partitions), rule
        )
        assert collect_multiset(
            actual_df, "doc_id", "text", "removed_bytes"
        ) == to_multiset([*brute_force(rows, rule)] * 2)


@pytest.mark.parametrize("run_on_words", [3, 50])
def test_matches_brute_force_on_highly_repetitive_texts(spark, run_on_words):
    rng = random.Random(0)
    rule = SpanRule(sentences=2, min_words=4, enough_words=7, run_on_words=run_on_words)
    fragments = ["a. ", "é! ", 'c?" ', "d ", "d ", "e\n", "e  ", " ", ") "]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(400)
    ]
    with settings(spark, NO_BROADCASTS):
        actual = collect_multiset(
            remove_repeated_spans(table(spark, rows), rule),
            "doc_id",
            "text",
            "removed_bytes",
        )
    assert actual == to_multiset(brute_force(rows, rule))


def test_edge_case_rows_are_unchanged(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(30, generate_text(30, 4))] * 5,
        (None, generate_text(30, 4)),
    ]
    duplicates = [(31, generate_text(30, 4)), (31, generate_text(30, 4))]
    actual_df = remove_repeated_spans(
        table(spark, [*rows, *duplicates, (31, generate_text(31, 4))])
    )
    assert collect_multiset(actual_df, "doc_id", "text") == to_multiset(
        [*rows, (31, ""), (31, ""), (31, generate_text(31, 4))]
    )
    assert remove_repeated_spans(table(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    actual = collect_multiset(
        sentence_span_dedup(spark, sample_dir), "doc_id", "text", "removed_bytes"
    )
    assert actual == to_multiset(brute_force(rows, SpanRule()))
