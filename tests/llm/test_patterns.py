"""Multi-pattern search over words against a comparison of every run of words."""

import random

import pytest

from churnlens.llm.decontamination import Patterns, merge_spans, words_of


def occurrences(items, text, window):
    words, spans, found = words_of(text), [], set()
    for name, item in items:
        own = words_of(item)
        length = min(window, len(own))
        runs = {tuple(own[i:i + length]) for i in range(len(own) - length + 1)} if length else set()
        for start in range(len(words) - length + 1):
            if tuple(words[start:start + length]) in runs:
                spans.append((start, start + length))
                found.add(name)
    return len(words), merge_spans(spans), found


@pytest.mark.parametrize("window", [1, 2, 3, 13])
def test_search_finds_every_run_of_words(window):
    draw = random.Random(window)

    def text(words, most):
        return " ".join(f"w{draw.randrange(words)}" for _ in range(draw.randint(0, most)))

    for _ in range(60):
        words = draw.choice([2, 5, 40])
        # Items repeat, share ids, and may be null or empty.
        items = [(draw.choice("abc"), draw.choice([None, "", text(words, 30)])) for _ in range(6)]
        patterns = Patterns(items + items[:2], window)
        for searched in (None, text(words, 60), f"{text(words, 9)} {items[0][1]} other W1"):
            n_words, spans, found = patterns.search(searched)
            assert (n_words, merge_spans(spans), found) == occurrences(items, searched, window)
