"""A bounded memory of what a tokenizer makes of each word."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class WordCache:
    """Results by word, in two generations.

    When the young generation is full it becomes the old one, and words still
    in use move back as they are met. So frequent words stay, memory has a
    fixed bound, and rare ones are worked out again.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], words: int = 250_000):
        self._encode, self._words = encode, words
        self._young: dict = {}
        self._old: dict = {}

    def results(self, words: Iterable[str]) -> dict:
        """A dictionary that holds the result of every given word."""
        if len(self._young) > self._words:
            self._old, self._young = self._young, {}
        young, old = self._young, self._old
        missing = set(words).difference(young)
        if missing:
            new = []
            for word in missing:
                known = old.get(word)
                if known is None:
                    new.append(word)
                else:
                    young[word] = known
            if new:
                young.update(zip(new, self._encode(new)))
        return young
