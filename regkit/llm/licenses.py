"""Scan texts for licence notices with a suffix automaton over words.

One automaton holds every run of words of all templates.  A text streams through it once; the
matching statistics say how long a run of template words ends at each word.  Long runs that
follow each other in text and template are chained into covered spans, so an edited notice still
counts by the share of the template that it keeps.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from regkit.llm.license_texts import NOTICES, OLDER_NOTICES, PHRASES
from regkit.llm.rows import map_texts

# Words are runs of letters, digits and anything beyond ASCII; the rest separates them.
_WORD_BYTES = bytes(i if i >= 128 or chr(i).isalnum() else 32 for i in range(256))


def split_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().translate(_WORD_BYTES).split()


@dataclass(slots=True)
class _State:
    length: int = 0  # of the longest run of words that leads here
    link: int = -1  # state of its longest end that also ends elsewhere
    step: dict[int, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)  # template: where the run first ends in it
    phrases: list[int] = field(default_factory=list)  # phrases that end wherever this state is reached


class LicenseScanner:
    """Finds phrases and notices; ``min_run`` words make a run long, ``min_cover`` of a notice names it.

    ``notices`` are pairs of a label and a text.  Words that several notices share count for the
    one that covers most of the text there.
    """

    def __init__(
        self,
        phrases: dict[str, str] = PHRASES,
        notices: Iterable[tuple[str, str]] = (*NOTICES.items(), *OLDER_NOTICES.items()),
        min_run: int = 5,
        min_cover: float = 0.5,
        max_gap: int = 25,
    ):
        notices = list(notices)
        self.min_run, self.min_cover, self.max_gap = min_run, min_cover, max_gap
        self.phrases = [split_words(phrase) for phrase in phrases]
        self.phrase_labels = list(phrases.values())
        self.notices = [split_words(notice) for _, notice in notices]
        self.notice_labels = [label for label, _ in notices]
        words = sorted({word for template in [*self.phrases, *self.notices] for word in template})
        self.numbers = {word: i for i, word in enumerate(words, start=1)}
        self.known = {word: 1 for word in words}
        self.states = [_State()]
        for i, template in enumerate([*self.notices, *self.phrases]):
            last = 0
            for at, word in enumerate(template):
                last = self._extend(last, self.numbers[word])
                if i < len(self.notices):
                    self.states[last].ends.setdefault(i, at)
        self._spread()

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the run at state ``last``, which may be there already from another template."""
        states = self.states
        known = states[last].step.get(word)
        if known is not None:
            return known if states[known].length == states[last].length + 1 else self._clone(last, word, known)
        new = len(states)
        states.append(_State(states[last].length + 1))
        at = last
        while at >= 0 and word not in states[at].step:
            states[at].step[word] = new
            at = states[at].link
        if at < 0:
            states[new].link = 0
        else:
            target = states[at].step[word]
            fits = states[target].length == states[at].length + 1
            states[new].link = target if fits else self._clone(at, word, target)
        return new

    def _clone(self, at: int, word: int, target: int) -> int:
        """Part the shorter runs at ``target`` off into a state of their own."""
        states = self.states
        new = len(states)
        states.append(_State(states[at].length + 1, states[target].link, dict(states[target].step)))
        states[target].link = new
        while at >= 0 and states[at].step.get(word) == target:
            states[at].step[word] = new
            at = states[at].link
        return new

    def _spread(self) -> None:
        """Pass places in templates on to shorter runs, and whole phrases on to longer ones."""
        by_length = sorted(range(1, len(self.states)), key=lambda s: self.states[s].length)
        for s in reversed(by_length):
            for template, at in self.states[s].ends.items():
                ends = self.states[self.states[s].link].ends
                ends[template] = min(at, ends.get(template, at))
        for i, phrase in enumerate(self.phrases):
            state = 0
            for word in phrase:
                state = self.states[state].step[self.numbers[word]]
            self.states[state].phrases.append(i)
        for s in by_length:
            inherited = self.states[self.states[s].link].phrases
            self.states[s].phrases = [*self.states[s].phrases, *inherited]

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of the longest run of template words ending at each known word."""
        # Only stretches of two or more known words can hold a phrase or a long run.
        known = bytes(map(self.known.get, words, bytes(len(words))))
        states, numbers = self.states, self.numbers
        for stretch in re.finditer(rb"\x01{2,}", known):
            state = length = 0
            for at in range(*stretch.span()):
                word = numbers[words[at]]
                while state and word not in states[state].step:
                    state = states[state].link
                    length = states[state].length
                if word in states[state].step:
                    state = states[state].step[word]
                    length += 1
                yield at, length, state

    def scan(self, text: str) -> dict:
        """Number of words, (start word, phrase) places, labels of phrases and of notices, and a score.

        The score is 1 if a phrase stands in the text, else the largest covered share of a notice.
        """
        words = split_words(text)
        places, runs, previous = [], [], None
        for match in self.matches(words):
            at, length, state = match
            places += [(at - size + 1, i) for i in self.states[state].phrases if (size := len(self.phrases[i])) <= length]
            if previous and previous[1] >= self.min_run and (length <= previous[1] or at != previous[0] + 1):
                runs.append(previous)
            previous = match
        if previous and previous[1] >= self.min_run:
            runs.append(previous)
        chains = self._chains(runs)
        return {
            "n_words": len(words),
            "places": sorted(places),
            "phrase_labels": sorted({self.phrase_labels[i] for _, i in places}),
            "notice_labels": self._name(chains),
            "score": 1.0 if places else max((share for _, share, _, _ in chains), default=0.0),
        }

    def _chains(self, runs: list[tuple[int, int, int]]) -> list[tuple[int, float, int, list[range]]]:
        """Runs that follow each other in text and notice: words covered, their share of the notice, the notice, and places."""
        done: list[tuple[int, int, list[range]]] = []
        chains: dict[int, tuple[int, int, int, list[range]]] = {}  # notice: end in the text, end in the notice, words covered, places
        for end, length, state in runs:
            for notice, to in self.states[state].ends.items():
                text_end, notice_end, covered, places = chains.get(notice, (-1, -1, 0, []))
                if covered and (end - length - text_end > self.max_gap or to <= notice_end):
                    done.append((covered, notice, places))
                    notice_end, covered, places = -1, 0, []
                new = min(length, to - notice_end)
                chains[notice] = (end, to, covered + new, [*places, range(end - new + 1, end + 1)])
        done += [(covered, notice, places) for notice, (_, _, covered, places) in chains.items()]
        return [(covered, covered / len(self.notices[notice]), notice, places) for covered, notice, places in done]

    def _name(self, chains: list[tuple[int, float, int, list[range]]]) -> list[str]:
        """Labels of the chains that cover enough of their notice without the words of better ones."""
        labels, taken = set(), set()
        for covered, share, notice, places in sorted(chains, key=lambda chain: chain[:2], reverse=True):
            if share < self.min_cover:
                continue
            words = {at for place in places for at in place}
            if covered - len(words & taken) >= self.min_cover * len(self.notices[notice]):
                labels.add(self.notice_labels[notice])
                taken |= words
        return sorted(labels)


def add_licenses(df: DataFrame, scanner: LicenseScanner | None = None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the licences named or quoted in a text to every row.

    ``n_words``, ``n_places`` (where a phrase stands), ``first_word`` and ``last_word`` (smallest
    and largest start of one, counted from 0, or null), ``phrase_labels`` and ``labels`` (arrays;
    the latter with quoted notices) and ``score`` (0 to 1).  A null text counts as empty.
    """
    scanner = scanner or LicenseScanner()

    def work(texts):
        for text in texts:
            found = scanner.scan(text or "")
            places = found["places"]
            yield (
                found["n_words"], len(places), places[0][0] if places else None, places[-1][0] if places else None,
                found["phrase_labels"], sorted({*found["phrase_labels"], *found["notice_labels"]}), found["score"],
            )

    schema = (
        "n_words bigint, n_places bigint, first_word bigint, last_word bigint, "
        "phrase_labels array<string>, labels array<string>, score double"
    )
    return map_texts(df, lambda: work, schema, text_col, keep)
