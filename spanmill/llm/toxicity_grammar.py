"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps tokens to symbols. Five small transducers (insults, threats, negation, reported speech and targets) are
composed into one that processes the symbols in a single pass. Weights multiply along the cascade, so the same word has
double weight in "you idiot" and near-zero weight in "you are not an idiot".
"""

import re
from collections.abc import Callable, Hashable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

WORD, INSULT, HARM, INTENT, TARGET, NEGATION, REPORT, QUOTE, PAUSE, STOP, LINE_END = (
    ALPHABET
) = range(11)
ABUSE, THREAT = "insult", "threat"
_MATCHES = (ABUSE, THREAT)
_CLAUSE_ENDS = (PAUSE, STOP, LINE_END)

# Closed word classes for English, German, French and Spanish, plus punctuation.
_CLOSED_CLASSES = {
    HARM: "kill murder stab shoot strangle hurt punch beat destroy töten umbringen tuer frapper matar matarte",
    INTENT: "will shall gonna going should i'll we'll hope werde werden vais allons voy vamos",
    TARGET: "you you're your yourself yourselves dich dir euch bist tu toi vous t'es tú usted eres",
    NEGATION: "not no never nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't "
    "nicht kein keine nie pas jamais nunca",
    REPORT: "said says wrote writes called calls claimed shouted quoted told sagte schrieb nannte dit écrit dijo llamó",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", ; : but aber mais pero",
    STOP: ". ! ?",
}
CLOSED_WORDS = {
    word: symbol for symbol, words in _CLOSED_CLASSES.items() for word in words.split()
} | {"\n": LINE_END}
TOKEN_PATTERN = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?|[\"“”„«»,;:.!?\n]")
# A lexicon entry is either a whole word or a stem of one of these lengths followed by an asterisk.
STEM_LENGTHS = range(4, 11)

_SCOPE_WORDS = 3
_PILED_UP = 1.25
_NEGATED = 0.05
_REPORTED = 0.2
_TARGETED = 2.0
_AIMLESS_THREAT = 0.05

Arc = tuple[Hashable, Hashable, float]


class Transducer(NamedTuple):
    """A deterministic weighted transducer: ``step(state, symbol)`` returns the next state, output symbol and weight."""

    start: Hashable
    step: Callable[[Hashable, Hashable], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which takes this transducer's output as its input."""

        def step(states: tuple, symbol: Hashable) -> Arc:
            first_state, intermediate_symbol, first_weight = self.step(
                states[0], symbol
            )
            second_state, output, second_weight = other.step(
                states[1], intermediate_symbol
            )
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), step)

    def table(self) -> list[list[Arc]]:
        """Build the transition table of reachable states, indexed by state id (0 is the start) and input symbol."""
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        for state in states:
            arcs = [self.step(state, symbol) for symbol in ALPHABET]
            for next_state, _, _ in arcs:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            table.append(
                [
                    (state_ids[next_state], output, weight)
                    for next_state, output, weight in arcs
                ]
            )
        return table


def _insult_transition(follows_insult: bool, symbol: Hashable) -> Arc:
    if symbol == INSULT:
        return True, ABUSE, _PILED_UP if follows_insult else 1.0
    return False, symbol, 1.0


def _threat_transition(scope: int, symbol: Hashable) -> Arc:
    """Emit a threat for a harm verb that closely follows an intent word or starts a clause as an imperative."""
    if symbol == HARM and scope:
        return 0, THREAT, 1.0
    return (
        (
            _SCOPE_WORDS
            if symbol == INTENT
            else 1 if symbol in _CLAUSE_ENDS else max(scope - 1, 0)
        ),
        symbol,
        1.0,
    )


def _negation_transition(scope: int, symbol: Hashable) -> Arc:
    weight = _NEGATED if scope and symbol in _MATCHES else 1.0
    return (
        (
            _SCOPE_WORDS
            if symbol == NEGATION
            else 0 if symbol in _CLAUSE_ENDS else max(scope - 1, 0)
        ),
        symbol,
        weight,
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: Hashable) -> Arc:
    """Down-weight matches inside quotes on a single line, or between a reporting verb and the end of its sentence."""
    in_quotes, after_reporting_verb = state
    weight = _REPORTED if any(state) and symbol in _MATCHES else 1.0
    if symbol == LINE_END:
        return (False, False), symbol, weight
    return (
        (
            in_quotes != (symbol == QUOTE),
            symbol == REPORT or (after_reporting_verb and symbol != STOP),
        ),
        symbol,
        weight,
    )


def _target_transition(state: tuple[bool, bool], symbol: Hashable) -> Arc:
    """At the end of a clause, emit a weight for the whole clause based on whether it targets someone."""
    has_target, has_abuse = state
    if symbol in _CLAUSE_ENDS:
        return (
            (False, False),
            symbol,
            _TARGETED if has_target else 1.0 if has_abuse else _AIMLESS_THREAT,
        )
    return (has_target or symbol == TARGET, has_abuse or symbol == ABUSE), symbol, 1.0


_CASCADE = (
    Transducer(False, _insult_transition),
    Transducer(1, _threat_transition),
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
    Transducer((False, False), _target_transition),
)


class Clause(NamedTuple):
    """A matched clause: its span in code points, and weighted counts of its lexicon entries and threats."""

    start: int
    end: int
    counts: dict[str, float]


# Key for threats in ``Clause.counts``. It cannot collide with a real word.
THREAT_ENTRY = "<threat>"


class _SymbolCache(dict):
    """A lazily populated token-to-symbol cache."""

    _CAPACITY, _LONGEST_KEPT = 300_000, 40

    def __init__(self, entries: Mapping[str, object]):
        super().__init__()
        self._entries = entries
        self._heads = {entry[: STEM_LENGTHS[0]] for entry in entries}

    def entries_of(self, word: str) -> list[str]:
        if word[: STEM_LENGTHS[0]] not in self._heads:
            return []
        candidates = [
            word,
            *(word[:length] + "*" for length in STEM_LENGTHS if length <= len(word)),
        ]
        return [candidate for candidate in candidates if candidate in self._entries]

    def __missing__(self, token: str) -> int:
        if len(self) >= self._CAPACITY:
            self.clear()
        word = normalize_token(token)
        symbol = CLOSED_WORDS.get(word) or (INSULT if self.entries_of(word) else WORD)
        if len(token) <= self._LONGEST_KEPT:
            self[token] = symbol
        return symbol


def normalize_token(token: str) -> str:
    """Lowercase a token and normalize its apostrophes for lexicon lookup."""
    return token.lower().replace("’", "'")


class Grammar:
    """The composed transducer over a lexicon of insults."""

    def __init__(self, entries: Mapping[str, object]):
        self._symbols = _SymbolCache(entries)
        self._arcs = reduce(Transducer.then, _CASCADE).table()

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield the clauses that contain an insult or a threat, in time linear in the text length."""
        if {INSULT, HARM}.isdisjoint(
            map(self._symbols.__getitem__, TOKEN_PATTERN.findall(text))
        ):
            return
        state, start, end, counts = 0, None, 0, {}
        for token in TOKEN_PATTERN.finditer(text + "\n"):
            state, output, weight = self._arcs[state][self._symbols[token[0]]]
            if output in _CLAUSE_ENDS:
                if counts:
                    yield Clause(
                        start,
                        end,
                        {entry: count * weight for entry, count in counts.items()},
                    )
                start, counts = None, {}
                continue
            start = token.start() if start is None else start
            end = token.end()
            if output in _MATCHES:
                for entry in (
                    self._symbols.entries_of(normalize_token(token[0]))
                    if output == ABUSE
                    else [THREAT_ENTRY]
                ):
                    counts[entry] = counts.get(entry, 0.0) + weight
