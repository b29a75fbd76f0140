"""A weighted finite-state grammar for detecting hostile clauses.

A clause is represented as a sequence of word classes. Five small transducers each rewrite and
weight that sequence, and compose into one transition table with a single lookup per word. Weights
multiply through the cascade, and each output symbol in `HITS` adds its weight to the clause.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

# Input symbols that the lexicon assigns to words and punctuation.
WORD, PAUSE, QUOTE = "word", "pause", "quote"
INSULT = "insult"
INTENSIFIER = "intensifier"
HARM = "harm"
INTENT = "intent"
TARGET = "target"
SPEAKER = "speaker"
NEGATOR = "negator"
REPORTER = "reporter"
# Intermediate symbols passed between transducers.
ABUSE, THREAT = "abuse", "threat"
# Hit types emitted by the cascade.
HITS = PLAIN, AIMED, THREATENING, NEGATED, REPORTED = (
    "plain",
    "aimed",
    "threatening",
    "negated",
    "reported",
)

_ALPHABET = (
    *(
        WORD,
        PAUSE,
        QUOTE,
        INSULT,
        INTENSIFIER,
        HARM,
        INTENT,
        TARGET,
        SPEAKER,
        NEGATOR,
        REPORTER,
    ),
    *(ABUSE, THREAT, *HITS),
)

# An arc is a (next state, output symbol, weight) tuple.
Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer, with `arcs` indexed by state id and input symbol."""

    arcs: list[dict[str, Arc]]

    @classmethod
    def tabulate(
        cls, transition: Callable[[Hashable, str], Arc], start: Hashable
    ) -> "Transducer":
        """Build the transition table for all states reachable from `start` via `transition`."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({})
            for symbol in _ALPHABET:
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1][symbol] = state_ids[next_state], output, weight
        return cls(arcs)

    def compose(self, second: "Transducer") -> "Transducer":
        """Return a transducer equivalent to feeding this one's output into `second`."""

        def transition(states: tuple[int, int], symbol: str) -> Arc:
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = second.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.tabulate(transition, (0, 0))

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight


def build_transducers() -> list[Transducer]:
    """Build the insult, threat, target, negation and reported-speech transducers, in that order."""
    return [
        Transducer.tabulate(_insult_transition, False),
        Transducer.tabulate(_threat_transition, 0),
        Transducer.tabulate(_target_transition, (0, 0)),
        Transducer.tabulate(_negation_transition, 0),
        Transducer.tabulate(_reported_speech_transition, (0, False, False)),
    ]


def build_grammar() -> Transducer:
    """Compose the transducers from `build_transducers` into one."""
    return reduce(Transducer.compose, build_transducers())


def _remaining_scope(remaining: int, symbol: str, trigger: str, scope_size: int) -> int:
    """Return the number of plain words left in the scope of `trigger`. A pause ends the scope."""
    if symbol == trigger:
        return scope_size
    return 0 if symbol == PAUSE else max(remaining - (symbol == WORD), 0)


def _insult_transition(primed: bool, symbol: str) -> Arc:
    """Tag insults as abuse, with a higher weight right after an intensifier or another insult."""
    if symbol == INSULT:
        return True, ABUSE, 1.5 if primed else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def _threat_transition(intent: int, symbol: str) -> Arc:
    """Tag a harm verb as a threat only after an intent word: "will kill", not "kill the job"."""
    if symbol == HARM:
        return intent, THREAT if intent else WORD, 1.0
    return _remaining_scope(intent, symbol, INTENT, 3), symbol, 1.0


def _target_transition(state: tuple[int, int], symbol: str) -> Arc:
    """Upweight targeted abuse, and count a threat only if a target precedes or follows it."""
    target_scope, threat_scope = state
    if symbol == ABUSE:
        return (state, AIMED, 3.0) if target_scope else (state, PLAIN, 1.0)
    if symbol == SPEAKER:
        return (0, 0), symbol, 1.0
    if (symbol == THREAT and target_scope) or (symbol == TARGET and threat_scope):
        return (4, 0), THREATENING, 5.0
    return (
        (
            _remaining_scope(target_scope, symbol, TARGET, 4),
            _remaining_scope(threat_scope, symbol, THREAT, 3),
        ),
        symbol,
        1.0,
    )


def _negation_transition(negated: int, symbol: str) -> Arc:
    """Downweight hits within the scope of a negator."""
    if negated and symbol in HITS:
        return negated, NEGATED, 0.1
    return _remaining_scope(negated, symbol, NEGATOR, 3), symbol, 1.0


def _reported_speech_transition(state: tuple[int, bool, bool], symbol: str) -> Arc:
    """Downweight hits in quotes or after a reporting verb, except a first-person one ("I told")."""
    speaker_scope, reported, quoted = state
    if (reported or quoted) and symbol in HITS:
        return state, REPORTED, 0.15
    reported = not speaker_scope if symbol == REPORTER else reported
    speaker_scope = (
        0
        if symbol in (TARGET, REPORTER)
        else _remaining_scope(speaker_scope, symbol, SPEAKER, 2)
    )
    return (speaker_scope, reported, quoted != (symbol == QUOTE)), symbol, 1.0
