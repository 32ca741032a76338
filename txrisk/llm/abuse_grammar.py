"""A grammar for scoring abusive clauses, composed of five weighted finite-state transducers.

A lexicon maps the tokens of a clause to symbols. The threat and insult transducers tag their
matches as abuse. The negation transducer untags negated abuse, and the reported-speech transducer
tags quoted or reported abuse as cited. The target transducer accepts clauses that still contain
abuse and weights them by whether they target someone.

    what an idiot                1        you are not an idiot         0
    you are an idiot             2        she said "you idiot"         0.2
    i will kill you              3        this will kill the process   0
    you are trash                1        take out the trash           0.5
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from txrisk.llm.transducers import Arc, Transducer

WORD = "word"
PAUSE = "pause"
OPEN_QUOTE = "open quote"
CLOSE_QUOTE = "close quote"
INSULT = "insult"
SLIGHT = "slight"
INTENT = "intent"
HARM = "harm"
TARGET = "target"
NEGATOR = "negator"
REPORT = "report"
ABUSE = "abuse"
CITED = "cited"

# Built-in English words and punctuation, keyed by symbol. A slight is a word that can be
# insulting or harmless depending on context.
VOCABULARY = {
    INSULT: "idiot idiots moron morons imbecile cretin stupid loser losers scum scumbag bastard"
    " asshole dumbass halfwit",
    SLIGHT: "dumb ugly useless worthless pathetic disgusting fool clown pig trash garbage",
    INTENT: "will shall gonna going should must i'll we'll i'd wanna want go",
    HARM: "kill murder hurt stab shoot strangle torture lynch",
    TARGET: "you you're your yourself yourselves u he he's him she she's her they they're them",
    NEGATOR: "not never nobody hardly isn't aren't wasn't weren't don't doesn't didn't won't"
    " wouldn't ain't",
    REPORT: "said says wrote writes told called shouted claimed claims quoted according",
    PAUSE: ", but",
    OPEN_QUOTE: "“ «",
    CLOSE_QUOTE: '" ” »',
}
ALPHABET = (WORD, *VOCABULARY, ABUSE, CITED)

THREAT_WEIGHT = 3.0
INSULT_WEIGHTS = {INSULT: 1.0, SLIGHT: 0.5}
MAX_INSULT_WEIGHT = 1.5
TARGETED_WEIGHT = 2.0
CITED_WEIGHT = 0.1

# Maximum gap between the parts of a threat, and the scope of a negator, both in words.
THREAT_GAP = 2
NEGATION_SCOPE = 4

CLAUSE_END = r"[.!?;\n]+"

_TOKEN = re.compile(r"\w+(?:'\w+)?|[,\"“”«»]")
_OPENING_QUOTE = re.compile(r'(?<!\w)"(?=\w)')


def tokenize(text: str) -> list[str]:
    """Split already lowercased text into words, commas and quotation marks."""
    if '"' in text:
        text = _OPENING_QUOTE.sub("“", text)
    return _TOKEN.findall(text.replace("’", "'"))


@dataclass(frozen=True)
class Lexicon:
    """Maps words and stems to symbols. A stem matches any longer word with that prefix."""

    words: dict[str, str]
    stems: dict[str, str]

    @classmethod
    def with_entries(cls, entries: Mapping[str, str] | None = None) -> "Lexicon":
        """Build a lexicon from `VOCABULARY` plus `entries`. A trailing `*` marks a stem."""
        vocab = {
            word: symbol
            for symbol, words in VOCABULARY.items()
            for word in words.split()
        }
        vocab |= entries or {}
        stems = {
            entry[:-1]: vocab.pop(entry)
            for entry in sorted(vocab)
            if entry.endswith("*")
        }
        return cls(vocab, stems)

    def symbols_of(self, clause: str) -> list[str]:
        """Map each token to a symbol, preferring an exact match, then the longest stem."""
        symbols, stems = [], tuple(self.stems)
        for token in tokenize(clause):
            if token not in self.words and token[:-1].startswith(stems):
                symbols.append(
                    self.stems[max(filter(token[:-1].startswith, stems), key=len)]
                )
            else:
                symbols.append(self.words.get(token, WORD))
        return symbols

    def trigger_pattern(self) -> str:
        """Return a prefilter regex that matches within every clause the grammar can accept."""
        words = [
            word
            for word, symbol in self.words.items()
            if symbol in (*INSULT_WEIGHTS, HARM)
        ]
        return "|".join(
            re.escape(word).replace("'", "['’]") for word in (*words, *self.stems)
        )


def clause_grammar() -> Transducer:
    return reduce(Transducer.compose, build_cascade())


def build_cascade() -> list[Transducer]:
    return [
        Transducer.explore(ALPHABET, (INTENT, 0, False), _threat_transition),
        Transducer.explore(ALPHABET, 0.0, _insult_transition),
        Transducer.explore(ALPHABET, 0, _negation_transition),
        Transducer.explore(ALPHABET, False, _reported_speech_transition),
        Transducer.explore(ALPHABET, (False, 0.0), _target_transition, _final_weight),
    ]


def _threat_transition(state: tuple[str, int, bool], symbol: str) -> Arc:
    """Tag closely spaced intent-harm-target sequences as abuse, weighting only the first match."""
    expected, gap, has_matched = state
    if symbol == expected == TARGET:
        return Arc((INTENT, 0, True), ABUSE, 1.0 if has_matched else THREAT_WEIGHT)
    if symbol == HARM and expected != INTENT:
        return Arc((TARGET, 0, has_matched), symbol)
    if symbol == INTENT:
        return Arc((HARM, 0, has_matched), symbol)
    if expected != INTENT and gap < THREAT_GAP and symbol != PAUSE:
        return Arc((expected, gap + 1, has_matched), symbol)
    return Arc((INTENT, 0, has_matched), symbol)


def _insult_transition(so_far: float, symbol: str) -> Arc:
    """Tag insults and slights as abuse, summing weights per clause up to `MAX_INSULT_WEIGHT`."""
    if symbol not in INSULT_WEIGHTS:
        return Arc(so_far, symbol)
    total = min(so_far + INSULT_WEIGHTS[symbol], MAX_INSULT_WEIGHT)
    return Arc(total, ABUSE, total / (so_far or 1.0))


def _negation_transition(words_left: int, symbol: str) -> Arc:
    """Retag abuse within a negator's scope as a plain word. A pause ends the scope."""
    if symbol == NEGATOR:
        return Arc(NEGATION_SCOPE, symbol)
    if symbol == PAUSE or not words_left:
        return Arc(0, symbol)
    return Arc(words_left - 1, WORD if symbol == ABUSE else symbol)


def _reported_speech_transition(is_reported: bool, symbol: str) -> Arc:
    """Retag abuse inside quotation marks or after a reporting verb as cited."""
    if symbol in (REPORT, OPEN_QUOTE, CLOSE_QUOTE):
        return Arc(symbol != CLOSE_QUOTE, symbol)
    return Arc(is_reported, CITED if is_reported and symbol == ABUSE else symbol)


def _target_transition(state: tuple[bool, float], symbol: str) -> Arc:
    """Track whether the clause has a target, and the weight of its most direct abuse."""
    is_targeted, directness = state
    directness = max(directness, {ABUSE: 1.0, CITED: CITED_WEIGHT}.get(symbol, 0.0))
    return Arc((is_targeted or symbol == TARGET, directness), symbol)


def _final_weight(state: tuple[bool, float]) -> float:
    is_targeted, directness = state
    return directness * (TARGETED_WEIGHT if is_targeted else 1.0)
