"""Weighted grammar for abusive clauses, composed of six transducers (FSTs) over word classes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import cache, reduce

from fieldwright.llm.transducers import Acceptor, Arc, Transducer, compose

WORD_CLASSES = range(13)
OTHER, INSULT, VIOLENCE, INTENT, NEGATION, REPORTING, FILLER = WORD_CLASSES[:7]
SPEAKER, ADDRESSEE, PERSON, POSSESSIVE, QUOTE, LINE_BREAK = WORD_CLASSES[7:]
# Intermediate symbols: tags for first-person verbs, and markers for the word that triggers a match.
OWN_INTENT, OWN_SPEECH = 13, 14
INSULT_MARK, THREAT_MARK = MARKS = (15, 16)
# Sentinel tokens, treated as separate words, that delimit a quotation and represent a line break.
QUOTE_SIGN, LINE_SIGN = "“", "¶"

# English words by class. Words are split on apostrophes, so "isn't" ends in "t" and "I'll" in "ll".
LEXICON = {
    INSULT: """asshole assholes bastard bastards bitch cretin cretins dimwit dumb dumbass halfwit
        idiot idiotic idiots imbecile imbeciles jackass loser losers moron moronic morons nitwit
        scum scumbag stupid vermin""".split(),
    VIOLENCE: "beat behead burn choke hurt kill murder punch shoot stab strangle torture".split(),
    INTENT: "going gonna ll must shall should wanna want will".split(),
    NEGATION: "cannot hardly neither never nobody nor not t".split(),
    REPORTING: """accused alleged called calling calls claimed claims quoted reported said saying
        says shouted told tweeted writes wrote yelled""".split(),
    FILLER: "absolute all big both complete damn each every fucking little of one total".split(),
    SPEAKER: ["i", "we"],
    ADDRESSEE: ["you"],
    PERSON: "he her him she them they yourself yourselves".split(),
    POSSESSIVE: ["his", "their", "your"],
    QUOTE: [QUOTE_SIGN],
    LINE_BREAK: [LINE_SIGN],
}

# The weight of a match is the product of these factors. An untargeted insult has weight 1.
_INTENT_WEIGHTS = {OWN_INTENT: 1.5, INTENT: 0.75, None: 0.25}
_THREAT_TARGET_WEIGHTS = {ADDRESSEE: 3.0, PERSON: 3.0, POSSESSIVE: 1.0}
_TARGETED_INSULT_WEIGHT = 3.0
_NEGATION_WEIGHT = 0.05
_REPORTED_SPEECH_WEIGHT = 0.15

# Scope, in words, of a first-person subject, a modal verb, a negation, and a person mentioned
# before or after an insult.
_SPEAKER_REACH = 2
_INTENT_REACH = 3
_NEGATION_REACH = 4
_BEFORE_REACH = 5
_AFTER_REACH = 3

_MATCHED = "matched"


@cache
def clause_grammar() -> Acceptor:
    """Build an acceptor that sums the insult and threat weights in a sequence of word classes."""
    stages = map(
        _ignore_line_breaks,
        [
            _build_speaker_fst(),
            _build_insult_fst(),
            _build_threat_fst(),
            _build_target_fst(),
            _build_negation_fst(),
        ],
    )
    return Acceptor(
        reduce(compose, [*stages, _build_reported_speech_fst()]), len(WORD_CLASSES)
    )


def _build_speaker_fst() -> Transducer:
    """Build an FST that tags first-person intent and reporting verbs.

    This distinguishes "I will" from "it will", and "I said" (not reported speech) from "she said".
    """
    first_person_tags = {INTENT: OWN_INTENT, REPORTING: OWN_SPEECH}

    def arcs(remaining: int, symbol: int) -> Iterator[Arc]:
        next_remaining = _update_remaining_scope(
            remaining, symbol == SPEAKER, _SPEAKER_REACH
        )
        is_other_subject = symbol in (ADDRESSEE, PERSON)
        yield first_person_tags.get(symbol, symbol) if remaining else symbol, 1.0, (
            0 if is_other_subject else next_remaining
        )

    return Transducer(0, arcs)


def _build_insult_fst() -> Transducer:
    """Build an FST that marks at most one insult per path."""

    def arcs(is_marked: bool, symbol: int) -> Iterator[Arc]:
        yield symbol, 1.0, is_marked
        if symbol == INSULT and not is_marked:
            yield INSULT_MARK, 1.0, True

    return Transducer(False, arcs)


def _build_threat_fst() -> Transducer:
    """Build an FST that marks one violent verb if no insult is marked, rejecting unmarked paths."""

    def arcs(state: tuple | str, symbol: int) -> Iterator[Arc]:
        if state == _MATCHED:
            if symbol != INSULT_MARK:
                yield symbol, 1.0, _MATCHED
        elif symbol == INSULT_MARK:
            yield symbol, 1.0, _MATCHED
        elif symbol in _INTENT_WEIGHTS:
            yield symbol, 1.0, (symbol, _INTENT_REACH)
        else:
            intent, remaining = state
            yield symbol, 1.0, (intent, remaining - 1) if remaining > 1 else (None, 0)
            if symbol == VIOLENCE:
                yield THREAT_MARK, _INTENT_WEIGHTS[intent], _MATCHED

    return Transducer((None, 0), arcs, lambda state: float(state == _MATCHED))


def _build_target_fst() -> Transducer:
    """Build an FST that weights a match by its target.

    An insult targets any person mentioned nearby. A threat requires a person as its verb's object.
    """

    def arcs(state: tuple, symbol: int) -> Iterator[Arc]:
        marker, remaining = state
        is_person = symbol in _THREAT_TARGET_WEIGHTS
        matched_state = (_MATCHED, 0)
        if marker is None and symbol in MARKS:
            is_targeted = symbol == INSULT_MARK and remaining
            yield (
                (symbol, _TARGETED_INSULT_WEIGHT, matched_state)
                if is_targeted
                else (symbol, 1, (symbol, _AFTER_REACH))
            )
        elif marker is None:
            yield symbol, 1.0, (
                None,
                _update_remaining_scope(remaining, is_person, _BEFORE_REACH),
            )
        elif marker == THREAT_MARK and symbol != FILLER:
            yield symbol, _THREAT_TARGET_WEIGHTS.get(symbol, 0.0), matched_state
        elif marker == INSULT_MARK and remaining:
            yield (
                (symbol, _TARGETED_INSULT_WEIGHT, matched_state)
                if is_person
                else (symbol, 1.0, (marker, remaining - 1))
            )
        else:
            yield symbol, 1.0, state

    return Transducer((None, 0), arcs, lambda state: float(state[0] != THREAT_MARK))


def _build_negation_fst() -> Transducer:
    """Build an FST that downweights negated matches.

    Direct address ("you idiot") is exempt unless it follows a reporting verb such as "called".
    """

    def arcs(state: tuple, symbol: int) -> Iterator[Arc]:
        remaining, context = state
        is_direct_address = symbol == INSULT_MARK and context == ADDRESSEE
        weight = (
            _NEGATION_WEIGHT
            if symbol in MARKS and remaining and not is_direct_address
            else 1.0
        )
        if symbol in (REPORTING, OWN_SPEECH):
            context = REPORTING
        elif symbol == ADDRESSEE and context != REPORTING:
            context = ADDRESSEE
        elif context != ADDRESSEE or symbol not in (INSULT, FILLER):
            context = None
        remaining = _update_remaining_scope(
            remaining, symbol == NEGATION, _NEGATION_REACH
        )
        yield symbol, weight, (remaining, context if remaining else None)

    return Transducer((0, None), arcs)


def _build_reported_speech_fst() -> Transducer:
    """Build an FST that downweights matches in reported speech.

    Applies to a match after a reporting verb whose subject is not the speaker, or inside a
    quotation followed by such a verb. The verb must be on the same line.
    """

    def arcs(state: tuple, symbol: int) -> Iterator[Arc]:
        in_quote, after_verb, awaiting_verb = state
        if symbol in MARKS:
            awaiting_verb = in_quote and not after_verb
            yield symbol, _REPORTED_SPEECH_WEIGHT if after_verb else 1.0, (
                in_quote,
                False,
                awaiting_verb,
            )
        elif symbol == REPORTING and not (in_quote and awaiting_verb):
            yield symbol, _REPORTED_SPEECH_WEIGHT if awaiting_verb else 1.0, (
                in_quote,
                True,
                False,
            )
        elif symbol == LINE_BREAK:
            yield symbol, 1.0, (False, False, False)
        else:
            yield symbol, 1.0, (
                in_quote != (symbol == QUOTE),
                after_verb,
                awaiting_verb,
            )

    return Transducer((False, False, False), arcs)


def _ignore_line_breaks(transducer: Transducer) -> Transducer:
    """Wrap a transducer so that line breaks pass through without changing its state."""

    def arcs(state: object, symbol: int) -> Iterable[Arc]:
        return (
            [(symbol, 1.0, state)]
            if symbol == LINE_BREAK
            else transducer.arcs(state, symbol)
        )

    return replace(transducer, arcs=arcs)


def _update_remaining_scope(remaining: int, reset: bool, scope_size: int) -> int:
    return scope_size if reset else max(remaining - 1, 0)
